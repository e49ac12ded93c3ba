"""The conversation prefix trie against plain Python, on made-up turns with odd rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from spendlens.llm import prefix_trie
from spendlens.llm.numbering import numbered

SCHEMA = "conv_id long, turn long, role string, text string, a string, level int"


def _expected(convs: dict[int, list[tuple[str, str]]]):
    members = defaultdict(list)
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members[tuple(convs[conv][:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1].encode()) if path else 0
    return {
        (own[0], len(path), members[path[:-1]][0] if path else None, len(own), children[path], leaves[path], saved[path])
        for path, own in members.items()
    }, {(conv, members[tuple(turns)][0], len(turns)) for conv, turns in convs.items()}


@pytest.mark.parametrize("chunk", [1, 1 << 12])
def test_trie_equals_plain_python(spark, monkeypatch, chunk):
    monkeypatch.setattr(prefix_trie, "CHUNK", chunk)
    rng = random.Random(5)
    rows = []
    for conv in range(80):  # few different turns, so that openings are shared; lengths around block borders
        n = rng.choice([0, 1, 3, 7, 8, 9, 16, 17, 40])
        rows += [(conv, i, rng.choice(["user", "user", "user", None]), "é" if i < n - 2 else rng.choice(["a", "bb", "", None])) for i in range(n)]
    rows += [(100, None, "user", "before all others"), (100, 3, "user", "x"), (100, 3, "user", "x"), (100, 3, "assistant", "x"), (None, 1, "user", "no id")]
    convs = {conv: [] for conv in range(80)}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv is not None:
            convs.setdefault(conv, []).append((role or "", text or ""))
    given = spark.createDataFrame([(*r, "extra", 1) for r in rows], SCHEMA).repartition(5)
    nodes, ends = prefix_trie.prefix_trie(given, spark.range(80).withColumnRenamed("id", "conv_id"))
    expected_nodes, expected_ends = _expected(convs)
    assert nodes.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    assert Counter(map(tuple, nodes.collect())) == Counter(expected_nodes)
    assert Counter(map(tuple, ends.collect())) == Counter(expected_ends)


def test_text_ids_and_an_empty_table(spark):
    rows = spark.createDataFrame([("b", 1, "user", "hi"), ("a", 1, "user", "hi")], "id string, turn long, role string, text string")
    nodes, ends = prefix_trie.prefix_trie(rows, id_col="id")
    assert sorted(map(tuple, nodes.collect())) == [("a", 0, None, 2, 1, 1, 2), ("a", 1, "a", 2, 0, 1, 2)]
    assert sorted(map(tuple, ends.collect())) == [("a", "a", 1), ("b", "a", 1)]
    nodes, ends = prefix_trie.prefix_trie(rows.limit(0), id_col="id")
    assert nodes.isEmpty() and ends.isEmpty()


def test_a_large_group_is_numbered_across_partitions(spark):
    rows = spark.range(3000).selectExpr("if(id < 2500, 7, id % 3) as g", "(id * 7919) % 3000 as o")
    got = numbered(rows.repartition(6), "g", ["o"]).collect()
    places = defaultdict(list)
    for row in sorted(got, key=lambda r: r.o):
        places[row.g].append(row.place)
    assert len(got) == 3000 and all(p == list(range(len(p))) for p in places.values())
