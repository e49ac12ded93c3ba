"""Duplicate operators against brute force, on small made-up texts and vectors with odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from spendlens.llm import embedding_dedup, simhash, substring_dedup, suffix_dedup
from spendlens.llm.components import connected_components, local_roots

LAST = 2**63 - 1


def _texts(words, seed=3):
    """Rows with passages that texts share, single-character edits, repeats, nulls and empty texts."""
    rng = random.Random(seed)
    base = [[rng.choice(words) for _ in range(160)] for _ in range(6)]

    def edited(text):
        text = list(text)
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(len(text))] = rng.choice("xyz")
        return text

    rows = []
    for i in range(60):
        tail = rng.choice([[], ["q"] * rng.randint(1, 200), rng.choice(base)[20:100]])
        rows.append((i, rng.choice([" ", "  ", "\n"]).join(edited(rng.choice(base)) + tail)))
    return rows + [(100, "a " * 300), (101, "a " * 120), (102, None), (None, ""), (103, "x é z w " * 40), (103, "x é z w " * 40), (None, "x é z w " * 40)]


def _sorted(rows):
    return sorted((LAST if r[0] is None else r[0], *r[1:]) for r in rows)


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, spans string").repartition(4)


def test_repeated_bytes_are_removed_everywhere(spark):
    rows = _texts(["ab", "cde", "the", "of", "é"])
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k : k + 200] for _, t in data for k in range(len(t) - 199))
    expected = []
    for i, t in data:
        covered = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                covered[k : k + 200] = True
        runs = int((covered[:-1] & ~np.concatenate(([False], covered[:-2]))).sum()) if t else 0
        kept = bytes(np.frombuffer(t, np.uint8)[~covered[:-1]])
        expected.append((i, len(t), int(covered.sum()), runs, hashlib.sha256(kept).hexdigest()))
    got = suffix_dedup.without_repeats(_frame(spark, rows).withColumnRenamed("spans", "cut"))
    assert got.columns == ["doc_id", "text", "cut"]
    got = got.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256))
    assert _sorted(got.collect()) == _sorted(expected)


def test_passages_of_earlier_documents_are_removed(spark):
    rows = _texts(["ab", "cde", "the", "of", "fghij", "k", "é", "z!"])
    data = [(LAST if i is None else i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, t in data:
        for k in range(len(t) - 49):
            window = tuple(t[k : k + 50])
            first[window] = min(first.get(window, LAST), i)
    expected = []
    for i, t in data:
        covered = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 49):
            if first[tuple(t[k : k + 50])] < i:
                covered[k : k + 50] = True
        kept = b" ".join(w for w, gone in zip(t, covered) if not gone)
        expected.append((i, len(t), int(covered.sum()), hashlib.sha256(kept).hexdigest()))
    cut = substring_dedup.without_earlier_passages(_frame(spark, rows).drop("spans"))
    got = cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(F.col("cut.kept").cast("binary"), 256))
    assert _sorted(got.collect()) == sorted(expected)


def test_the_index_decides_about_whole_copies_too(monkeypatch):
    # Made-up rows (anchor, id, text hash, first word, passage): two copies of one passage of 60 words.
    passage = b" ".join(b"w%d" % i for i in range(60))
    rows = [(7, 1, 0, 0, passage), (7, 2, 0, 0, passage), (7, 3, 0, 0, passage)]
    assert sorted(substring_dedup._matches(rows)) == [(1, 0, 60), (2, 0, 60)]
    monkeypatch.setattr(substring_dedup, "repeated_windows", lambda index, text, *_: np.zeros(len(text), bool))
    assert not list(substring_dedup._matches(rows))


def _simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    rows = _texts(["ab", "Cde", "the", "of", "fghij", "K", "é", "z!"])
    prints = np.array([_simhash(t) for _, t in rows], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    roots = local_roots(len(rows), *np.nonzero(near))
    least = {}
    for (i, _), root in zip(rows, roots):
        least[root] = min(least.get(root, LAST), LAST if i is None else i)
    expected = sorted((LAST if i is None else i, int(p), least[r]) for (i, _), p, r in zip(rows, prints, roots))
    docs = _frame(spark, rows).drop("spans")
    got = simhash.near_duplicates(docs).select("id", "fingerprint", "component").collect()
    assert sorted((LAST if r[0] is None else r[0], r[1] % 2**64, LAST if r[2] is None else r[2]) for r in got) == expected
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(least.values())


def test_dense_fingerprints_hang_together():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, *(base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(30))]))
    a, b = simhash.GrayIndex(np.zeros(len(prints), np.int64), prints).links(4)
    at = {p: i for i, p in enumerate(prints.tolist())}
    got = local_roots(len(prints), np.array([at[x] for x in a.tolist()]), np.array([at[x] for x in b.tolist()]))
    assert (got == local_roots(len(prints), *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4))).all()


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100)] + [(200, 201), (201, 200), (300, 300), (None, 5)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(101)] + [(200, 200), (201, 200)]


def test_near_embeddings(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 7)  # groups span several blocks
    rng = np.random.default_rng(0)
    base = rng.standard_normal((5, 8))
    rows = [(i, (base[i % 5] + rng.standard_normal(8) * 0.2).tolist()) for i in range(60)]
    rows += [(100 + i, base[0].tolist()) for i in range(5)] + [(100, base[0].tolist()), (115, base[0].tolist()[:4]), (116, (base[0] * 1e30).tolist())]
    odd = [(110, None), (111, []), (112, [0.0] * 8), (113, [float("nan")] * 8), (114, [None] + [1.0] * 7), (117, [float("inf")] * 8), (None, base[0].tolist())]
    vectors = np.array([v + [0.0] * (8 - len(v)) for _, v in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors @ vectors.T >= 0.95
    roots = local_roots(len(rows), *np.nonzero(near))
    least = {r: min(i for (i, _), own in zip(rows, roots) if own == r) for r in set(roots)}
    expected = [(i, int(n) - 1, least[r]) for (i, _), n, r in zip(rows, near.sum(axis=1), roots)] + [(i, 0, i) for i, _ in odd]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    got = [tuple(r)[:3] for r in embedding_dedup.near_duplicates(frame).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected))
    assert embedding_dedup.near_duplicates(frame.limit(0)).count() == 0


def test_near_embeddings_among_many_that_share_a_direction(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 1500)  # several blocks of several tiles
    # Made-up pairs at a cosine of about 0.97 among vectors whose mean cosine is about 0.86.
    rng = np.random.default_rng(1)
    ones = 2.5 + rng.standard_normal((4500, 64))
    vectors = np.concatenate([ones, ones[:500] + 0.65 * rng.standard_normal((500, 64))])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    roots = local_roots(len(units), *np.nonzero(near))
    assert 400 < np.triu(near, 1).sum() < 1000
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>").repartition(3)
    got = sorted(tuple(r)[:3] for r in embedding_dedup.near_duplicates(frame).collect())
    assert got == [(i, int(n) - 1, int(r)) for i, (n, r) in enumerate(zip(near.sum(axis=1), roots))]


def test_near_embeddings_in_small_windows_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "WINDOW", 32)
    monkeypatch.setattr(embedding_dedup, "TASK_ROWS", 5000)
    # Made-up pairs at a cosine from 0.95 to 0.97, and one large group of near copies.
    rng = np.random.default_rng(2)
    ones = rng.standard_normal((4000, 32))
    vectors = np.concatenate([ones, ones[:400] + 0.28 * rng.standard_normal((400, 32)), ones[500] + 0.1 * rng.standard_normal((800, 32))])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (units @ units.T >= 0.95).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    found = np.array([r[1] for r in sorted(embedding_dedup.near_duplicates(frame).collect())])
    assert (found <= expected).all()
    assert (found[4400:] == expected[4400:]).all()
    assert found[:4400].sum() >= 0.99 * expected[:4400].sum()


def test_columns_and_ids_of_any_name_and_type(spark):
    passage = "one two three four five six seven eight nine ten " * 8
    rows = [(1, f"{passage}a", "x", 7, 8), (2, f"{passage}b", "y", 7, 8)]
    frame = spark.createDataFrame(rows, "id int, text string, text_hash string, _id int, _k1 int")
    for ids in ("int", "long", "string"):
        given = frame.withColumn("id", F.col("id").cast(ids)).withColumnRenamed("_id", "spans")
        got = suffix_dedup.without_repeats(given, "id")
        assert got.columns == [*given.columns, "cut"]
        assert sorted((str(r.id), r.text_hash, r.spans, bytes(r.cut.kept)) for r in got.collect()) == [("1", "x", 7, b"a"), ("2", "y", 7, b"b")]
    got = substring_dedup.without_earlier_passages(frame, "id").orderBy("id").collect()
    assert [(r.text_hash, r._id, r.cut.n_removed) for r in got] == [("x", 7, 0), ("y", 7, 80)]
    with pytest.raises(TypeError, match="integers"):
        substring_dedup.without_earlier_passages(frame, "text_hash")
    assert simhash.one_of_each(frame, "id").columns == frame.columns
