"""Encoding, token files, packing, mixing, language ID, fingerprints and chat on small made-up rows."""

from __future__ import annotations

import heapq
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spendlens.llm import chat, encoding, language_id, merkle, mixing, packing, token_file
from spendlens.session import new_work_dir

TEXTS = [
    "Don't!! I'll <|endoftext|>x É é á \x1c\x1da b c  ΑΣ 12a３ it''s 's", "x<|endoftext|>", "̸ a ̸",
    "don’t _a_ 漢字 😀👍🏽 İI", "", None, "word " * 3000, "same text", "same text",
]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, texts, **columns):
    rows = [(i, t, columns.get("lang"), columns.get("source"), len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(encoding.read_tokenizer())


def _ids(library, text, end):
    return np.array([*library.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_code_lengths_are_optimal_and_limited():
    rng = random.Random(1)
    for _ in range(50):
        counts = np.array([int(rng.paretovariate(0.5)) for _ in range(rng.randint(2, 40))])
        heap, cost = counts.tolist(), 0
        heapq.heapify(heap)
        while len(heap) > 1:
            both = heapq.heappop(heap) + heapq.heappop(heap)
            cost += both
            heapq.heappush(heap, both)
        assert (token_file.code_lengths(counts, 60) * counts).sum() == cost
        tight = token_file.code_lengths(counts, (len(counts) - 1).bit_length())
        assert tight.max() <= (len(counts) - 1).bit_length() and (0.5**tight).sum() <= 1


def test_token_file_round_trip(spark, library):
    path = new_work_dir(spark, "test-tokens")
    token_file.write_tokens(_docs(spark, TEXTS).repartition(3), path)
    got = sorted(token_file.read_tokens(spark, path).collect(), key=lambda r: r.id)
    start = 0
    for row, text in zip(got, TEXTS, strict=True):
        expected = _ids(library, text, 1)
        assert (row.start, bytes(row.ids)) == (start, expected.tobytes())
        start += len(expected)
    empty = new_work_dir(spark, "test-tokens")
    token_file.write_tokens(_docs(spark, TEXTS).limit(0), empty)
    assert token_file.read_tokens(spark, empty).count() == 0


def test_best_fit_decreasing_equals_piece_by_piece():
    rng = random.Random(2)
    for _ in range(100):
        capacity = rng.choice([7, 16, 33, 100])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 80))]
        rooms = []
        for length in sorted(lengths, reverse=True):
            fits = [r for r in rooms if r >= length]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else capacity) - length)
        places, filled = packing.best_fit_decreasing(Counter(lengths), capacity), {}
        for length, n in Counter(lengths).items():
            runs = places[places[:, 0] == length]
            for rank in range(n):
                _, first, each, sequence, offset = runs[np.searchsorted(runs[:, 1], rank, side="right") - 1]
                nth = rank - first
                filled.setdefault(sequence + nth // each, []).append((offset + nth % each * length, length))
        for pieces in filled.values():
            ends = [0, *(o + n for o, n in sorted(pieces))]
            assert [o for o, _ in sorted(pieces)] == ends[:-1]
        assert sorted(rooms) == sorted(capacity - sum(n for _, n in p) for p in filled.values())


def test_packed_pieces_hold_all_ids(spark, library):
    rows = packing.pack(packing.cut_pieces(_docs(spark, TEXTS))).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.id == i), key=lambda r: r.piece)
        assert b"".join(bytes(p.ids) for p in pieces) == _ids(library, text, 0).tobytes()
        assert all(p.length == 2048 for p in pieces[:-1])
    assert max(r.offset + r.length for r in rows) <= 2048


def test_targets_and_schedule(spark):
    assert mixing.share_out([10, 100, 1000], [5, 2, 1]) == [30, 300, 780]
    assert mixing.share_out([0, 0], [5, 2]) == [0, 0]
    slots = mixing.schedule(spark, [3, 1, 40, 0, 7]).collect()
    assert {s: sorted(r.block for r in slots if r.source == s) for s in range(5)} == {0: [0, 1, 2], 1: [0], 2: [*range(40)], 3: [], 4: [*range(7)]}


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, None if i % 17 == 0 else "w " * rng.randint(0, 90), None, rng.choice(["a", "b", "b", "b", None]), 0) for i in range(300)]
    drawn = mixing.draw(spark.createDataFrame(rows + rows[:5], DOCS), block_words=50)
    got = drawn.groupBy("row", "size", "target", "doc.source").agg(F.sum("taken").alias("taken")).collect()
    assert len(got) == 305 and all(r.taken <= 3 * r["size"] for r in got)
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    parts = {"xx": ["tion", "the", "ing", "er"], "yy": ["sch", "ung", "ein", "ü"], "zz": ["привет", "мир", "как"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20)), lang, None, 0) for i in range(90) for lang in parts]
    rows += [(900, None, "xx", None, 0), (901, "123 !!", "xx", None, 0), (902, "qxjq vkzq wqxv jjqk", None, None, 0), (903, "ingthe tioner", None, None, 0)]
    found = language_id.identify(spark.createDataFrame(rows, DOCS), F.col("doc_id") % 3 != 0).collect()
    assert all(r.lang_pred == r.lang and not r.lang_rejected for r in found if r.doc_id < 900)
    assert {r.doc_id: (r.lang_pred, r.lang_rejected) for r in found if r.doc_id in (900, 901, 903)} == {900: ("und", True), 901: ("und", True), 903: ("xx", False)}
    assert next(r for r in found if r.doc_id == 902).lang_rejected
    unlabelled = language_id.identify(spark.createDataFrame(rows, DOCS), F.lit(False))
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}


def test_texts_of_an_unknown_language_are_rejected(spark):
    # Made-up languages, each of words built from its own syllables.
    rng = random.Random(8)
    syllables = {"a": "the ing and ou er wh th ea".split(), "b": "sch ung ein ich die ge st au".split(), "c": "que ado os ción es la el as".split()}
    rows = []
    for i in range(900):
        lang = "abc"[i % 3]
        words = ("".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(12, 60)))
        rows.append((i, " ".join(words), lang))
    given = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    known = language_id.identify(given, F.col("doc_id") % 4 != 0).where("doc_id % 4 = 0").collect()
    assert sum(r.lang_rejected for r in known) <= 0.03 * len(known) and all(r.lang_pred == r.lang for r in known)
    left_out = language_id.identify(given, F.col("lang") != "c").where("lang = 'c'").collect()
    assert sum(r.lang_rejected for r in left_out) >= 0.95 * len(left_out)


def test_kneser_ney_adds_up():
    counts = np.random.default_rng(0).poisson(0.3, (6, 6, 6))
    assert np.allclose(language_id.kneser_ney(counts).sum(axis=-1), 1)


def test_fingerprints_locate_edits():
    text = "".join(f"Paragraph {i} has words of its own, such as {i * 7919}.\n" for i in range(200)).encode()
    edited = text.replace(b"Paragraph 90 ", b"Passage 90 ")
    a, b = merkle.fingerprint_of(text), merkle.fingerprint_of(edited)
    assert a == merkle.fingerprint_of(text) and a[:32] != b[:32]
    assert 0.95 < merkle.likeness_of(a, b) < 1 and merkle.likeness_of(a, merkle.fingerprint_of(b"other text")) == 0
    places = merkle.differing_of(a, b)
    assert any(low <= text.index(b"Paragraph 90 ") < high for low, high in places) and sum(h - l for l, h in places) < 600
    assert merkle.likeness_of(merkle.fingerprint_of(b""), merkle.fingerprint_of(b"")) == 1


def test_best_reply_path(spark):
    rows = [  # tree, node, parent, score, role, text
        (1, 1, None, 1.0, "user", "root"), (1, 2, 1, 1.0, "assistant", "weak"), (1, 3, 1, 3.0, "assistant", "good"), (1, 4, 3, None, "user", None),
        (2, 1, 7, 1.0, "user", "parent is missing"), (3, 1, 2, 1.0, "user", "circle"), (3, 2, 1, 1.0, "user", "circle"), (None, 1, None, 1.0, None, "no tree"),
    ]
    paths = chat.best_paths(spark.createDataFrame(rows, "tree int, node int, parent int, score double, role string, text string"))
    assert sorted((str(r.tree), r.position, r.node) for r in paths.collect()) == [("1", 0, 1), ("1", 1, 3), ("1", 2, 4), ("2", 0, 1), ("None", 0, 1)]
    read = chat.read_turns(chat.format_turns(paths)).where("tree = 1").orderBy("position").collect()
    assert [(r.role, r.text, r.loss_text) for r in read] == [("user", "root", ""), ("assistant", "good", "good"), ("user", "", "")]


def test_control_strings_are_escaped_reversibly(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\|end|> <|end|><|text|> [[INST] <<SYS>>\\", "<\\\\s>", "$1 \\n", ""]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escape(F.col("t")).alias("e"))
    for row in frame.select("t", "e", chat.unescape(F.col("e")).alias("back")).collect():
        assert row.back == row.t and not any(c in row.e for c in ("</s>", "[INST]", "[/INST]", "<|end|>", "<|text|>", "<SYS>"))


def test_pipeline_stages_on_odd_and_empty_documents(spark):
    rng = random.Random(8)
    words = ["tion", "there", "ing", "other", "and", "on"]
    rows = [(i, " ".join(rng.choices(words, k=60)), "en", rng.choice(["a", None]), 0) for i in range(40)]
    rows += [rows[0], (40, rows[1][1], "en", "a", 0), (None, None, None, None, None), (41, "", "en", "a", 0), (42, "123", None, "a", 3)]
    docs = spark.createDataFrame(rows, DOCS)
    for frame, some in ((docs, True), (docs.limit(0), False)):
        for name, stage in corpus_pipeline.STAGES:
            columns = frame.columns
            frame = corpus_pipeline.written(stage(spark, frame, ""), "test")
            assert (frame.count() > 0) == some, name
            assert name == "packing" or frame.columns == columns
            if name == "near-duplicates" and some:
                assert sorted(r.doc_id for r in frame.collect()) == [*range(40)]


def test_best_paths_of_trees_of_all_depths(spark):
    # Made-up trees: chains of 1 to 40 messages, each with a side branch of one message halfway.
    rows = []
    for tree in range(1, 41):
        rows += [(tree, n, n - 1 if n else None, 1.0) for n in range(tree)]
        rows.append((tree, 1000, tree // 2, 0.5))
    rows += [(99, 1, 2, 1.0), (99, 2, 1, 1.0)]  # answer each other
    found = chat.best_paths(spark.createDataFrame(rows, "tree int, node int, parent int, score double"))
    paths = {}
    for row in found.orderBy("tree", "position").collect():
        paths.setdefault(row["tree"], []).append((row["node"], row["position"]))
    expected = {}
    for tree in range(1, 41):
        main, side = list(range(tree)), [*range(tree // 2 + 1), 1000]
        if tree // 2 == tree - 1:  # the side branch answers the last message
            nodes = [*main, 1000]
        elif tree == 1:
            nodes = [0, 1000]
        else:
            nodes = main if len(main) >= len(side) - 0.5 else side
        expected[tree] = [(node, i) for i, node in enumerate(nodes)]
    assert paths == expected


def test_every_chosen_path_becomes_a_conversation(spark):
    # A made-up tree with the branches 1-2-4 (score 6), 1-2-5 (4) and 1-3 (3), and one with a single message.
    rows = [(1, 1, None, 1.0), (1, 2, 1, 1.0), (1, 3, 1, 2.0), (1, 4, 2, 4.0), (1, 5, 2, 2.0), (2, 1, None, 3.5)]
    trees = spark.createDataFrame([(*r, "user", f"m{r[1]}") for r in rows], "tree int, node int, parent int, score double, role string, text string")
    first, second, third, other = (1, 4, "m1 m2 m4"), (1, 5, "m1 m2 m5"), (1, 3, "m1 m3"), (2, 1, "m1")
    for choice, expected in (
        ({}, [first, other]), ({"paths": 2}, [first, second, other]), ({"paths": None}, [first, second, third, other]),
        ({"paths": None, "min_score": 4.0}, [first, second]), ({"min_score": 3.5}, [first, other]),
    ):
        texts = {}
        for r in chat.read_turns(chat.format_turns(chat.best_paths(trees, **choice))).orderBy("position").collect():
            texts.setdefault((r.tree, r.leaf), []).append(r.text)
        assert sorted((*key, " ".join(t)) for key, t in texts.items()) == sorted(expected)
