"""Packing along the curve: every token once, no gaps, no padding, alike documents together."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendlens.llm import curve_packing


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3)])
def test_the_curve_visits_neighbouring_cells(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = curve_packing.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


@pytest.mark.parametrize("capacity", [64, 4096])
def test_sequences_hold_every_token_once(spark, capacity):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["one", "two", "three", "Déjà"], k=rng.choice([0, 1, 5, 60, 900]))) for _ in range(120)]
    rows = [*enumerate(texts), (200, None), (201, ""), (202, "word " * 20000), (203, texts[5]), (203, texts[5])]
    given = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, key int, ids string").repartition(3)
    got = curve_packing.pack_along_curve(curve_packing.keyed_documents(given), capacity).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length > 0
        pieces[r.id].append((r.start, ids.tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own, copies = sorted(pieces[doc_id]), 2 if doc_id == 203 else 1
        assert {n for _, _, n in own} == {len(ids)}
        assert sum(len(p) for _, p, _ in own) == copies * len(ids)
        assert all(p == ids[start : start + len(p)] for start, p, _ in own)
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]]
        assert ends[-1] == capacity or ends[-1] & (ends[-1] - 1) == 0


def test_alike_documents_share_sequences(spark):
    rng = random.Random(2)
    topics = [[f"{a}{b}" for b in ("ing", "ers", "ful", "est")] for a in ("gold", "rain", "farm", "wild", "work", "help")]
    rows = [(i, " ".join(rng.choices(topics[i % 6], k=60))) for i in range(600)]
    given = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    sequences = defaultdict(list)
    for r in curve_packing.pack_along_curve(curve_packing.keyed_documents(given), 1024).collect():
        sequences[r.sequence_id].append(r.id % 6)
    alike = sum(a == b for own in sequences.values() for a, b in itertools.combinations(own, 2))
    assert alike > 0.5 * sum(len(own) * (len(own) - 1) // 2 for own in sequences.values())  # a sixth by chance


def test_an_empty_table_has_no_sequences(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert curve_packing.pack_along_curve(curve_packing.keyed_documents(none)).isEmpty()
