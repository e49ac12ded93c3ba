"""Language identification with interpolated Kneser-Ney character models.

Each language gets an n-gram model over letters, fitted on nine tenths of the labelled
texts it is given. A text belongs to the language whose model has the lowest cross-entropy
per letter. Texts that fit no language are marked as rejected: their best cross-entropy is
beyond the model's limit. The tenth that no model has learnt from sets the limits: each lies
halfway between what the model gives to texts of its own language and to those of the other
ones, which stand for languages that no model knows. Where there is only one language, or no
such text of it, the limit lies between typical text and random letters instead.

Letters are lower-cased and written in a small alphabet: a to z, one symbol for
anything that isn't a letter (runs count once) and ``OTHER_SYMBOLS`` symbols that
all further letters share by code point. So a model holds at most
``ALPHABET ** order`` n-grams per language whatever the corpus size, and sending
it to the tasks is safe.

Null texts and texts without a letter get the language ``und``, score 0 and are
rejected. Without any labelled text every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.batches import bound_batches, by_text_size, edges_by_size

UNKNOWN = "und"
ALPHABET = 64
OTHER_SYMBOLS = ALPHABET - 27
ORDER = 3
BITS = 6
# Letters after which more text no longer adds confidence to a score.
SCORED_LETTERS = 60
# Share of labelled texts kept out of the models, to set the limits of rejection with.
CALIBRATED_ON = 10
# Share of these texts that may lie on the wrong side of a quantile that sets a limit.
OUTLIERS = 0.01
# Bytes of text handled at once; keeps the arrays in the processor's cache.
CHUNK_CHARS = 1 << 18


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """The symbol of each code point of the first four planes; there are no letters beyond."""
    table = np.zeros(0x40000, np.uint8)
    for point in range(len(table)):
        char = chr(point)
        if char.isalpha():
            lower = ord(char.lower()[0])
            table[point] = lower - 96 if 97 <= lower <= 122 else 27 + lower % OTHER_SYMBOLS
    return table


def _ngrams(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram codes of texts in a row, and how many each text has.

    An n-gram ends at each letter and at the first non-letter after one.
    """
    points = np.frombuffer(("\n" * order + "\n".join(texts) + "\n").encode("utf-32-le", "replace"), np.uint32)
    symbols = _symbols()[np.minimum(points, 0x3FFFF)]
    keep = symbols > 0
    keep[1:] |= keep[:-1].copy()
    keep[:order] = True
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    ends = np.cumsum(lengths) + order
    kept = np.concatenate(([0], np.cumsum(keep, dtype=np.int64)))
    counts = kept[ends] - kept[ends - lengths]
    stream = symbols[keep].astype(np.uint32)
    codes = np.zeros(len(stream) - order, np.uint32)
    for back in range(order):
        codes |= stream[order - back : len(stream) - back] << np.uint32(BITS * back)
    return codes, counts


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def count_ngrams(texts: DataFrame, text: Column, lang: Column, order: int = ORDER) -> DataFrame:
    """(lang, gram, n): how often each n-gram occurs in all texts of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in by_text_size(batches, 0):
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            values = batch.column(0).to_pylist()
            for start, end in _chunks(values):
                codes, counts = _ngrams([t or "" for t in values[start:end]], order)
                owner = np.repeat(langs[start:end], counts)
                for name in set(langs[start:end]):
                    total = totals.setdefault(name, np.zeros(ALPHABET**order, np.int64))
                    total += np.bincount(codes[owner == name], minlength=len(total))
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())],
                names=["lang", "gram", "n"],
            )

    labelled = texts.where(lang.isNotNull() & text.isNotNull()).select(text.alias("text"), lang.cast("string").alias("lang"))
    counted = labelled.mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """The interpolated Kneser-Ney probability of the last symbol of each n-gram, given the others.

    ``counts`` has one axis per symbol. Lower orders use continuation counts: in how
    many different contexts an n-gram was seen.
    """
    size = counts.shape[-1]
    if counts.ndim == 1:
        return (counts + 0.5) / (counts.sum() + 0.5 * size)
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    lower = kneser_ney((counts > 0).sum(axis=0))
    total = counts.sum(axis=-1, keepdims=True)
    left_over = discount * (counts > 0).sum(axis=-1, keepdims=True)
    seen = (np.maximum(counts - discount, 0) + left_over * lower) / np.maximum(total, 1)
    return np.where(total > 0, seen, lower)


@dataclass(frozen=True)
class LanguageModels:
    """Per language the negative log2 probabilities of n-grams, in arrays sorted by n-gram.

    ``grams`` holds the n-grams that any language has seen; all others cost what the
    shorter n-gram without their first symbol costs (``shorter``). ``limits`` are the bits
    per letter beyond which a text is rejected.
    """

    langs: tuple[str, ...]
    order: int
    grams: np.ndarray
    costs: np.ndarray
    shorter: np.ndarray
    limits: np.ndarray

    def lookup(self, grams: np.ndarray) -> np.ndarray:
        """The costs of n-grams in every language, one row each."""
        if not len(self.grams):
            return self.shorter[grams % len(self.shorter)]
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        found = self.grams[at] == grams
        return np.where(found[:, None], self.costs[at], self.shorter[grams % len(self.shorter)])


def fit(texts: DataFrame, text: Column, lang: Column, order: int = ORDER) -> LanguageModels:
    """Models of all languages in ``lang``, from every text that has one."""
    counted = count_ngrams(texts, text, lang, order).toPandas()  # at most ALPHABET ** order rows per language
    langs = tuple(sorted(counted["lang"].unique()))
    size = ALPHABET**order
    full = np.zeros((size, len(langs)), np.float32)
    shorter = np.zeros((ALPHABET ** (order - 1), len(langs)), np.float32)
    limits = np.zeros(len(langs))
    for i, (_, rows) in enumerate(counted.groupby("lang")):
        counts = np.zeros(size, np.int64)
        counts[rows["gram"]] = rows["n"]
        counts = counts.reshape((ALPHABET,) * order)
        full[:, i] = -np.log2(kneser_ney(counts)).ravel()
        shorter[:, i] = -np.log2(kneser_ney((counts > 0).sum(axis=0))).ravel()
        letters = np.flatnonzero(counts.sum(axis=tuple(range(order - 1)))[1:]) + 1
        typical = np.average(full[:, i], weights=counts.ravel())
        chance = full[:, i].reshape(counts.shape)[np.ix_(*[letters] * order)].mean() if len(letters) else np.inf
        limits[i] = (typical + chance) / 2
    grams = np.unique(counted["gram"].to_numpy(np.int64))
    return LanguageModels(langs, order, grams, full[grams], shorter, limits)


def _bits_per_letter(models: LanguageModels, table: list[np.ndarray], texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows that have letters, how many n-grams each has, and their mean cost in every language; ``table`` keeps all costs."""
    if not table and models.langs:
        table.append(models.lookup(np.arange(ALPHABET**models.order)))
    for start, end in edges_by_size(texts, CHUNK_CHARS) if models.langs else ():
        codes, counts = _ngrams([t or "" for t in texts[start:end].to_pylist()], models.order)
        rows = np.flatnonzero(counts)
        if len(rows):
            starts = (np.cumsum(counts) - counts)[rows]
            yield start + rows, counts[rows], np.add.reduceat(table[0][codes], starts, axis=0, dtype=np.float64) / counts[rows][:, None]


def calibrated(models: LanguageModels, texts: DataFrame, text: Column, lang: Column) -> LanguageModels:
    """The models with limits set by labelled texts that they haven't learnt from."""
    sent, table = texts.sparkSession.sparkContext.broadcast(models), []

    def costs(texts: pa.Array) -> pa.Array:
        out: list = [None] * len(texts)
        for rows, _, mean in _bits_per_letter(sent.value, table, texts):
            for row, own in zip(rows.tolist(), mean.tolist(), strict=True):
                out[row] = own
        return pa.array(out, pa.list_(pa.float64()))

    costs.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    labelled = texts.where(lang.isNotNull() & text.isNotNull())
    bits = labelled.select(lang.cast("string").alias("lang"), F.posexplode(F.arrow_udf(costs, "array<double>")(text)).alias("model", "bits"))
    own = F.element_at(F.array(*[F.lit(name) for name in models.langs]).cast("array<string>"), F.col("model") + 1) == F.col("lang")
    quantiles = bits.groupBy("model").agg(
        F.percentile_approx(F.when(own, F.col("bits")), 1 - OUTLIERS).alias("own"), F.percentile_approx(F.when(~own, F.col("bits")), OUTLIERS).alias("other")
    )
    limits = models.limits.copy()
    for row in quantiles.where("own is not null and other is not null").collect():
        limits[row["model"]] = max(row["own"], (row["own"] + row["other"]) / 2)
    return replace(models, limits=limits)


def detect(spark: SparkSession, models: LanguageModels, text: Column) -> Column:
    """A struct (lang, score, bits, rejected): the best language, its probability, its bits per letter."""
    sent = spark.sparkContext.broadcast(models)
    unpacked: list[np.ndarray] = []

    def score(texts: pa.Array) -> pa.Array:
        own = sent.value
        lang, score, bits = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.full(len(texts), np.nan)
        rejected = np.ones(len(texts), bool)
        for rows, n, mean in _bits_per_letter(own, unpacked, texts):
            best = mean.argmin(axis=1)
            lead = (mean - mean.min(axis=1, keepdims=True)) * np.minimum(n, SCORED_LETTERS)[:, None]
            score[rows] = 1 / np.exp2(-lead).sum(axis=1)
            bits[rows] = mean.min(axis=1)
            rejected[rows] = mean.min(axis=1) > own.limits[best]
            for row, which in zip(rows.tolist(), best.tolist(), strict=True):
                lang[row] = own.langs[which]
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score), pa.array(bits, from_pandas=True), pa.array(rejected)],
            names=["lang", "score", "bits", "rejected"],
        )

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "lang string, score double, bits double, rejected boolean")(text)


def identify(docs: DataFrame, labelled: Column, text: str = "text", lang: str = "lang", prefix: str = "lang_") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score``, ``lang_bits`` and ``lang_rejected``.

    Models and the limits of rejection come from all rows for which ``labelled`` holds
    and whose language isn't null. Every other column stays; one with the name of a
    result is replaced.
    """
    bound_batches(docs.sparkSession)
    labelled = docs.where(F.coalesce(labelled, F.lit(False)))
    kept_out = F.pmod(F.xxhash64(F.col(text)), F.lit(CALIBRATED_ON)) == 0
    models = fit(labelled.where(~kept_out), F.col(text), F.col(lang))
    if models.langs:
        models = calibrated(models, labelled.where(kept_out), F.col(text), F.col(lang))
    out = docs.withColumn(f"{prefix}found", detect(docs.sparkSession, models, F.col(text)))
    results = {"pred": "lang", "score": "score", "bits": "bits", "rejected": "rejected"}
    return out.withColumns({f"{prefix}{k}": F.col(f"{prefix}found.{v}") for k, v in results.items()}).drop(f"{prefix}found")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of documents that models never learn from, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from models of the three quarters that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identify(docs, ~held_out(F.col("doc_id")))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"),
        F.col("lang_bits").alias("bits_per_letter"),
    )
