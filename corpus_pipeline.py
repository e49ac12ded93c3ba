"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those it keeps,
with the same columns; the last returns token sequences. ``run`` writes every stage's
result to the checkpoint folder before the next one reads it, so a lost executor costs
no more than the stage at work.

    from spendlens.session import local_session
    import corpus_pipeline
    corpus_pipeline.run(local_session(), "/path/to/tables").show()
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import language_id, mixing, packing, simhash, suffix_dedup
from spendlens.llm.components import written


def _with_text(docs: DataFrame, text: F.Column, columns: list[str]) -> DataFrame:
    """``docs`` with a new text and its length."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that labelled documents have; others and those without letters go."""
    found = language_id.identify(docs, F.col("lang").isNotNull(), prefix="_lang_")
    return found.where(~F.col("_lang_rejected")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    return simhash.one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without byte strings that the corpus repeats; those of which nothing is left go.

    A character that a cut splits becomes a replacement character.
    """
    cut = suffix_dedup.without_repeats(docs)
    kept = _with_text(cut, F.make_valid_utf8(F.col("cut.kept").cast("string")), docs.columns)
    return kept.where(F.col("text").rlike(mixing.WORD))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for; the last one of a source may be cut short."""
    taken = mixing.draw(docs).where("slot is not null")
    text = mixing.first_words(F.col("text"), F.col("size"), F.col("taken"))
    return _with_text(taken.select("doc.*", "size", "taken"), text, docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in pieces, each with its place in a sequence of 2,048 tokens."""
    pieces = packing.pack(packing.cut_pieces(docs))
    return pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids", "sequence_id", "offset")


STAGES = [
    ("language ID", known_languages),
    ("near-duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_to_weights),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
