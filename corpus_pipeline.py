"""From raw documents to training tokens, stage by stage.

Each stage takes the documents its predecessor kept and drops more: texts in no
known language, exact copies, near-duplicates and texts that leak benchmark
items. The last stage turns what is left into token ids. ``run`` stores every
stage's result as Parquet below the session's shared folder, so a stage that
fails is all that has to be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.llm import bpe, decontaminate, exact_dedup, language, simhash
from playmart.session import fresh_dir, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a text or letter, whose language cannot be told,
    and fill in the language of those that name none."""
    return language.keep_known_languages(docs, language.fit_language_model(docs.where(~language.held_out())))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest id."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with nearly the same SimHash, keep the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, word edits allowed."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their byte-level BPE ids in place of the text."""
    return bpe.encode_texts(docs, bpe.read_vocabulary()).drop("text")


STAGES = [
    ("language identification", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; the last one's stored result."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
