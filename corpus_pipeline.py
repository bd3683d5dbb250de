"""The corpus pipeline: documents in, token ids for training out.

Each stage takes all that the one before it kept. Stages are written as Parquet
below the shared working folder, so a failed run repeats no finished stage's
work inside a later one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.llm import bpe, decontaminate, pii, quality_rules, simhash
from reelstream.llm.jobs import word_vocabulary
from reelstream.llm.tables import read_table, written


def _with_text(found: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs``, with another text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return found.select([new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the rules reject; take template lines out of the rest."""
    return _with_text(quality_rules.judged(docs).where("kept"), docs, "clean_text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return simhash.keep_one(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.without_overlaps(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of personal data in the place of the data."""
    return _with_text(pii.redacted(docs), docs, "text")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids."""
    return bpe.encode(docs.drop("n_chars"), word_vocabulary()).withColumn("n_tokens", F.size("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
