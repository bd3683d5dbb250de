"""The corpus operators applied to the tables of a data folder.

Every job is a function ``(spark, data_dir) -> DataFrame`` that runs over whole
tables and whole texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.llm import (bpe, decontaminate, filter_audit, license_scan, pii, piece_bpe, quality_model,
                            quality_rules, sharding, simhash, token_alignment, warc)
from reelstream.llm.tables import read_table, read_table_stream, written
from reelstream.session import fresh_dir

# What filter_interactions returns, stated over the same tables.
FILTER_INTERACTIONS_SQL = Path(__file__).with_name("sql").joinpath("filter_interactions.sql").read_text()


def word_vocabulary() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its fingerprint in hex and its near-duplicate class,
    named by the smallest document id in it."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token count, with digests of its ids and decoded text."""
    ids = bpe.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), word_vocabulary())
    digests = ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return bpe.decode(digests, word_vocabulary()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of SentencePiece tokens, the end included, with digests
    of the ids and of the text decoded from them."""
    ids = piece_bpe.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), piece_model())
    digests = ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return piece_bpe.decode(digests, piece_model()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's alignment of byte-level tokens with SentencePiece tokens, and
    how usual its pairs of tokens are in all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = token_alignment.aligned(docs, byte_vocabulary(), piece_model()).select("doc_id", "alignment.*")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = written(found.select("doc_id", *[F.col(n).cast("long").alias(n) for n in ("n_a", "n_b", "n_groups")],
                                digest.alias("groups_sha256"), "links"), "token-alignment")
    return token_alignment.with_pair_counts(rows, byte_vocabulary(), piece_model()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def filter_interactions(spark: SparkSession, data_dir: str, files_per_batch: int = 20_000) -> DataFrame:
    """What each of five filters removes from every source, in each order of them."""
    docs = read_table_stream(spark, data_dir, "documents", files_per_batch)
    labels = read_table(spark, data_dir, "labels")
    return filter_audit.every_order(filter_audit.count_failures(docs, labels, fresh_dir(spark, "filter-audit")))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures and whether the quality rules keep it."""
    found = quality_rules.judged(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *[f"measures.{m}" for m in quality_rules.MEASURES], "base_failed", "kept",
                        (F.length("text") - F.length("clean_text")).alias("removed_chars"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in each document: counts of the four common kinds, a
    digest of their spans, and all spans."""
    found = pii.with_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    common = ["email", "ip", "card", "phone"]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in common],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(common))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of near equal bytes."""
    docs = read_table(spark, data_dir, "documents")
    places = {"length": F.log2(F.length("text") + 1) / 32, "lang": F.crc32("lang") / (1 << 32)}
    found = sharding.sharded(docs, "doc_id", "text", places, shards=16)
    return found.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages written as WARC records and read back from the archives."""
    path = warc.archived(read_table(spark, data_dir, "pages"))
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    found = spark.read.format("warc").option("payload", "false").load(path)
    return found.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        number("refers_to").alias("refers_to"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and place."""
    found = decontaminate.overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "position", "matched")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in which licences were recognised, with their names."""
    found = license_scan.with_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.where(F.size("licenses") > 0).select("doc_id", "licenses")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality by a model that never saw the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_model.trained(docs, read_table(spark, data_dir, "labels").where(~held_out))
    found = quality_model.scored(docs, model).select("doc_id", "score")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
