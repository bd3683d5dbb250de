"""Corpus operators on input that other programs wrote: foreign archives, event logs
delivered twice, short benchmark items and licences with names filled in."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from reelstream.llm import bpe, chat, decontaminate, jobs, license_scan, simhash, warc


def record(kind, content_type, block, record_id):
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{record_id}>\r\nContent-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n")


def test_records_without_http_headers_keep_their_payload(spark, tmp_path):
    # Made-up records, as other crawlers write them, in a subfolder.
    http = b"HTTP/1.1 200 OK\r\nContent-Length: oops\r\n\r\n"
    blocks = {"a": ("conversion", "text/plain", b"plain text"), "b": ("resource", "text/html", b"first\r\n\r\nsecond"),
              "c": ("response", "application/http; msgtype=response", http + b"one\r\n\r\ntwo"),
              "d": ("response", "application/http", b"HTTP/1.1 204 No Content\r\n"), "e": ("metadata", "application/warc-fields", b""),
              "f": ("conversion", "text/plain", b"x" * 3_000_000)}
    os.makedirs(f"{tmp_path}/in/2020/01")
    with open(f"{tmp_path}/in/2020/01/x.warc.gz", "wb") as file:
        file.write(b"".join(record(*block, name) for name, block in blocks.items()))
    warc.register(spark)
    got = {r["record_id"]: (bytes(r["payload"]), r["payload_bytes"]) for r in spark.read.format("warc").load(f"{tmp_path}/in").collect()}
    payloads = {name: block for name, (_, _, block) in blocks.items()} | {"c": b"one\r\n\r\ntwo", "d": b""}
    assert got == {name: (p, len(p)) for name, p in payloads.items()}
    sizes = spark.read.format("warc").option("payload", "false").load(f"{tmp_path}/in").collect()
    assert {r["record_id"]: (r["payload"], r["payload_bytes"]) for r in sizes} == {name: (None, len(p)) for name, p in payloads.items()}


def test_events_delivered_twice_count_once(spark):
    # A made-up log; every event comes twice.
    log = [(1, 1, "a", "delta", "user", "hi"), (1, 2, "b", "delta", "assistant", "ha"), (1, 3, "b", "delta", "assistant", "ha")]
    events = spark.createDataFrame(log * 2, "conversation int, sequence int, message string, action string, role string, text string")
    turns = chat.final_messages(events)
    assert [tuple(t) for t in turns.first()["turns"]] == [("user", "hi"), ("assistant", "haha")]
    again = chat.rendered(turns.withColumn("segments", F.lit(1)))
    assert again.columns == ["conversation", "segments"] and again.select(F.size("segments")).first()[0] == 6


@pytest.mark.parametrize("size", range(5, 14))
def test_short_items_are_found_with_the_words_they_may_lack(spark, size):
    words = [f"w{i}" for i in range(size)]
    texts = ["before " + " ".join(words) + " after", " ".join(words[:-1])]
    most = size * 2 // 13
    for i in range(size):
        texts.append("x " + " ".join([*words[:i], "other", *words[i + 1:]]))
        texts.append("x " + " ".join([*words[:i], "other", "more", *words[i + 2:]]))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(words)), (2, "after the x"), (3, None)], "item_id int, text string")
    got = {r["id"] for r in decontaminate.overlaps(docs, bench).collect()}
    def fits(text):
        found = text.split()
        return any(sum(a == b for a, b in zip(words, ([""] * size + found)[size + at:])) >= size - most for at in range(-2, len(found)))
    assert got == {i for i, t in enumerate(texts) if fits(t)}


def test_items_in_scripts_without_spaces(spark):
    # Made-up sentences.
    docs = spark.createDataFrame([(1, "前文。今天的天气非常好我们去公园散步吧。后文"), (2, "今天下雨"), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "今天的天气非常好,我们去公园散步吧")], "item_id int, text string")
    assert [tuple(r) for r in decontaminate.overlaps(docs, bench).collect()] == [(1, 1, 2, 16)]


def test_odd_radii_are_refused(spark):
    with pytest.raises(ValueError):
        simhash.near_links(spark.createDataFrame([(0, 1)], "fp long, id long"), 3)


def test_licences_with_names_filled_in(spark):
    rules = license_scan.SENTENCES
    bsd = [rules[f"bsd.{part}"] for part in ("grant", "source", "binary", "endorse")]
    named = bsd[3].replace("the copyright holder", "the University of Somewhere")  # a made-up holder
    texts = ["\n".join([*bsd[:3], named]), "\n".join(bsd[:3]), "// SPDX-License-Identifier: MPL-2.0\nint x;",
             "SPDX-License-Identifier: unheard-of", "# SPDX-License-Identifier: GPL-2.0-only\n"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in license_scan.with_licenses(docs).collect()}
    assert [got[i] for i in range(5)] == [["BSD-3-Clause"], ["BSD-2-Clause"], ["MPL-2.0"], [], ["GPL-2.0-only"]]


def test_long_runs_leave_the_memory_of_the_encoder():
    with open(jobs.word_vocabulary(), encoding="utf-8") as file:
        encoder = bpe.WordBpe(file.read())
    run = "字" * 2000
    first = encoder.encode([f"some {run} words {run}", run])
    assert run not in encoder.cache and "words" in encoder.cache
    assert [a.tolist() for a in encoder.encode([f"some {run} words {run}", run])] == [a.tolist() for a in first]
