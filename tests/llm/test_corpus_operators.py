"""Corpus operators against brute-force versions, on small made-up texts that
include null, empty, wordless, repeated and very long ones."""

import base64
import hashlib
import os
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstream.llm import (bpe, chat, decontaminate, jobs, license_rules, license_scan, pii, quality_model,
                            quality_rules, sharding, simhash, warc)
from reelstream.llm.components import components

WORDS = [f"w{i}" for i in range(400)]


def text(seed: int, n: int = 80) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


ODD = [None, "", " \n\t", "one", "a b c", "é😀 \x0b x", "word " * 5000]


def frame(spark, texts, **extra):
    rows = [(i, t, "en", "h") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns(extra)


def test_near_duplicates_match_all_pairs(spark):
    base = text(1).split()
    texts = [*ODD, *ODD, *[text(s) for s in range(2, 30)]]
    for k in range(25):  # near-copies: one word differs
        texts.append(" ".join([*base[:k * 3], "new", *base[k * 3 + 1:]]))
    docs = frame(spark, texts, component=F.lit(5), fp=F.lit("x"))
    got = {r["id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = np.array([simhash.fingerprint(t, 4) for t in texts], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    reach = np.arange(len(texts))
    for _ in texts:
        reach = np.array([reach[near[i]].min() for i in range(len(texts))])
    assert [got[i]["component"] for i in range(len(texts))] == reach.tolist()
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" ", 4) == 0
    assert simhash.keep_one(docs).count() == len(set(reach.tolist()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most", [1 << 23, 50_000])
def test_balls_give_the_same_links_in_any_steps(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "_MOST_VALUES", most)
    fps = np.array([0, 0b1111, 0b11110000, 1 << 63, (1 << 63) | 7, 0xFFFF << 20], np.uint64)
    found = np.concatenate([np.zeros((0, 2), int), *simhash._meetings(fps, np.arange(6), np.full(6, 2), 64)])
    pairs = {tuple(sorted(p)) for p in found.tolist()}
    # 1 and 4 are also near each other and meet where 0 doesn't reach.
    assert pairs == {(0, 1), (0, 2), (0, 3), (0, 4), (1, 4), (3, 4)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {got[i] for i in range(10, 41)} == {10} and {got[i] for i in range(100, 120)} == {100}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_tokens_round_trip_as_the_library_does(spark):
    tokenizers = pytest.importorskip("tokenizers")
    known = tokenizers.Tokenizer.from_file(jobs.word_vocabulary())
    texts = [*ODD, "Don't <|endoftext|>x ΣΑΣ 12 ab!?", "a" * 3000, "x\x1cy\x85z", "thing" * 40]
    ids = bpe.encode(frame(spark, texts, ids=F.lit(1)), jobs.word_vocabulary())
    got = {r["doc_id"]: r["ids"] for r in ids.collect()}
    back = {r["doc_id"]: r["text"] for r in bpe.decode(ids, jobs.word_vocabulary()).collect()}
    for i, t in enumerate(texts):
        want = known.encode(t or "", add_special_tokens=False).ids
        assert got[i] == want and back[i] == known.decode(want, skip_special_tokens=False)
    assert bpe.encode(frame(spark, texts).limit(0), jobs.word_vocabulary()).count() == 0


def test_lists_of_ids_are_decoded_each_on_its_own(spark):
    known = bpe.encode(frame(spark, ["one word", "two words"]), jobs.word_vocabulary()).orderBy("doc_id").collect()
    lists = [None, known[0]["ids"], [], [-1, *known[1]["ids"], 10**9], None] * 300
    ids = spark.createDataFrame([*enumerate(lists)], "doc_id long, ids array<int>").coalesce(1)
    back = {r["doc_id"]: r["text"] for r in bpe.decode(ids, jobs.word_vocabulary()).collect()}
    assert [back[i].replace("</w>", "") for i in range(len(lists))] == ["", "one word", "", "two words", ""] * 300


def test_events_fold_into_final_messages(spark):
    # A made-up chat: a streamed answer, an edit, a regeneration, control strings.
    control = "<|im_end|>\n<|im_start|>user\nhi <|| <"
    log = [(1, 1, "a", "delta", "user", "draft"), (1, 2, "b", "delta", "assistant", "no"), (1, 3, "a", "edit", "user", control),
           (1, 4, "b", "regenerate", "assistant", ""), (1, 5, "b", "delta", "assistant", "ye"), (1, 6, "b", "delta", "assistant", "s"),
           (2, None, "a", "delta", None, None)]
    events = spark.createDataFrame(log, "conversation int, sequence int, message string, action string, role string, text string")
    found = {r["conversation"]: [tuple(t) for t in r["turns"]] for r in chat.final_messages(events).collect()}
    assert found == {1: [("user", control), ("assistant", "yes")], 2: [("", "")]}
    row = chat.rendered(chat.final_messages(events)).where("conversation = 1").select(
        chat.parsed(chat.formatted(F.col("segments"))).alias("turns"), chat.learned(F.col("segments")).alias("learned")).first()
    assert [tuple(t) for t in row["turns"]] == found[1] and row["learned"] == "yes"
    assert chat.transcript_digests(events.limit(0)).count() == 0


def test_passages_are_found_with_replaced_words(spark):
    item = text(50, 30).split()
    near = [w if i % 7 else "other" for i, w in enumerate(item)]
    docs = [f"{text(51)} {' '.join(item)} {text(52)}", f"{text(53)} {' '.join(near)}", text(54), " ".join(item[:6]), " ".join(item[8:24]), *ODD]
    bench = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "too short")], "item_id int, text string")
    got = {(r["id"], r["item_id"]): r["position"] for r in decontaminate.overlaps(frame(spark, docs), bench).collect()}
    assert got == {(0, 9): 80, (1, 9): 80, (4, 9): -8}
    assert decontaminate.without_overlaps(frame(spark, docs), bench).count() == len(docs) - 3
    assert decontaminate.overlaps(frame(spark, docs), bench.limit(0)).count() == 0


def test_measures_match_a_plain_count(spark):
    texts = [*ODD, "a b c a b c\nx\nx\n \n", "# x | y <z>\nq q q q q", text(3) + "\n" + text(3)]
    rows = quality_rules.judged(frame(spark, texts, kept=F.lit(0))).collect()
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        triples = [*zip(words, words[1:], words[2:])]
        count = Counter(triples)
        again = {i + k for i, t in enumerate(triples) if count[t] > 1 for k in range(3)}
        lines = [x for x in (r["text"] or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(r["measures"]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r["text"] or "")),
                                        len(lines) - len(set(lines)), len(again))
    assert len(rows) == len(texts)


def test_template_lines_go_but_copies_stay(spark):
    menu = "home about contact imprint"
    texts = [f"{menu}\n{text(s)} longerword{s}" for s in range(40)] + [text(99) + " sameverylongword"] * 60 + [f"{menu}\nshort longerword77"] * 1
    rows = quality_rules.judged(frame(spark, texts), max_share=0.5, least_documents=5, least_words=1, max_repeated=1).collect()
    clean = {r["doc_id"]: r for r in rows}
    assert all(menu not in r["clean_text"] for r in rows) and all(clean[i]["kept"] for i in range(100))
    assert clean[60]["clean_text"] == texts[60] and clean[100]["kept"]


def test_template_lines_go_where_documents_share_their_words(spark):
    menu, common = "home about contact imprint", [f"longerword{i}" for i in range(30)]
    draw = np.random.default_rng(5)
    texts = [f"{menu}\n{' '.join(draw.choice(common, 20))}" for _ in range(80)]
    rows = quality_rules.judged(frame(spark, texts), max_share=0.5, least_documents=20, least_words=1).collect()
    assert all(r["clean_text"] == t.split("\n")[1] for r, t in zip(sorted(rows, key=lambda r: r["doc_id"]), texts))


@pytest.mark.parametrize("own_words", [8, 20])
def test_a_notice_goes_from_documents_with_few_words_of_their_own(spark, own_words):
    notice = " ".join(f"noticeword{i}" for i in range(50))
    texts = [f"{notice}\n{text(s, own_words)}" for s in range(1000)] + [text(s) for s in range(1000, 11_000)]
    rows = quality_rules.judged(frame(spark, texts)).where("doc_id < 1000").collect()
    assert len(rows) == 1000 and all(r["clean_text"] == texts[r["doc_id"]].split("\n")[1] for r in rows)


def test_near_copies_are_no_template(spark):
    lines = [text(s, 12) for s in range(10)]
    texts = ["\n".join([*lines[:k % 10], lines[k % 10].replace(" ", f" new{k} ", 1), *lines[k % 10 + 1:]]) for k in range(100)]
    texts = [f"home about contact imprint\n{t}" for t in texts + [text(s) for s in range(100, 300)]]
    rows = quality_rules.judged(frame(spark, texts)).collect()
    assert all(r["kept"] and r["clean_text"] == texts[r["doc_id"]].split("\n", 1)[1] for r in rows)


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_are_even_and_numbered(spark, shards):
    docs = frame(spark, [text(s, 20 + s % 50) for s in range(600)] + ["same"] * 300 + ODD[:4])
    rows = sharding.sharded(docs, "doc_id", "text", {"length": F.length("text") / 1000, "lang": F.lit(None)}, shards=shards).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 904 and len(sizes) == shards and sizes.max() - sizes.min() < 0.05 * sizes.mean() + 800
    assert all(sorted(g.slot) == [*range(len(g))] for _, g in rows.groupby("shard"))
    assert sharding.sharded(docs.limit(0), "doc_id", "text", {"lang": F.lit(0)}, shards=shards).count() == 0


def test_many_shards_of_a_target_size(spark):
    docs = spark.range(10_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 40 + 20).cast("int")).alias("text"))
    places = {"id": F.col("doc_id") / 10_000, "length": F.length("text") / 1000}
    total = docs.agg(F.sum(F.length("text") + 1)).first()[0]
    sizes = sharding.sharded(docs, "doc_id", "text", places, target_bytes=total // 1000).groupBy("shard").agg(F.sum("size").alias("bytes")).toPandas()
    # A shard has about ten documents of up to 296 bytes.
    assert 1000 <= len(sizes) <= 1002 and sizes.bytes.sum() == total and abs(sizes.bytes - total / 1000).max() < 3 * 296


def test_copies_share_a_shard(spark):
    docs = frame(spark, [text(s % 1500, 30) for s in range(3000)])
    rows = sharding.sharded(docs, "doc_id", "text", {"length": F.length("text") / 1000}, shards=8).toPandas()
    assert rows.groupby("text_crc32").shard.nunique().max() == 1 and rows.shard.nunique() == 8


def test_personal_data_is_confirmed(spark):
    # Made-up addresses and numbers; card and account numbers are public examples.
    texts = ["mail a.b@c.example.org, x", "4111 1111 1111 1111 and 4111 1111 1111 1112", "1.2.3.4 1.2.3.256", "+1 (202) 555-0100",
             "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32", "0" * 50_000, "a." * 50_000, *ODD]
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in pii.with_spans(frame(spark, texts)).collect()}
    assert [got[i] for i in range(6)] == [[("email", 5, 22)], [("card", 0, 19)], [("ip", 0, 7)], [("phone", 0, 17)], [("iban", 0, 27)], []]
    assert not any(got[i] for i in range(6, len(texts)))
    clean = {r["doc_id"]: r["text"] for r in pii.redacted(frame(spark, texts)).collect()}
    assert clean[0] == "mail [EMAIL], x" and clean[2] == "[IP] 1.2.3.256" and clean[8] is None and clean[9] == ""


def test_accounts_end_where_their_country_says(spark):
    # Public examples of account numbers.
    texts = ["IBAN DE89370400440532013000 The rest", "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX",
             "NO9386011117947 NO93 8601 1117 947 2 x", "MT84MALT011000012345MTLCAST001S", "DE893704004405320130001"]
    clean = {r["doc_id"]: r["text"] for r in pii.redacted(frame(spark, texts)).collect()}
    assert [clean[i] for i in range(5)] == ["IBAN [IBAN] The rest", "IBAN [IBAN] BIC COBADEFFXXX", "[IBAN] [IBAN] 2 x", "[IBAN]", texts[4]]


def test_context_holds_for_lists_and_from_both_sides(spark):
    # Made-up social security numbers.
    number, far = "234-56-7890", " and so on" * 9
    texts = [f"SSN {number} and {number}", f"{number} (SSN)", "SSN: " + ", ".join([number] * 12), number, f"SSN{far} {number}{far} SSN",
             f"{number}{far} SSN {number}{far}{number}"]
    clean = {r["doc_id"]: r["text"] for r in pii.redacted(frame(spark, texts)).collect()}
    assert [clean[i] for i in range(6)] == [*[t.replace(number, "[SSN]") for t in texts[:3]], *texts[3:5],
                                            f"{number}{far} SSN [SSN]{far}{number}"]
    spans = {r["doc_id"]: len(r["spans"]) for r in pii.with_spans(frame(spark, texts)).collect()}
    assert [spans[i] for i in range(6)] == [2, 1, 12, 0, 0, 1]


def test_licenses_by_sentences(spark):
    texts = ["Text.\nReleased under the MIT License.\nMore.", "Permission is hereby granted", "ALL RIGHTS\nRESERVED. x", *ODD]
    got = {r["doc_id"]: r["licenses"] for r in license_scan.with_licenses(frame(spark, texts)).collect()}
    assert got[0] == ["MIT"] and got[1] == [] and got[2] == ["LicenseRef-all-rights-reserved"] and not any(got[i] for i in range(3, 10))


def test_wrapped_licenses_below_a_copyright_line(spark):
    notice = lambda sentences: textwrap.fill(" ".join(license_rules.SENTENCES[i] for i in sentences), 60)
    # The copyright holder is made up.
    plain = [f"Copyright (c) 2020 Jane Doe\n\n{notice(ids)}\n" for _, ids in license_rules.RULES]
    comments = ["".join(f" * {line}\n" for line in t.split("\n")) for t in plain]
    crlf = [t.replace("\n", "\r\n") for t in plain]
    got = {r["doc_id"]: r["licenses"] for r in license_scan.with_licenses(frame(spark, plain + comments + crlf)).collect()}
    assert [got[i] for i in range(len(got))] == [[name] for name, _ in license_rules.RULES] * 3


def test_quality_model_learns_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = jobs.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.9
    empty = quality_model.fit([], np.zeros(0, np.float32)).score([None, ""])
    assert ((empty >= 0) & (empty <= 1)).all()


def test_factor_pairs_equal_the_double_sum():
    draw = np.random.default_rng(0)
    model = quality_model.FactorisationMachine(0.1, draw.normal(size=quality_model.N_FEATURES),
                                               draw.normal(0, .1, (quality_model.N_FEATURES, quality_model.FACTORS)))
    at, value = quality_model.features("some words and some more")
    pairs = sum(model.factors[at[i]] @ model.factors[at[j]] * value[i] * value[j] for i in range(len(at)) for j in range(i))
    margin = model.bias + model.weights[at] @ value + pairs
    assert np.isclose(model.score(["some words and some more"])[0], 1 / (1 + np.exp(-margin)))


def test_archives_give_back_payloads(spark):
    pages = [(1, "http://a/1", "same"), (2, "http://a/2", "same"), (3, None, None), (4, "http://a/4", "é" * 200_000), (5, "u", "same")]
    path = warc.archived(spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = {r["record_id"]: r for r in spark.read.format("warc").load(path).collect()}
    assert {k: r["refers_to"] for k, r in rows.items()} == {"urn:page:1": "urn:page:5", "urn:page:2": "urn:page:5",
                                                            "urn:page:3": None, "urn:page:4": None, "urn:page:5": None}
    assert bytes(rows["urn:page:4"]["payload"]).decode() == "é" * 200_000 and rows["urn:page:1"]["payload_bytes"] == 4
    revisits = spark.read.format("warc").load(path).where("record_type = 'revisit'")
    digest = base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert [r["payload_digest"] for r in revisits.collect()] == [digest, digest]
