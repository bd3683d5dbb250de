"""SentencePiece encoding, token alignment and the filter audit, against the public
libraries and plain versions, on made-up texts with all kinds of odd ones."""

import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from compare import assert_same_rows
from reelstream.llm import filter_audit, jobs, piece_bpe, token_alignment
from reelstream.llm.tables import read_table_stream

PARTS = ["a", " ", "  ", "▁", "\n", "\t", "é", "ß", "😀", "ing", "the ", "梦", "\x00", "<s>", "<0x0A>", "tion", "12", "A",
         "==", " " * 17, "'s", "<|endoftext|>", "　", "é"]
ODD = [None, "", " ", "\n", "▁", "a" * 3000, " " * 3000, "the cat sat " * 3000, "x" * 70 + " y"]


def odd_texts(n: int) -> list[str | None]:
    pick = random.Random(5)
    return [*ODD, *ODD, *["".join(pick.choices(PARTS, k=pick.randrange(12))) for _ in range(n)]]


def frame(spark, texts):
    """Texts by id, with columns whose names the operators use themselves."""
    return spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumns(
        {name: F.lit("x") for name in ("ids", "found", "alignment", "n_links", "key")})


def test_pieces_are_those_of_the_library(spark):
    known = sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model())
    texts = odd_texts(600)
    ids = piece_bpe.encode(frame(spark, texts), jobs.piece_model())
    back = {r.doc_id: r.text for r in piece_bpe.decode(ids, jobs.piece_model()).collect()}
    got = {r.doc_id: r.ids for r in ids.collect()}
    for i, text in enumerate(texts):
        want = known.encode(text or "", add_eos=True)
        assert got[i] == want and back[i] == known.decode(want), text
    assert piece_bpe.encode(frame(spark, texts).limit(0), jobs.piece_model()).count() == 0


def test_any_ids_decode_as_in_the_library():
    with open(jobs.piece_model(), "rb") as file:
        model = piece_bpe.built(file.read())
    pick = random.Random(3)
    rows = [[pick.choice([pick.randrange(len(model.pieces)), pick.randrange(3, 259)]) for _ in range(pick.randrange(6))]
            for _ in range(5000)]
    for ids, text in zip(rows, model.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist()):
        assert text == model.model.decode(ids), ids


def test_words_are_known_whatever_mark_follows():
    with open(jobs.piece_model(), "rb") as file:
        model = piece_bpe.PieceBpe(file.read())
    for text in ("harbour", "harbour,", "harbour.", "(harbour)", "harbour_x² ..."):
        assert model.encode(text).tolist() == model.model.encode(text), text
    assert [run for run in model.known if "harbour" in run] == ["▁harbour", "harbour"]


def test_memory_of_pieces_is_bounded():
    seen = piece_bpe.Remembered(str.upper, 3)
    assert [seen[x] for x in "abcda"] == [*"ABCDA"] and len(seen) <= 3
    assert seen["x" * 100] == "X" * 100 and "x" * 100 not in seen


def plain_alignment(a, sizes_a, b, sizes_b):
    """Groups of tokens between the places where both texts' tokens end."""
    ends_a, ends_b = np.cumsum([sizes_a[i] for i in a]).tolist(), np.cumsum([sizes_b[i] for i in b]).tolist()
    groups, start_a, start_b = [], 0, 0
    for end in sorted({*ends_a} & {*ends_b}):
        stop_a, stop_b = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((a[start_a:stop_a], b[start_b:stop_b]))
        start_a, start_b = stop_a, stop_b
    return groups


def test_alignment_matches_common_ends(spark):
    byte_level = tokenizers.Tokenizer.from_file(jobs.byte_vocabulary())
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model())
    sizes_b = [*map(len, piece_bpe.piece_bytes(pieces))]
    sizes_a = {i: len(token) for token, i in byte_level.get_vocab().items()}  # a letter for each byte
    texts = odd_texts(300)
    rows = token_alignment.aligned(frame(spark, texts), jobs.byte_vocabulary(), jobs.piece_model())
    flat = rows.select("doc_id", "n_links", "alignment.*")
    got = {r.doc_id: r for r in token_alignment.with_pair_counts(flat, jobs.byte_vocabulary(), jobs.piece_model()).collect()}
    shown = {r.doc_id: r for r in flat.collect()}
    want, counts = {}, Counter()
    for i, text in enumerate(texts):
        usable = text and "▁" not in text
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if usable else []
        b = pieces.encode(text) if usable else []
        want[i] = plain_alignment(a, sizes_a, b, sizes_b)
        assert (shown[i].n_a, shown[i].n_b, shown[i].n_groups) == (len(a), len(b), len(want[i]))
        assert shown[i].groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in want[i])
        counts.update((a[-1], b[-1]) for a, b in want[i])
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for i, groups in want.items():
        linked = [counts[a[-1], b[-1]] for a, b in groups]
        top = sum(n == best[b[-1]] for n, (_, b) in zip(linked, groups))
        assert (got[i].n_links, got[i].n_best, got[i].count_sum) == (len(linked), top, sum(linked))
    empty = token_alignment.aligned(frame(spark, texts).limit(0), jobs.byte_vocabulary(), jobs.piece_model())
    assert token_alignment.with_pair_counts(empty.select("alignment.links"), jobs.byte_vocabulary(), jobs.piece_model()).count() == 0


def test_pointers_reach_the_last_token_of_a_long_group():
    # Tokens of three bytes, shifted by one, overlap in one chain to the end.
    ends_a, ends_b = np.array([*range(3, 3001, 3)]), np.array([*range(1, 3000, 3), 3000])
    assert set(token_alignment.terminals(ends_a, ends_b)) == {len(ends_a) + len(ends_b) - 1}


def audited_texts():
    pick = random.Random(9)
    word = lambda: pick.choice(["w%d" % pick.randrange(90), "UP", "#", "é"])
    texts = [" ".join(word() for _ in range(pick.choice([3, 60, 80]))) for _ in range(40)]
    return [None, "", *texts, *texts[:25], *texts[:10], None, ""]


@pytest.mark.parametrize("files", [1, 100])
def test_audit_follows_smaller_ids_that_arrive_later(spark, tmp_path, files):
    texts = audited_texts()
    pick = random.Random(1)
    rows = [(i, t, pick.choice([None, "a", "b"]), 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part int")
    for start in range(len(rows), 0, -20):  # the largest ids come first
        docs.where((F.col("doc_id") < start) & (F.col("doc_id") >= start - 20)).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2, i % 3 if i % 5 else None) for i in range(0, len(texts), 2)],
                                   "doc_id long, quality int, toxic int")
    counters = filter_audit.count_failures(read_table_stream(spark, str(tmp_path), "documents", files), labels, f"{tmp_path}/audit")
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    con.register("labels", labels.toPandas())
    assert_same_rows(filter_audit.every_order(counters), con.execute(jobs.FILTER_INTERACTIONS_SQL).fetchdf())
    # Read again from the same folder, nothing is counted twice; a new file is added.
    docs.where("doc_id = 3").selectExpr("-1L doc_id", "text", "source", "part").write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    again = filter_audit.count_failures(read_table_stream(spark, str(tmp_path), "documents", files), labels, f"{tmp_path}/audit")
    assert again.agg(F.sum("n")).first()[0] == len(texts) + 1
    assert again.where("mask & 16 = 0").agg(F.sum("n")).first()[0] == len({t or "" for t in texts})


def test_audit_of_nothing_is_empty(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counters = filter_audit.count_failures(read_table_stream(spark, str(tmp_path), "documents", 1), labels, f"{tmp_path}/audit")
    assert filter_audit.every_order(counters).count() == 0
