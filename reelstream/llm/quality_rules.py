"""Quality rules on the words and lines of documents, and on lines that many
documents of a host share.

Templates, menus and notices repeat across a host's pages. A line is one of them
when more than a set share of the host's distinct documents have it. Such lines
are removed, and a document that loses most of its words with them is rejected.

Copies must not make a document look like a template. So equal texts count as one
document, and so do near-copies: texts that have next to nothing besides widely
shared lines, some perhaps with a word changed. They are told apart by the rarest
of these lines, never by a menu or notice that other documents have too. Every
text with words of its own counts by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstream.llm.tables import SPACE, SPACE_CHARS, settled, words, written

SYMBOLS = "#*$%&|<>"
# Texts with fewer words outside widely shared lines have next to nothing of their own.
_LEAST_OWN_WORDS = 5
# A line with a changed word still has its first or its last words.
_END_WORDS = 4
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _lines(text: Column) -> Column:
    """The lines that have a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACE_CHARS)) != "")


def _plain(line: Column) -> Column:
    return F.lower(F.regexp_replace(F.trim(line, F.lit(SPACE_CHARS)), f"[{SPACE}]+", " "))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_plain(line))


def _window_starts(found: Column) -> Column:
    """Positions of the 3-word windows that occur twice or more, in order, from
    the sorted (hash, position) pairs of all windows."""
    again = F.filter(found, lambda x, i: (x["h"] == F.get(found, i - 1)["h"]) | (x["h"] == F.get(found, i + 1)["h"]))
    return F.sort_array(F.transform(again, lambda x: x["i"]))


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``measures`` of whole numbers about each text.

    n_words; word_chars, the code points in words; n_symbols, the characters of
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier one;
    n_repeat_words, words in 3-word windows that the text has more than once.
    A null text counts as empty, with zeros throughout."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    count = lambda unwanted: F.length(F.regexp_replace(text, unwanted, ""))
    step = docs.select("*", words(text).alias("_words"), _lines(text).alias("_lines"))
    starts = F.when(F.size("_words") < 3, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), F.size("_words") - 3))
    window = lambda i: F.struct(F.xxhash64(*[F.get("_words", i + k) for k in range(3)]).alias("h"), i.alias("i"))
    step = step.select("*", F.sort_array(F.transform(starts, window)).alias("_windows"))
    step = step.select("*", _window_starts(F.col("_windows")).alias("_starts"))
    # A window covers three words, or as many as lie before the next one.
    cover = lambda at, k: F.least(F.lit(3), F.coalesce(F.get("_starts", k + 1) - at, F.lit(3)))
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(text) - count(f"[^{SPACE}]++"),
        "n_symbols": count(f"[^{SYMBOLS}]++"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.aggregate(F.transform("_starts", cover), F.lit(0), lambda a, b: a + b),
    }
    return step.select(*docs.columns, F.struct(*[v.cast("long").alias(k) for k, v in measures.items()]).alias("measures"))


def _line_parts(text: Column) -> Column:
    """The lines of a text, with hashes of each line and of its first and last
    words, and its number of words."""
    end = lambda line, n: F.xxhash64(F.substring_index(line, " ", n))
    return F.transform(F.array_distinct(F.transform(_lines(text), _plain)), lambda line: F.struct(
        F.xxhash64(line).alias("line"), end(line, _END_WORDS).alias("first"), end(line, -_END_WORDS).alias("last"),
        (F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1).alias("n_words")))


def template_lines(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                   max_share: float = 0.02, least_documents: int = 20) -> DataFrame:
    """Columns ``host, template``: for each host with any, the hashes of lines
    that more than ``max_share`` of its distinct texts have, and more than
    ``least_documents``, where near-copies count as one text that has the line.

    Their number is bounded by the mean number of lines in a document over
    ``max_share``, whatever the size of the host. A null host is a host too."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = written(docs.select(F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                                F.xxhash64(text).alias("text"), _line_parts(text).alias("lines")).distinct(), "host-texts")
    totals = texts.groupBy("host").agg(F.count(F.lit(1)).alias("total"))
    many = (F.col("n") > least_documents) & (F.col("n") > max_share * F.col("total"))

    # A line that many texts have begins and ends as many texts' lines do.
    ends = texts.select("host", F.explode(F.array_distinct(F.concat("lines.first", "lines.last"))).alias("end"))
    shared = (ends.groupBy("host", "end").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > least_documents)
              .join(totals, "host").where(many).groupBy("host", "total")
              .agg(F.sort_array(F.collect_list(F.struct("n", "end"))).alias("found"))
              .select("host", "total", F.col("found.end").alias("shared")))  # the rarest first
    step = texts.join(written(shared, "shared-ends"), "host")
    place = lambda end: F.nullif(F.array_position("shared", end), F.lit(0))
    placed = F.transform("lines", lambda x: F.struct(x["line"].alias("line"), x["n_words"].alias("n_words"),
                                                     place(x["first"]).alias("first"), place(x["last"]).alias("last")))
    step = settled(step.select("host", "total", "text", "lines", "shared"), "placed", placed).drop("lines", "shared")
    own_words = F.aggregate("placed", F.lit(0), lambda n, x: n + F.when(
        F.coalesce(x["first"], x["last"]).isNull(), x["n_words"]).otherwise(0))
    rarest = F.array_min(F.concat("placed.first", "placed.last"))
    document = F.when(own_words < _LEAST_OWN_WORDS, F.struct(F.lit(None).cast("long").alias("text"), rarest.alias("rarest"))).otherwise(
        F.struct(F.col("text"), F.lit(None).cast("long").alias("rarest")))
    wide = F.filter("placed", lambda x: x["first"].isNotNull() & x["last"].isNotNull())
    rows = step.select("host", "total", document.alias("document"), F.explode(F.transform(wide, lambda x: x["line"])).alias("line"))
    return (rows.distinct().groupBy("host", "total", "line").agg(F.count(F.lit(1)).alias("n")).where(many)
            .groupBy("host").agg(F.collect_list("line").alias("template")))


def judged(docs: DataFrame, text_col: str = "text", host_col: str = "source", max_share: float = 0.02,
           least_documents: int = 20, least_words: int = 50, max_repeated: float = 0.5,
           max_removed: float = 0.7) -> DataFrame:
    """``docs`` with ``measures``, ``base_failed``, ``clean_text`` and ``kept``.

    ``base_failed`` marks texts with under ``least_words`` words, or with over
    ``max_repeated`` of their words in repeated windows. ``clean_text`` is the
    text without its host's template lines. ``kept`` is false for those that
    failed and those that lost over ``max_removed`` of their words.

    Every row is judged by itself, so repeated rows and null ids stay; null
    texts count as empty and fail; an empty table gives an empty result. Other
    columns named like these results are replaced."""
    docs = docs.drop("measures", "base_failed", "clean_text", "kept")
    found = written(template_lines(docs, text_col, host_col, max_share, least_documents), "template-lines")
    host = F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    step = with_measures(docs.withColumn("_host", host), text_col)
    step = step.join(found.select(F.col("host").alias("_host"), F.col("template").alias("_template")), "_host", "left")
    is_template = lambda line: F.coalesce(F.array_contains("_template", _line_hash(line)), F.lit(False))
    text = F.col(text_col)
    clean = F.when(F.col("_template").isNull(), text).otherwise(
        F.array_join(F.filter(F.split(text, "\n"), lambda line: ~is_template(line)), "\n"))
    step = step.withColumn("clean_text", clean)
    n = F.col("measures.n_words")
    failed = (n < least_words) | (F.col("measures.n_repeat_words") > max_repeated * n)
    left = F.when(F.col("_template").isNull(), n).otherwise(F.size(words(F.coalesce("clean_text", F.lit("")))))
    verdict = F.struct("measures", failed.alias("base_failed"), "clean_text",
                       (~failed & (left >= (1 - max_removed) * n)).alias("kept"))
    return settled(step, "_verdict", verdict).select(*docs.columns, "_verdict.*")
