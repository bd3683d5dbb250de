"""Benchmark passages found in training texts, also where words were replaced.

A spaced seed is a mask over consecutive words of which some positions don't
count. Hashes of the positions that count are joined between the benchmark and
the documents, so a seed still hits when a word it ignores was replaced. Each
hit lines up a document with a benchmark item, and the words around it decide:
a document is contaminated where ``WINDOW`` aligned words, or a whole shorter
item, agree but for ``MOST_REPLACED`` of them (of a shorter item, in proportion).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstream.llm.tables import settled, written

# Between them, these masks hit every window of 13 words in which at most two
# were replaced. 1: the word counts.
MASKS = ("1111011", "111010011")
# Items of fewer words get masks over the whole item, shorter ones than LEAST_WORDS
# none: such phrases stand in many texts by chance.
MASKED_WORDS, LEAST_WORDS = 10, 5
WINDOW = 13
MOST_REPLACED = 2
_MOST_BROADCAST = 1_000_000


# Scripts that put no spaces between words: Thai and Lao, Burmese, Khmer, Japanese
# syllables, Chinese characters. Ranges are far faster than names of scripts.
_UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def _tokens(text: Column) -> Column:
    """Lower-case runs of letters and digits; single characters in scripts without
    spaces."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    apart = F.when(lower.rlike(_UNSPACED), F.regexp_replace(lower, f"({_UNSPACED})", " $1 ")).otherwise(lower)
    plain = F.trim(F.regexp_replace(apart, r"[^\p{L}\p{N}]+", " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))


def _short_masks(size: int) -> list[str]:
    """Masks for items of ``size`` words: all of them, or, where one may be replaced,
    masks that each leave out every third word. Words left out at an end are not part
    of the mask, so a text may also begin or end there."""
    if size * MOST_REPLACED < WINDOW:
        return ["1" * size]
    return sorted({"".join("0" if i % 3 == r else "1" for i in range(size)).strip("0") for r in range(3)})


def _seeds(rows: DataFrame, key: str, masks: list[str]) -> DataFrame:
    """Columns ``key, at, seed``: a row for each mask at each word of ``tokens``."""
    least = min(map(len, masks))
    starts = F.when(F.size("tokens") >= least, F.sequence(F.lit(0), F.size("tokens") - least))
    counted = lambda mask, i: [F.get("tokens", i + k) for k, c in enumerate(mask) if c == "1"]
    whole = lambda mask, i: i + len(mask) <= F.size("tokens")
    seeds = lambda i: F.struct(i.alias("at"), *[
        F.when(whole(mask, i), F.xxhash64(F.lit(int(mask, 2)), *counted(mask, i))).alias(f"seed{n}") for n, mask in enumerate(masks)])
    # An outer explode keeps the optimizer from computing the seeds twice.
    step = rows.select(key, F.inline_outer(F.transform(starts, seeds)))
    return step.select(key, "at", F.explode(F.array(*[f"seed{n}" for n in range(len(masks))])).alias("seed")).where("seed is not null")


def overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Columns ``id, item_id, position, matched``: for each document and item
    that overlap, the word where the item would begin, and how many of the
    item's words stand in their place there, for the place with most.

    Documents need an id; rows with a null id are passed over, and those that
    share an id count as one document. Null and empty texts overlap with
    nothing, nor do items of fewer than ``LEAST_WORDS`` words. Of places with equally
    many words the first wins. Empty tables give an empty
    result; other columns don't matter. The benchmark's seeds are broadcast up
    to ``_MOST_BROADCAST`` of them, else both sides are shuffled."""
    items = written(benchmark.select(F.col(item_id_col).alias("item_id"), _tokens(F.col(item_text_col)).alias("item"))
                    .where("item_id is not null"), "items")
    tokens = items.withColumnRenamed("item", "tokens")
    seeds, masks = _seeds(tokens.where(F.size("tokens") >= MASKED_WORDS), "item_id", [*MASKS]), [*MASKS]
    # Documents get the masks of short items only where the benchmark has such items.
    short = tokens.where(F.size("tokens").between(LEAST_WORDS, MASKED_WORDS - 1)).select(F.size("tokens")).distinct()
    for size in sorted(r[0] for r in short.collect()):
        seeds = seeds.unionByName(_seeds(tokens.where(F.size("tokens") == size), "item_id", _short_masks(size)))
        masks += [mask for mask in _short_masks(size) if mask not in masks]
    known = written(seeds.withColumnRenamed("at", "item_at"), "seeds")
    if known.count() <= _MOST_BROADCAST:
        known = F.broadcast(known)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    tokens = settled(texts, "tokens", _tokens(F.col("text"))).drop("text")
    hits = _seeds(tokens, "id", masks).join(known, "seed")
    hits = written(hits.groupBy("id", "item_id", (F.col("at") - F.col("item_at")).alias("position"))
                   .agg(F.min("item_at").alias("first"), F.max("item_at").alias("last")), "hits")
    lined = settled(texts.join(hits, "id").join(items, "item_id"), "tokens", _tokens(F.col("text"))).drop("text")
    agree = F.transform("item", lambda word, i: F.coalesce(
        F.when(F.col("position") + i >= 0, F.get("tokens", F.col("position") + i)) == word, F.lit(False)).cast("int"))
    lined = settled(lined, "agree", agree).drop("tokens", "item")
    size = F.least(F.lit(WINDOW), F.size("agree"))
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    begin = F.greatest(F.lit(0), F.least(F.col("first"), F.size("agree") - size) - WINDOW)
    windows = F.sequence(begin, F.greatest(begin, F.least(F.col("last"), F.size("agree") - size)))
    near = F.exists(windows, lambda k: total(F.slice("agree", k + 1, size)) >= size - F.floor(size * MOST_REPLACED / WINDOW))
    return (lined.where(near).groupBy("id", "item_id")
            .agg(F.max(F.struct(total(F.col("agree")).alias("matched"), (-F.col("position")).alias("place"))).alias("best"))
            .select("id", "item_id", (-F.col("best.place")).alias("position"), "best.matched"))


def without_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that overlap with a benchmark item. Rows with a
    null id stay."""
    found = written(overlaps(docs, benchmark, id_col, text_col).select(F.col("id").alias(id_col)).distinct(), "contaminated")
    return docs.join(found, id_col, "left_anti").select(docs.columns)
