"""How the filters of a corpus interact: what each removes in every order.

A filter that removes much may remove only what others remove as well. The audit
reads the documents as a stream of files and keeps one small counter for each part
of the corpus and each set of filters that a document fails, from which the result
of every order follows without reading a text again.

All filters but one look at a text alone. The last, exact repetition, depends on the
other documents: all copies of a text fail it but the one with the smallest id. The
audit remembers each text's smallest id with the counter it went to, in a table keyed
by the text's digest. When a smaller one arrives later, the earlier document is taken back from its counter and counted as
a repetition instead, so the counters are right after every batch, whatever the order
of the files.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstream.llm.tables import converted
from reelstream.sinks.batch_table import BatchTable
from reelstream.streaming.runner import run_stream

_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"

# Each filter's letter, and whether a text fails it, from its bytes, words (parted by
# ASCII white space) and number of characters.
TEXT_FILTERS: dict[str, Callable[[bytes, list[bytes], int], bool]] = {
    "A": lambda text, words, chars: len(words) < 50,
    "B": lambda text, words, chars: 100 * len(set(words)) < 65 * len(words),
    "C": lambda text, words, chars: 100 * (len(text) - len(text.translate(None, _CAPITALS))) > 5 * chars,
    "D": lambda text, words, chars: len(text.translate(None, _SYMBOLS)) < len(text),
}
REPEATED = "E"
_REPEATED_BIT = 1 << len(TEXT_FILTERS)

_CELL = ["part", "mask", "good", "toxic"]
_COUNTERS = "part STRING, mask INT, good INT, toxic INT, n BIGINT"
_FIRST = "STRUCT<id: BIGINT, part: STRING, mask: INT, good: INT, toxic: INT>"
_LAST_ID = 2**63 - 1


def _marked(texts: pa.Array) -> pa.Array:
    """Each text's digest and the filters that it fails, as bits."""
    keys, masks = [], []
    for text in texts.to_pylist():
        raw = (text or "").encode()
        words = raw.split()
        keys.append(blake2b(raw, digest_size=16).digest())
        masks.append(sum(fails(raw, words, len(text or "")) << i for i, fails in enumerate(TEXT_FILTERS.values())))
    return pa.StructArray.from_arrays([pa.array(keys, pa.binary()), pa.array(masks, pa.int32())], ["key", "mask"])


def count_failures(docs: DataFrame, labels: DataFrame, root: str) -> DataFrame:
    """Documents for each ``part``, ``mask`` of failed filters, ``good`` and ``toxic``.

    ``docs`` is a stream with ``doc_id, source, text``; a part is a source, the empty
    string where it is null. ``labels`` has ``doc_id, quality, toxic``; documents
    without a label are neither good nor toxic. A null text counts as empty, and a
    null id as the largest. Of rows that share text and smallest id, one counts as
    the first. All that there is to read is processed, then the stream stops.
    ``root`` is a folder that all executors reach; called again with the same one,
    only files that are new are read and added to the counters.

    A batch reads its texts once and all remembered digests once, about 50 bytes for
    each text so far, so batches should hold a good part of the corpus. Copies are
    combined before they are shuffled, however many a text has."""
    spark = docs.sparkSession
    texts = BatchTable(spark, f"{root}/texts", f"key BINARY, id BIGINT, {_COUNTERS}")
    firsts = BatchTable(spark, f"{root}/firsts", f"key BINARY, first {_FIRST}, replaced {_FIRST}")
    counters = BatchTable(spark, f"{root}/counters", _COUNTERS)
    marked = converted(docs.select("doc_id", "source", "text"), "text", "found",
                       StructType.fromDDL("key BINARY, mask INT"), _marked)
    labelled = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    rows = marked.join(labelled, "doc_id", "left").select(
        "found.key", F.coalesce("doc_id", F.lit(_LAST_ID)).alias("id"), F.coalesce("source", F.lit("")).alias("part"),
        "found.mask", F.coalesce("quality", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))

    def add(batch: DataFrame, batch_id: int) -> None:
        # Each table skips a batch that it holds, so a repeated one changes nothing.
        texts.append(batch.groupBy("key", *_CELL).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")), batch_id)
        new = texts.read_batches(batch_id - 1)
        smallest = new.groupBy("key").agg(F.min(F.struct("id", *_CELL)).alias("first"))
        known = firsts.read().groupBy("key").agg(F.min("first").alias("replaced"))
        firsts.append(smallest.join(known, "key", "left").where("replaced IS NULL OR first < replaced"), batch_id)
        counters.append(_changes(new, firsts.read_batches(batch_id - 1)), batch_id)

    run_stream(rows, add, f"{root}/_checkpoint", {"availableNow": True}).awaitTermination()
    return counters.read().groupBy(_CELL).agg(F.sum("n").alias("n")).where("n <> 0")


def _changes(new: DataFrame, firsts: DataFrame) -> DataFrame:
    """What a batch changes in the counters. All its documents count as repetitions.
    Then the first of each text is taken back from there and counted by its own
    failures, and one that it replaces goes the other way."""
    cell = lambda row, repeated, n: F.struct(
        F.col(f"{row}.part"), (F.col(f"{row}.mask") + repeated * _REPEATED_BIT).alias("mask"), F.col(f"{row}.good"),
        F.col(f"{row}.toxic"), F.lit(n).cast("long").alias("n"))
    moved = firsts.select(F.inline(F.array(cell("first", 1, -1), cell("first", 0, 1)))).union(
        firsts.where("replaced IS NOT NULL").select(F.inline(F.array(cell("replaced", 0, -1), cell("replaced", 1, 1)))))
    copies = new.select("part", (F.col("mask") + _REPEATED_BIT).alias("mask"), "good", "toxic", "n")
    return copies.union(moved).groupBy(_CELL).agg(F.sum("n").alias("n"))


def every_order(counters: DataFrame) -> DataFrame:
    """For each part, order of the filters and step, what the step's filter does.

    Columns: ``part, filter_order, step``; ``kept`` after the step; ``removed`` by it;
    ``redundant``, failing it but removed before; ``unique_fails``, failing no other;
    ``good_lost`` and ``toxic_lost`` among the removed; and ``shapley``, all that the
    filter removes over all orders, which shares out the removed documents fairly.

    What a step does depends only on which filters came before, so the counters are
    summed for each such set (80 for five filters), then listed for every order."""
    letters = [*TEXT_FILTERS, REPEATED]
    sets = 1 << len(letters)
    orders = [("".join(letters[i] for i in order), step + 1, sum(1 << i for i in order[:step]), order[step])
              for order in permutations(range(len(letters))) for step in range(len(letters))]
    listed = counters.sparkSession.createDataFrame(orders, "filter_order STRING, step INT, earlier INT, own INT")
    cases = counters.select("*", F.explode(F.sequence(F.lit(0), F.lit(sets * len(letters) - 1))).alias("case")).select(
        "*", (F.col("case") % sets).alias("earlier"), F.floor(F.col("case") / sets).cast("int").alias("own"))
    fails = F.expr("mask & shiftleft(1, own) <> 0")
    there = F.expr("mask & earlier = 0")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    found = cases.where("earlier & shiftleft(1, own) = 0").groupBy("part", "earlier", "own").agg(
        total(there & ~fails).alias("kept"), total(there & fails).alias("removed"),
        total(~there & fails).alias("redundant"), total(F.expr("mask = shiftleft(1, own)")).alias("unique_fails"),
        total(there & fails & (F.col("good") == 1)).alias("good_lost"),
        total(there & fails & (F.col("toxic") == 1)).alias("toxic_lost"))
    shapley = F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley")
    return found.join(F.broadcast(listed), ["earlier", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", shapley)
