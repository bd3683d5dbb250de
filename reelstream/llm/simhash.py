"""Near-duplicate detection by SimHash fingerprints.

A document's fingerprint has bit i set when bit i is set in over half of its
shingle hashes. Fingerprints that differ in few bits belong to near-copies.
They are found by meeting in the middle: two fingerprints within radius r of
each other share at least one value within r / 2 of both. So every distinct
fingerprint stands for all values in the ball of half the radius, and those
that meet at a value are linked.

The balls are shuffled by the leading bits of the values, a *cell*: one row
stands for all values of a fingerprint in that cell, and the task of the cell
enumerates them. This carries the same balls as one row per value in a small
part of the space.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.llm.components import components
from reelstream.llm.tables import written

HASH_SEED = 42
BITS = 64
_BLOCK = 1 << 16
# Values of the balls that one step of a cell's task holds in memory.
_MOST_VALUES = 1 << 23
# Distinct fingerprints for each cell, on average, before copies to other cells.
_PER_CELL = 1 << 13


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint of one text as an unsigned 64-bit number.

    A-Z are lower-cased; words are runs of anything but ASCII white space;
    a text with fewer words than ``shingle`` is one shingle, and a text without
    words, or null, has fingerprint 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    count = len(words) - last
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, count, _BLOCK):
        upto = min(count, at + _BLOCK)
        spans = zip(starts[at:upto].tolist(), ends[at + last:upto + last].tolist())
        hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 4) -> DataFrame:
    """Columns ``id, fp``: one row per row of ``docs``; ``fp`` holds the
    fingerprint's 64 bits as a signed number. Null and empty texts have 0."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("fp"))


def _masks(width: int, flips: int) -> list[int]:
    """All numbers of ``width`` bits with at most ``flips`` bits set."""
    found = last = [0]
    for _ in range(flips):
        last = [m | 1 << i for m in last for i in range(m.bit_length(), width)]
        found = found + last
    return found


def _meetings(low: np.ndarray, rows: np.ndarray, left: np.ndarray, free: int) -> Iterator[np.ndarray]:
    """Pairs (row, smallest row) of fingerprints whose balls share a value.

    ``low`` holds the lowest ``free`` bits of the fingerprints, of which
    ``left`` may still flip. Where the balls hold too many values, the highest
    free bit is settled first, once for either side, so memory stays bounded
    whatever the number of fingerprints in the cell."""
    if len(low) < 2:
        return
    sizes = np.array([len(_masks(free, k)) for k in range(int(left.max()) + 1)])
    if free and sizes[left].sum() > _MOST_VALUES:
        bit = np.uint64(1 << free - 1)
        for side in (np.uint64(0), bit):
            here = (low & bit) == side
            over = ~here & (left > 0)
            yield from _meetings(np.concatenate((low[here], low[over])) & (bit - np.uint64(1)),
                                 np.concatenate((rows[here], rows[over])),
                                 np.concatenate((left[here], left[over] - 1)), free - 1)
        return
    values, owners = [], []
    for k in range(len(sizes)):
        own = np.flatnonzero(left == k)
        if own.size:
            masks = np.array(_masks(free, k), np.uint64)
            values.append((low[own, None] ^ masks).ravel())
            owners.append(np.repeat(rows[own], masks.size))
    values, owners = np.concatenate(values), np.concatenate(owners)
    ordered = np.sort(values)
    shared = ordered[1:][ordered[1:] == ordered[:-1]]
    if not shared.size:
        return
    # A table of hashed values leaves few beside those that are shared.
    known = np.zeros(1 << 24, bool)
    known[_mixed(shared)] = True
    keep = known[_mixed(values)]
    values, owners = values[keep], owners[keep]
    order = np.lexsort((owners, values))
    values, owners = values[order], owners[order]
    first = np.concatenate(([True], values[1:] != values[:-1]))
    smallest = owners[first][np.cumsum(first) - 1]
    pairs = np.stack((owners, smallest), axis=1)[owners != smallest]
    yield np.unique(pairs, axis=0)


def _mixed(values: np.ndarray) -> np.ndarray:
    return values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links (node, smallest node reachable) that connect what a-b does."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        while not np.array_equal(new, hop := new[new]):
            new = hop
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def near_links(distinct: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``a, b`` between ids of ``distinct (fp, id)``, one row for each
    fingerprint, that connect all fingerprints at most ``radius`` bits apart.

    Fingerprints that meet at a value are all within the radius of each other,
    so linking each to the smallest id there loses no connection, and no task
    returns more links than it got fingerprints. That holds for even radii alone;
    others are refused."""
    if radius % 2:
        raise ValueError("radius is an even number")
    half = radius // 2
    count = distinct.count()
    top = min(24, max(4, math.ceil(math.log2(max(count, 1) / _PER_CELL)) if count else 4))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = np.array(_masks(top, half), np.uint64)
        used = np.array([int(m).bit_count() for m in masks], np.int8)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                fps = part.column("fp").to_numpy().view(np.uint64)
                cells = (fps >> np.uint64(BITS - top))[:, None] ^ masks
                n = masks.size
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.ravel().astype(np.int32)),
                     pa.array(np.repeat(fps.view(np.int64), n)),
                     pa.array(np.repeat(part.column("id").to_numpy(), n)),
                     pa.array(np.tile(half - used, len(fps)).astype(np.int8))],
                    names=["cell", "fp", "id", "left"])

    def meet(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        fps = cell.column("fp").to_numpy().view(np.uint64)
        ids = cell.column("id").to_numpy()
        left = cell.column("left").to_numpy().astype(np.int64)
        low = fps & np.uint64((1 << BITS - top) - 1)
        pairs = np.concatenate([np.zeros((0, 2), np.int64),
                                *_meetings(low, np.arange(len(fps)), left, BITS - top)])
        near = np.bitwise_count(fps[pairs[:, 0]] ^ fps[pairs[:, 1]]) <= radius
        a, b = _forest(pairs[near, 0], pairs[near, 1])
        return pa.table({"a": ids[a], "b": ids[b]})

    return (distinct.select("fp", "id").mapInArrow(spread, "cell int, fp long, id long, left byte")
            .groupBy("cell").applyInArrow(meet, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, radius: int = 4) -> DataFrame:
    """Columns ``id, fp, component``: every row of ``docs`` with its fingerprint
    and the smallest id reachable over fingerprints at most ``radius`` bits
    apart, its own included.

    Ids are integers. Null, empty and wordless texts share fingerprint 0 and
    link like any other; rows with equal ids count as one document; an empty
    table gives an empty result; other columns of ``docs`` are ignored. Exact
    copies meet in one distinct fingerprint before any search."""
    marked = written(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = written(marked.groupBy("fp").agg(F.min("id").alias("id")).where("id is not null"), "distinct")
    found = components(near_links(distinct, radius))
    classes = (distinct.join(found, distinct["id"] == found["node"], "left")
               .select(F.col("fp"), F.coalesce("component", "id").alias("component")))
    return marked.join(classes, "fp", "left").select("id", "fp", "component")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with only the document of smallest id from each component. Rows
    with a null id stay; repeated rows of a kept id stay too."""
    dropped = (near_duplicates(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle, radius)
               .where("id <> component").select(F.col("id").alias(id_col)).distinct())
    return docs.join(written(dropped, "near-copies"), id_col, "left_anti").select(docs.columns)
