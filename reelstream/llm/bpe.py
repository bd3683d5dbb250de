"""Byte-pair encoding and decoding with a given word-level vocabulary.

The vocabulary is a ``tokenizers`` JSON file of a BPE model whose words end in
a marker such as ``</w>``: texts are composed (NFC), white space separates,
letters are lower-cased, and each piece of letters, one digit or signs is
encoded by merging adjacent parts in the order of their ranks.

A piece is held as its parts beside the array of ranks at their boundaries. The
lowest rank is looked for again and again, its boundary goes and the two
neighbouring ranks are refreshed. Pieces of one length take these steps
together, as rows of one array, since each step takes one part from every row.
Long pieces keep the candidates in a heap instead, with the same result, so a
text without spaces doesn't take quadratic time.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby, pairwise
from pathlib import Path
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

_NEVER = 1 << 60
_LONG_PIECE = 64
_MOST_CACHED = 300_000
_BATCH = 500
# White space that str.split() knows but the vocabulary's pattern does not.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"
_SPACE = regex.compile(r"[\t-\r \x85\xa0  -     　]+")


def _without(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """All values but the one at ``at`` of each row."""
    keep = np.ones(rows.shape, bool)
    keep[np.arange(len(rows)), at] = False
    return rows[keep]


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable bytes stand for themselves, others for letters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordBpe:
    """Encodes and decodes texts with one vocabulary file's contents."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        # Parts are held by id. A pair of ids gives the rank of its merge, and
        # the rank gives the id of the merged part.
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = [(self.vocab[x], self.vocab[y]) for x, y in merges]
        self.merged = np.array([self.vocab[x + y] for x, y in merges], np.int64)
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.ranks = dict(zip(keys.tolist(), range(len(keys))))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile(f"({'|'.join(map(regex.escape, self.special)) or '(?!)'})")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        letters = byte_letters()
        self.inner = np.array([self.vocab[c] for c in letters], np.int64)
        self.final = np.array([self.vocab[c + (model.get("end_of_word_suffix") or "")] for c in letters], np.int64)
        tokens = {i: t for t, i in chain(self.vocab.items(), self.special.items())}
        self.tokens = [tokens.get(i, "") for i in range(max(tokens) + 1)]
        self.cache: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of pairs of parts; those that never merge come last."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], _NEVER)

    def merge(self, pieces: list[bytes]) -> dict[bytes, list[int]]:
        """The ids of each piece, given in UTF-8."""
        done: dict[bytes, list[int]] = {}
        for size, same in groupby(sorted(pieces, key=len), key=len):
            same = [*same]
            if size > _LONG_PIECE:
                done |= {p: self._merge_long(p) for p in same}
                continue
            letters = np.frombuffer(b"".join(same), np.uint8).reshape(-1, size)
            parts = self.inner[letters]
            parts[:, -1] = self.final[letters[:, -1]]
            ranks, own = self._rank(parts[:, :-1], parts[:, 1:]), np.arange(len(same))
            while own.size:
                n, width = parts.shape
                low = ranks.min(axis=1, initial=_NEVER)
                ended = low == _NEVER
                done |= zip([same[i] for i in own[ended]], parts[ended].tolist())
                parts, ranks, own, low = parts[~ended], ranks[~ended], own[~ended], low[~ended]
                if not own.size:
                    break
                n, row, at = len(own), np.arange(len(own)), ranks.argmin(axis=1)
                parts[row, at] = self.merged[low]
                parts = _without(parts, at + 1).reshape(n, width - 1)
                ranks = _without(ranks, at).reshape(n, width - 2)
                for side, has in ((at - 1, at > 0), (at, at < width - 2)):
                    r, i = row[has], side[has]
                    ranks[r, i] = self._rank(parts[r, i], parts[r, i + 1])
        return done

    def _merge_long(self, piece: bytes) -> list[int]:
        parts = [*self.inner[[*piece[:-1]]].tolist(), int(self.final[piece[-1]])]
        rank, merged, n = self.ranks.get, self.merged.tolist(), len(parts)
        before, after = [*range(-1, n - 1)], [*range(1, n + 1)]
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                if (r := rank(a << 32 | b)) is not None]
        heapq.heapify(heap)
        while heap:
            low, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue  # one of the two has been merged meanwhile
            part = parts[i] = merged[low]
            parts[j], after[i] = -1, after[j]
            if (j := after[i]) < n:
                before[j] = i
                if (r := rank(part << 32 | parts[j])) is not None:
                    heapq.heappush(heap, (r, i, part, parts[j]))
            if (h := before[i]) >= 0 and (r := rank(parts[h] << 32 | part)) is not None:
                heapq.heappush(heap, (r, h, parts[h], part))
        return [p for p in parts if p >= 0]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """The ids of runs of anything but white space, as 32-bit numbers; runs
        never merge."""
        # Letter by letter, so a sigma keeps one form wherever it stands.
        split = {w: [p.encode() for p in self.pieces.findall(normalize("NFC", w).replace("Σ", "σ").lower())]
                 for w in words}
        ids = self.merge([*set(chain.from_iterable(split.values()))])
        packed = {p: array("i", i).tobytes() for p, i in ids.items()}
        return {w: b"".join([packed[p] for p in pieces]) for w, pieces in split.items()}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of whole texts; strings of special tokens give their ids."""
        runs = [self._runs(t) for t in texts]
        new = set(chain.from_iterable(runs)) - self.cache.keys()
        if len(self.cache) + len(new) > _MOST_CACHED:
            self.cache = {}
            new = set(chain.from_iterable(runs))
        self.cache |= self._learn(new - self.special.keys())
        self.cache |= {t: array("i", [i]).tobytes() for t, i in self.special.items()}
        ids = self.cache.__getitem__
        found = [np.frombuffer(b"".join(map(ids, run)), np.int32) for run in runs]
        # Long runs seldom come again, and would fill the memory.
        for run in new:
            if len(run) > _LONG_PIECE and run not in self.special:
                del self.cache[run]
        return found

    def _runs(self, text: str) -> list[str]:
        """What white space and special tokens separate, these included."""
        if any(token in text for token in self.special):
            parts = self.split_special.split(text)
            return [*chain.from_iterable([p] if p in self.special else self._runs(p) for p in parts)]
        if any(c in text for c in _NOT_SPACE):
            return [w for w in _SPACE.split(text) if w]
        return text.split()

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, joined by spaces, as the vocabulary has no
        decoder of its own. Ids outside the vocabulary are left out."""
        tokens, n = self.tokens, len(self.tokens)
        return " ".join([tokens[i] for i in ids if 0 <= i < n and tokens[i]])


@lru_cache(maxsize=2)
def _built(content: str) -> WordBpe:
    """One encoder for all tasks of a worker, so its cache lasts."""
    return WordBpe(content)


def _shared(spark: SparkSession, vocabulary: str) -> Broadcast:
    """The contents of a vocabulary file on the driver, a few MB."""
    return spark.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))


def _replaced(docs: DataFrame, old: str, new: str, kind: DataType,
              convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``docs`` with column ``old`` last, converted and named ``new``. Rows pass
    in small slices, so a worker holds few of them whatever their length."""
    rest = [c for c in docs.columns if c not in (old, new)]
    rows = docs.select(*rest, old)
    schema = StructType([*rows.schema.fields[:-1], StructField(new, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH):
                part = batch.slice(at, _BATCH)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], convert(part.columns[-1])], [*rest, new])

    return rows.mapInArrow(run, schema)


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, an array of int, in place
    of the text.

    Null and empty texts give an empty array. ``vocabulary`` is the path of the
    vocabulary file on the driver. A column named ``ids_col`` is replaced."""
    content = _shared(docs.sparkSession, vocabulary)

    def ids(texts: pa.Array) -> pa.Array:
        found = _built(content.value).encode([t or "" for t in texts.to_pylist()])
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(found))

    return _replaced(docs, text_col, ids_col, ArrayType(IntegerType()), ids)


def decode(docs: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``docs`` with the text that each array of ids stands for in place of the
    ids; null and empty arrays give an empty text."""
    content = _shared(docs.sparkSession, vocabulary)

    def texts(ids: pa.Array) -> pa.Array:
        decode = _built(content.value).decode
        # All ids become numbers at once; list by list, that takes longer than decoding.
        values = ids.flatten().to_numpy(zero_copy_only=False).tolist()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)).tolist()
        return pa.array([decode(values[start:end]) for start, end in pairwise([0, *ends])], pa.string())

    return _replaced(docs, ids_col, text_col, StringType(), texts)
