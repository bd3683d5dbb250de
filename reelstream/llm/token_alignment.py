"""Alignment of two tokenizations of the same texts.

A byte-level BPE vocabulary (A) and a SentencePiece model (B) cut each text into
tokens. The places where tokens of both end together cut it into groups, the
smallest stretches that both spell with whole tokens. They are found by pointer
jumping: every token points to the token farthest to the right that it shares a
byte with, B's where both end together. Then all pointers are replaced by those of
their targets, which doubles their reach each time, until each token points to the
last one of its group.

The two tokens that end a group are linked. Of two tokens that end together one
ends the other, so the possible pairs of ids follow from the vocabularies alone
(about 324,000 for vocabularies of 50,000 and 32,000). That bounds the table of how
often each pair is linked in a corpus of any size, which every task then holds.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from reelstream.llm.bpe import byte_letters
from reelstream.llm.piece_bpe import piece_bytes
from reelstream.llm.tables import converted

# How byte-level vocabularies cut texts before merging.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ALIGNMENT = "n_a INT, n_b INT, n_groups INT, groups STRING, links ARRAY<INT>"
# Characters of short texts that are aligned at a time.
_RUN_CHARS = 1 << 17


def terminals(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each token of A, then of B, the last token of its group, by number.

    Takes the ascending byte offsets at which the tokens end; both last tokens end
    together."""
    n = len(ends_a)
    # The other text's token that covers a token's last byte reaches at least as far.
    over_a = n + np.searchsorted(ends_b, ends_a)
    over_b = np.searchsorted(ends_a, ends_b)
    own = np.arange(n, n + len(ends_b))
    pointer = np.concatenate([over_a, np.where(ends_a[over_b] > ends_b, over_b, own)])
    while not np.array_equal(farther := pointer[pointer], pointer):
        pointer = farther
    return pointer


class Aligner:
    """Both vocabularies, from their files' contents."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        spec = json.loads(byte_vocabulary)
        special = {t["content"] for t in spec["added_tokens"]}
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes([value[c] for c in token]): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.bytes_b = piece_bytes(self.b)
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes_a[[*ranks.values()]] = [*map(len, ranks)]
        self.sizes_b = np.array([*map(len, self.bytes_b)])
        self.pairs = self._possible_pairs(ranks)
        # Each id of A, then of B, before a comma, a bar and a semicolon.
        ids = [*range(len(self.sizes_a)), *range(len(self.sizes_b))]
        self.written = [f"{i}{mark}" for mark in ",|;" for i in ids]

    def _possible_pairs(self, ranks: dict[bytes, int]) -> np.ndarray:
        """All pairs of ids, one of which ends the other, as ``a << 32 | b``."""
        same: dict[bytes, list[int]] = {}
        for i, text in enumerate(self.bytes_b):
            same.setdefault(text, []).append(i)
        found = {a << 32 | b for text, a in ranks.items() for n in range(len(text)) for b in same.get(text[n:], ())}
        found |= {ranks[text[n:]] << 32 | b for text, ids in same.items() for n in range(1, len(text))
                  if text[n:] in ranks for b in ids}
        return np.array(sorted(found))

    def _tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of both tokenizations, or none where they don't spell the text."""
        if not text:
            return [], []
        # A's tokens always spell the text, as each byte is one.
        spaced, b = " " + text, self.b.encode(text)
        if b"".join(map(self.bytes_b.__getitem__, b)) != spaced.encode():
            return [], []
        return self.a.encode_ordinary(spaced), b

    def align(self, texts: list[str | None]) -> pa.StructArray:
        """The alignment of each text, see ``aligned``.

        Both tokenizations of a text have the same bytes, so the texts are aligned like
        one long text, and no group reaches beyond its own."""
        tokens = [self._tokens(text) for text in texts]
        n_a, n_b = (np.array([len(t[side]) for t in tokens]) for side in (0, 1))
        a, b = (np.fromiter(chain.from_iterable(t[side] for t in tokens), np.int64, count=n.sum()) for side, n in ((0, n_a), (1, n_b)))
        last = terminals(self.sizes_a[a].cumsum(), self.sizes_b[b].cumsum()) - len(a)
        is_end = last[len(a):] == np.arange(len(b))
        groups_upto = np.concatenate([[0], is_end.cumsum()])
        group = groups_upto[last]
        last_of_a = np.flatnonzero(np.diff(group[:len(a)], append=-1))
        links = np.searchsorted(self.pairs, a[last_of_a] << 32 | b[is_end])
        # Tokens in the order of groups, A's first, each with the mark after it.
        part = group * 2 + np.repeat([0, 1], [len(a), len(b)])
        order = part.argsort(kind="stable")
        part = part[order]
        mark = np.where(np.diff(part, append=-1) == 0, 0, 1 + part % 2)
        shown = np.concatenate([a, len(self.sizes_a) + b])[order] + mark * (len(self.sizes_a) + len(self.sizes_b))
        written = [*map(self.written.__getitem__, shown.tolist())]
        cuts = [0, *(n_a + n_b).cumsum().tolist()]
        groups = ["".join(written[start:end])[:-1] for start, end in zip(cuts, cuts[1:])]
        offsets = groups_upto[np.concatenate([[0], n_b.cumsum()])]
        columns = [pa.array(n, pa.int32()) for n in (n_a, n_b, np.diff(offsets))]
        links = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(links, pa.int32()))
        return pa.StructArray.from_arrays([*columns, pa.array(groups, pa.string()), links], ["n_a", "n_b", "n_groups", "groups", "links"])


def _runs(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in runs of few characters, a longer text on its own."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text or "") > _RUN_CHARS:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text or "")
    if run:
        yield run


@lru_cache(maxsize=1)
def _built(contents: tuple[str, bytes]) -> Aligner:
    return Aligner(*contents)


def _contents(byte_vocabulary: str, piece_model: str) -> tuple[str, bytes]:
    return Path(byte_vocabulary).read_text(encoding="utf-8"), Path(piece_model).read_bytes()


def aligned(docs: DataFrame, byte_vocabulary: str, piece_model: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``alignment`` in place of the text: the numbers of
    tokens ``n_a`` and ``n_b`` and of groups, the ``groups`` written as
    ``a1,a2|b1;a3|b2,b3``, and the number of the linked pair of each.

    A encodes the text after a space, which B puts there itself. Texts that are null
    or empty, or that the tokens don't spell byte for byte, have no tokens. Strings
    of special tokens are plain text. The vocabularies are paths on the driver."""
    content = docs.sparkSession.sparkContext.broadcast(_contents(byte_vocabulary, piece_model))

    def alignments(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_built(content.value).align(run) for run in _runs(texts.to_pylist())])

    return converted(docs, text_col, "alignment", StructType.fromDDL(ALIGNMENT), alignments)


def with_pair_counts(rows: DataFrame, byte_vocabulary: str, piece_model: str, links_col: str = "links") -> DataFrame:
    """``rows`` with ``n_links``, ``n_best`` and ``count_sum`` in place of the links.

    A pair counts as often as the links of all rows hold it. ``n_best`` is the number
    of links whose pair is the most frequent of its B token, ties included, and
    ``count_sum`` adds up the counts of a row's links. Rows are read twice, so pass a
    written table."""
    pairs = _built(_contents(byte_vocabulary, piece_model)).pairs
    counted = rows.select(F.explode(links_col).alias("pair")).groupBy("pair").count().toPandas()
    counts = np.zeros(len(pairs), np.int64)
    counts[counted["pair"]] = counted["count"]
    most = np.zeros((pairs & 0xFFFFFFFF).max() + 1, np.int64)
    np.maximum.at(most, pairs & 0xFFFFFFFF, counts)
    shared = rows.sparkSession.sparkContext.broadcast((counts, counts == most[pairs & 0xFFFFFFFF]))
    kind = StructType.fromDDL("n_links BIGINT, n_best BIGINT, count_sum BIGINT")

    def summed(links: pa.Array) -> pa.Array:
        count, best = shared.value
        n = pc.fill_null(pc.list_value_length(links), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        pair, ends = links.flatten().to_numpy(), n.cumsum()
        upto = [np.concatenate([[0], values[pair].cumsum()]) for values in (best, count)]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (n, *[u[ends] - u[ends - n] for u in upto])], kind.names)

    found = converted(rows, links_col, "_summed", kind, summed)
    return found.select(*[c for c in found.columns if c not in (*kind.names, "_summed")], "_summed.*")
