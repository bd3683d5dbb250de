"""Encoding and decoding with a SentencePiece model of merge type.

Such a model merges, again and again, the two neighbouring parts whose joined
piece scores highest, the leftmost first among equals. The same ids are found here
without merging whole texts. Two pieces are compatible if merging their joined text
gives back these two, and a row of pieces is the model's own encoding exactly when
all neighbours in it are compatible. So the encoder walks from left to right: it
takes the longest piece that starts at the place (found for all places at once by an
Aho-Corasick automaton), shortens it until it fits the piece before, and steps back
where none does. A bitfield marks places from which there is no way on, so none is
tried twice, and a text without any spaces takes linear time too.

Spaces start pieces and never follow other letters in one, so texts fall into
short runs, each of which is encoded once and remembered. Where no piece has both words
and marks, they are runs of their own, so a word is known whatever mark follows it.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import accumulate, chain, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType
from sentencepiece import SentencePieceProcessor

from reelstream.llm.tables import converted

SPACE = "▁"
_OTHER = -1  # a character without a piece, which is written as bytes
_NONE = -2
_LONGEST_KEPT = 64
_MOST_RUNS = 200_000
_MOST_PAIRS = 400_000


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("each_byte", _each_byte)


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """What each id of a model stands for in a text: nothing for control ids, one
    byte for a byte piece."""
    texts = [b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode()
             for i in range(model.vocab_size())]
    texts[model.unk_id()] = model.decode([model.unk_id()]).encode()
    for value, i in enumerate(i for i in range(len(texts)) if model.is_byte(i)):
        texts[i] = bytes([value])
    return texts


class Remembered(dict):
    """Results of a function of one short value. Those of long texts aren't kept. Of
    the others the latest ``most`` are, and as many used before them, so memory is
    bounded while common values stay."""

    def __init__(self, function: Callable, most: int):
        super().__init__()
        self.function, self.most, self.before = function, most, {}

    def __missing__(self, value):
        result = self.before.get(value)
        if result is None:
            result = self.function(value)
        if len(value) <= _LONGEST_KEPT:
            if len(self) >= self.most:
                self.before = dict(self)
                self.clear()
            self[value] = result
        return result


def _marks(pieces: Iterable[str]) -> set[str]:
    """Letters of pieces that never stand beside the others in a piece, spaces apart:
    ASCII punctuation, and what is joined with it."""
    pairs = {(a, b) for piece in pieces for a, b in pairwise(piece) if SPACE not in (a, b)}
    marks, more = set(), {c for piece in pieces for c in piece if c.isascii() and not c.isalnum()}
    while more:
        marks |= more
        more = {c for pair in pairs if not marks.isdisjoint(pair) for c in pair} - marks
    return marks


class PieceBpe:
    """Encodes and decodes texts with the contents of one model file."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        every = range(self.model.vocab_size())
        self.end = self.model.eos_id()
        self.pieces = [self.model.id_to_piece(i) for i in every]
        self.bytes = [i for i in every if self.model.is_byte(i)]
        normal = {self.pieces[i]: i for i in every if not (
            self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))}
        letters = {c for piece in normal for c in piece}
        if len(self.bytes) != 256 or not letters <= normal.keys():
            raise ValueError("the model needs a piece for each byte and for each letter of its pieces")
        self.ids = normal
        self.scores = {piece: self.model.get_score(i) for piece, i in normal.items()}
        # The next shorter piece that starts as each piece does.
        self.shorter = {i: next((normal[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in normal), _NONE)
                        for p, i in normal.items()} | {_OTHER: _NONE}
        self.sizes = {i: len(p) for p, i in normal.items()} | {_OTHER: 1}
        # Read backwards, a match ends where the piece starts, the longest first.
        self.backwards = ahocorasick.Automaton()
        for piece, i in normal.items():
            self.backwards.add_word(piece[::-1], i)
        self.backwards.make_automaton()
        breaks = "".join(c for c in "\t\n\r" if c not in letters)
        joined = any(SPACE in piece.lstrip(SPACE) for piece in normal)
        marks = re.escape("".join(sorted(_marks(normal) - {*breaks})))
        inside = f"[^{SPACE}{breaks}{marks}]+" + f"|{SPACE}*[{marks}]+" * bool(marks)
        self.runs = re.compile("(?s).+" if joined else f"{SPACE}*{inside}|{SPACE}+|[{breaks or SPACE}]")
        self.texts = piece_bytes(self.model)
        # Pieces whose first space, at the start of a text, was put there by the model.
        added = self.model.normalize("a").startswith(SPACE)
        self.spaced = {i for piece, i in normal.items() if added and piece.startswith(SPACE)}
        # What each id writes; from the vocabulary's size on, the same without that space.
        self.written = pa.array(self.texts + [text[1:] for text in self.texts], pa.binary())
        self.shown = np.array([len(text) > 0 for text in self.texts])
        self.starts_spaced = np.isin(np.arange(len(self.texts)), [*self.spaced])
        self.fits = Remembered(lambda pair: self._compatible(*pair), _MOST_PAIRS)
        self.known = Remembered(self._encoded, _MOST_RUNS)

    def merged(self, text: str) -> list[str]:
        """The parts of a short text after all merges."""
        parts, score = [*text], self.scores.get
        while len(parts) > 1:
            found = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(found)
            if best == -np.inf:
                break
            at = found.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, left: int, right: int) -> bool:
        """Whether two pieces stay as they are side by side; ``_NONE`` on the left
        stands for the start."""
        if left == _OTHER or right == _OTHER:
            return True
        both = [self.pieces[i] for i in (left, right) if i != _NONE]
        return self.merged("".join(both)) == both

    def _encoded(self, run: str) -> bytes:
        """The ids of a run, as packed 32-bit numbers."""
        size, sizes, shorter, fits = len(run), self.sizes, self.shorter, self.fits
        # Places are counted from the end. Of the pieces at one the longest comes first.
        longest = dict([*self.backwards.iter(run[::-1])][::-1])
        failed = bytearray(size // 8 + 1)
        found, left, piece = [_NONE], size, longest.get(size - 1, _OTHER)
        while left:
            while piece != _NONE:
                rest = left - sizes[piece]
                if fits[found[-1], piece] and not failed[rest >> 3] >> (rest & 7) & 1:
                    break
                piece = shorter[piece]
            if piece == _NONE:
                failed[left >> 3] |= 1 << (left & 7)
                piece = found.pop()
                left += sizes[piece]
                piece = shorter[piece]
            else:
                found.append(piece)
                left = rest
                piece = longest.get(left - 1, _OTHER)
        if _OTHER in found:
            starts = accumulate([sizes[piece] for piece in found[1:]], initial=0)
            return array("i", chain.from_iterable(
                [self.bytes[b] for b in run[at].encode()] if piece == _OTHER else [piece]
                for piece, at in zip(found[1:], starts))).tobytes()
        return array("i", found[1:]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, without an end id."""
        runs = self.runs.findall(self.model.normalize(text))
        return np.frombuffer(b"".join(map(self.known.__getitem__, runs)), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text that each array of ids stands for, for all of them at once. Control
        ids stand for nothing, and a byte that is part of no letter for a replacement
        character."""
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        starts, flat = np.r_[0, ends[:-1]], ids.flatten().to_numpy().astype(np.int64)
        # The first id of each array that writes anything loses the space that the model added.
        shown = np.r_[np.flatnonzero(self.shown[flat]), len(flat)]
        first = shown[np.searchsorted(shown, starts)]
        first = first[first < ends]
        flat[first] += len(self.texts) * self.starts_spaced[flat[first]]
        _, places, data = self.written.take(pa.array(flat)).buffers()
        places = np.frombuffer(places, np.int32)[np.r_[0, ends]] if len(flat) else np.zeros(len(ends) + 1, np.int32)
        found = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(places), data])
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode(errors="each_byte") for text in found.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def built(model: bytes) -> PieceBpe:
    """One encoder for all tasks of a worker, so what it remembers lasts."""
    return PieceBpe(model)


def shared(spark: SparkSession, vocabulary: str) -> Broadcast:
    """The contents of a model file on the driver, under 1 MB."""
    return spark.sparkContext.broadcast(Path(vocabulary).read_bytes())


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids",
           end: bool = True) -> DataFrame:
    """``docs`` with the token ids of each whole text, an array of int, in place of
    the text, followed by the end id if ``end``.

    Null and empty texts have no other ids than that. ``vocabulary`` is the path of
    the model file on the driver. A column named ``ids_col`` is replaced; repeated
    rows stay repeated."""
    content = shared(docs.sparkSession, vocabulary)

    def ids(texts: pa.Array) -> pa.Array:
        model = built(content.value)
        last = np.array([model.end] if end else [], np.int32)
        found = [np.append(model.encode(t or ""), last) for t in texts.to_pylist()]
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found))

    return converted(docs, text_col, ids_col, ArrayType(IntegerType()), ids)


def decode(docs: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``docs`` with the text that each array of ids stands for in place of the ids;
    null and empty arrays give an empty text."""
    content = shared(docs.sparkSession, vocabulary)

    def texts(ids: pa.Array) -> pa.Array:
        return built(content.value).decode(ids)

    return converted(docs, ids_col, text_col, StringType(), texts)
