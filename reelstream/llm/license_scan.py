"""Licences recognised in texts, sentence by sentence.

Known sentences get identifiers. A text becomes the sequence of identifiers of
its sentences, and a licence is found where the sentences of its rule follow
each other in that sequence.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstream.llm.license_rules import RULES, SENTENCES
from reelstream.llm.tables import settled

# Every known sentence has one of these, so most texts are passed over.
_HINT = r"licen[sc]|copyright|permi|redistribut|warrant|public\s+domain|rights\s+reserved|released\s+under"
_PUNCTUATED_END = r"(?<=[.!?:;])\s+"
# A line without letters and digits ends a sentence too, as below a copyright line.
_SENTENCE_END = _PUNCTUATED_END + r"|\n[^\p{L}\p{N}\n]*+\n"


def _parts(sentence: str) -> list[str]:
    """A known sentence cut and normalised as texts are. Some have a colon
    or semicolon inside, and so several parts."""
    return [re.sub("[^a-z0-9]+", " ", part.lower()).strip() for part in re.split(_PUNCTUATED_END, sentence)]


_PARTS = {name: _parts(sentence) for name, sentence in SENTENCES.items()}
# Equal parts of different sentences share an identifier.
_IDS = {part: f"{name}.{n}" for name, parts in _PARTS.items() for n, part in enumerate(parts)}


# This sentence names the holder, whoever it is.
_HOLDER = "^neither the names? of .{1,200}? nor the names of (?:its|their|the) contributors"
_ANY_HOLDER = "neither the name of the copyright holder nor the names of its contributors"


def _normal(sentence: Column) -> Column:
    plain = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    return F.regexp_replace(plain, _HOLDER, _ANY_HOLDER)


def _known(pieces: Column) -> Column:
    """The identifiers of known sentences' parts, in order, each between blanks."""
    name = F.create_map(*[F.lit(c) for item in _IDS.items() for c in item])
    ids = F.filter(F.transform(pieces, lambda p: F.try_element_at(name, _normal(p))), lambda i: i.isNotNull())
    return F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))


def _licences(sequence: Column) -> Column:
    """The licences of a sequence. What a rule has matched is taken out, so the
    rules after it see the rest."""
    start = F.struct(sequence.alias("rest"), F.array().cast("array<string>").alias("found"))
    parts = lambda sentences: "  ".join(_IDS[part] for name in sentences for part in _PARTS[name])
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(f" {parts(ids)} ").alias("ids")) for name, ids in RULES])

    def apply(state: Column, rule: Column) -> Column:
        there = F.contains(state["rest"], rule["ids"])
        return F.struct(F.when(there, F.replace(state["rest"], rule["ids"], F.lit(" | "))).otherwise(state["rest"]).alias("rest"),
                        F.when(there, F.array_append(state["found"], rule["name"])).otherwise(state["found"]).alias("found"))

    return F.aggregate(rules, start, apply)["found"]


def with_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``licenses``, the names of licences in each whole text, in
    the order of the rules, each once.

    Sentences end at punctuation or a blank line, over any number of lines, or at
    the end of a line; case, punctuation and white space inside them don't count. Null and
    empty texts, and those without a known sentence, have none. Each row stands
    for itself; a column named ``licenses`` is replaced."""
    docs = docs.drop("licenses")
    text = F.col(text_col)
    cuts = [F.split(text, _SENTENCE_END), F.split(text, "\n"), F.split(text, _SENTENCE_END + "|\n")]
    found = reduce(F.array_union, [_licences(_known(pieces)) for pieces in cuts])
    none = F.array().cast("array<string>")
    return settled(docs, "licenses", F.when(F.lower(text).rlike(_HINT), found).otherwise(none))
