"""Personal data in texts: found by patterns, confirmed by checks, weighed by
the words around it.

A pattern proposes spans. Numbers must pass their checksum: Luhn for payment
cards, mod 97 for bank accounts. Each kind has a base score for what passed, and
context words just before or after a span raise it. Spans of a kind that are near
each other form a list, and context words in or around a list hold for all of it.
Spans that reach ``LEAST_SCORE`` count.

Patterns run in the JVM over whole texts. Each begins where a run of its
characters does and takes runs without giving back, so time is linear in the
length of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SCORE = 0.5
CONTEXT_BONUS = 0.3
_CONTEXT_CHARS = 40


# Characters of a bank account number after the country code and two check digits.
_ACCOUNT_CHARS = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "AO CV GW LY MZ PT ST", 22: "DZ IR IS TR", 23: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 25: "BR EG PS QA UA", 26: "JO KW MU YE",
    27: "MT SC", 28: "LC", 29: "RU"}
_ACCOUNT = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\\x20?[A-Z0-9]){{{n}}}" for n, codes in _ACCOUNT_CHARS.items())


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    score: float
    context: str
    needs: str | None = None  # a character without which no text has a match


# In the order in which spans with one start are listed.
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|address|host|server", "."),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])", 0.7, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|tel|call|mobile|fax", "+"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])", 0.7, "iban|account|bank|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", 0.3, "ssn|social|security", "-"),
    Kind("secret", r"(?<![A-Za-z0-9_])(?:AKIA[0-9A-Z]{16}(?![0-9A-Za-z])|(?:password|passwd|token|secret|api_key)\x20?[=:]\x20?\"?[A-Za-z0-9_\-/+]{12,}+)", 0.8, "key|login|user"),
]


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _mod97(account: Column) -> Column:
    """Whether a bank account number leaves 1 when divided by 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4)), "")
    value = lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.transform(moved, value), F.lit(0),
                       lambda rest, d: (rest * F.when(d > 9, 100).otherwise(10) + d) % 97) == 1


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "ip": lambda: ~F.exists(F.split(match, r"\."), lambda p: ~p.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
        "card": lambda: _luhn(digits),
        "phone": lambda: F.length(digits).between(10, 15),
        "iban": lambda: _mod97(match),
    }.get(kind, lambda: F.lit(True))()


def _proposed(text: Column, kind: Kind) -> tuple[Column, Column]:
    """The pieces around a kind's matches, one more than these, and the matches."""
    empty = F.array().cast("array<string>")
    found = F.regexp_extract_all(text, F.lit(f"({kind.pattern})"), 1)
    pieces = F.split(text, kind.pattern)
    if kind.needs:
        there = F.contains(text, F.lit(kind.needs))
        return F.when(there, pieces).otherwise(F.array(text)), F.when(there, found).otherwise(empty)
    return pieces, found


def _with_proposals(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with columns ``_KIND``: pieces and scored matches. The pieces are
    dropped where nothing matched."""
    cols = []
    for kind in KINDS:
        pieces, found = _proposed(text, kind)
        cols += [pieces.alias(f"_{kind.name}_pieces"), found.alias(f"_{kind.name}_found")]
    return docs.select("*", *cols)


def _near_context(kind: Kind, pieces: Column) -> Column:
    """For each match between the pieces, whether its list has context words.

    Each piece becomes a sign for whether it has any. A long piece ends a list and
    begins the next, so it gets two signs, for its start and its end."""
    sign = lambda part: F.when(F.lower(part).rlike(kind.context), "+").otherwise("-")
    signs = F.transform(pieces, lambda p: F.when(F.length(p) <= _CONTEXT_CHARS, sign(p)).otherwise(
        F.concat(sign(F.substring(p, 1, _CONTEXT_CHARS)), F.lit("|"), sign(F.substring(p, -_CONTEXT_CHARS, _CONTEXT_CHARS)))))
    lists = F.split(F.array_join(signs, ""), r"\|")
    return F.flatten(F.transform(lists, lambda x: F.array_repeat(F.contains(x, F.lit("+")), F.length(x) - 1)))


def _scored(kind: Kind, pieces: Column, found: Column) -> Column:
    """The matches, each with its score: 0 for one that fails its check, else the
    kind's score with context."""
    score = lambda match, near: F.when(
        _valid(kind.name, match), F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)).otherwise(0.0)
    return F.zip_with(found, _near_context(kind, pieces), lambda m, near: F.struct(m.alias("text"), score(m, near).alias("score")))


def _spans(kind: Kind, rank: int) -> Column:
    """The spans of one kind, from its pieces and matches."""
    pieces, found = F.col(f"_{kind.name}_pieces"), F.col(f"_{kind.name}_found")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,score:double>>").alias("spans"))
    steps = F.transform(_scored(kind, pieces, found), lambda m, i: F.struct(
        F.length(F.get(pieces, i)).alias("gap"), F.length(m["text"]).alias("size"), m["score"].alias("score")))

    def add(state: Column, m: Column) -> Column:
        begin = state["at"] + m["gap"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                        (begin + m["size"]).alias("end"), m["score"].alias("score"))
        spans = F.when(m["score"] >= LEAST_SCORE, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((begin + m["size"]).alias("at"), spans.alias("spans"))

    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,score:double>>")
    return F.when(F.size(found) == 0, empty).otherwise(F.aggregate(steps, start, add)["spans"])


def with_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``: the personal data in each whole text as (start,
    kind, end, score), by start, then in the order of ``KINDS``.

    Positions count code points from 0, ends exclusive. Matches of one kind
    never overlap, those of different kinds may. A null or empty text has no
    spans. Rows are judged one by one, so repeated rows and null ids stay; a
    column named ``spans`` is replaced."""
    docs = docs.drop("spans")
    step = _with_proposals(docs, F.coalesce(F.col(text_col), F.lit("")))
    spans = F.sort_array(F.concat(*[_spans(kind, rank) for rank, kind in enumerate(KINDS)]))
    return step.select(*docs.columns, F.transform(
        spans, lambda s: F.struct(s["start"], s["kind"].alias("kind"), s["end"].alias("end"), s["score"].alias("score"))).alias("spans"))


def redacted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span's text replaced by its kind in brackets, as in
    ``[EMAIL]``. Kinds are taken in turn, so later ones see the text left by
    earlier ones. Null texts stay null."""
    columns = docs.columns
    for kind in KINDS:
        pieces, found = _proposed(F.col(text_col), kind)
        docs = docs.select("*", pieces.alias("_pieces"), found.alias("_found"))
        put = F.transform(_scored(kind, F.col("_pieces"), F.col("_found")), lambda m, i: F.concat(
            F.get("_pieces", i), F.when(m["score"] >= LEAST_SCORE, F.lit(f"[{kind.name.upper()}]")).otherwise(m["text"])))
        text = F.when(F.size("_found") == 0, F.col(text_col)).otherwise(
            F.concat(F.array_join(put, ""), F.element_at("_pieces", -1)))
        docs = docs.withColumn(text_col, F.when(F.col(text_col).isNull(), F.lit(None)).otherwise(text)).select(columns)
    return docs
