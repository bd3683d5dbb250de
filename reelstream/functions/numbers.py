"""Strict text-to-number conversion and number-to-text formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional sign and decimal digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"


def parse_bigint(text: Column) -> Column:
    """BIGINT for an integer literal within range, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_finite_double(text: Column) -> Column:
    """DOUBLE for a finite decimal literal such as 4, 4.0 or 3.5, else null.

    NaN, inf, empty text and exponent forms are rejected."""
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def double_text(value: Column) -> Column:
    """A double written as the shortest decimal that reads back to it, with at
    least one digit after the point (4.0, 0.25, -1.0); NaN as NaN.

    Java's rendering has this form from 1e-3 up to 1e7. Beyond, it gives digits
    and an exponent, at times with a digit or two too many, from which the plain
    decimal is written out."""
    short = value.cast("string")
    return F.when(short.contains("E"), _plain_decimal(value, short)).otherwise(short)


def _plain_decimal(value: Column, short: Column) -> Column:
    digits = F.regexp_replace(short, r"^-|\.0?(?=E)|\.|E.*", "")
    exponent = F.regexp_extract(short, r"E(-?[0-9]+)", 1).try_cast("int") - F.length(digits) + 1

    def rounded(fewer: int) -> Column:
        number = F.round(digits.cast("decimal(20,0)") / 10**fewer, 0).cast("decimal(20,0)").cast("string")
        return F.struct(number.alias("digits"), (exponent + fewer).alias("exponent"))

    # A whole number and a power of ten, the first of these that gives the value.
    tried = F.array(rounded(2), rounded(1), rounded(0))
    same = lambda x: F.concat(x["digits"], F.lit("E"), x["exponent"].cast("string")).try_cast("double") == F.abs(value)
    best = F.get(F.filter(tried, same), F.lit(0))
    power = F.length(best["digits"]) - 1 + best["exponent"]
    digits = F.regexp_replace(best["digits"], "(?<=.)0+$", "")
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0"))
    rest = F.substring(digits, power + 2, F.length(digits))
    plain = (F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits))
             .otherwise(F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))))
    return F.concat(F.when(value < 0, "-").otherwise(""), plain)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down."""
    micros = F.unix_micros(ts)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
