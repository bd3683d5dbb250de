"""Column expressions for CSV message lines, evaluated inside the JVM.

A message value is one CSV line: double quotes enclose a field, a doubled
quote inside a quoted field stands for one quote, commas separate fields and
unquoted fields are trimmed of spaces, tabs and carriage returns. A quote
inside an unquoted field, text after a closing quote or an unclosed quote
make the whole line malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted field with doubled inner quotes, or a run without quotes
# or commas. Possessive quantifiers keep the Java matcher linear.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
WELL_FORMED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"

# The fields of a well-formed line with a comma put before it.
_LED_FIELD = r',("(?:[^"]++|"")*+"|[^",]*+)'

# Characters trimmed from both ends of an unquoted field.
_EDGE_BLANKS = " \t\r"


def _decode_field(field: Column) -> Column:
    quoted = field.startswith('"')
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
        F.btrim(field, F.lit(_EDGE_BLANKS)))


def csv_fields(value: Column) -> Column:
    """Split a CSV line into decoded fields; null for null or malformed lines.

    Most lines have no quotes. Each of those is well-formed, and commas alone split it."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), value), F.lit(_LED_FIELD), 1)
    plain = F.transform(F.split(value, ","), lambda field: F.btrim(field, F.lit(_EDGE_BLANKS)))
    return (F.when(~value.contains('"'), plain)
            .when(value.rlike(WELL_FORMED_LINE), F.transform(parts, _decode_field)))


def field(fields: Column, position: int) -> Column:
    """Field ``position`` counted from 1, or null past the end."""
    return F.get(fields, position - 1)


def last_field(fields: Column) -> Column:
    return F.element_at(fields, -1)


def csv_quote(text: Column) -> Column:
    """Write a field, quoting it exactly when it holds a comma, a quote, a line
    break or a leading or trailing space; inner quotes are doubled. Null
    becomes an empty field."""
    needs_quotes = text.rlike(r'[,"\r\n]|^ | $')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))
