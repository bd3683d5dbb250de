"""A plain-Python statement of the message rules, used as the expected side."""

from __future__ import annotations

import math
import re

BIGINT_MIN, BIGINT_MAX = -(2 ** 63), 2 ** 63 - 1


def split_csv(line):
    """Decoded fields of a CSV line, or None when null or malformed."""
    if line is None:
        return None
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = line.find(",", i)
            part = line[i:] if j < 0 else line[i:j]
            if '"' in part:
                return None
            fields.append(part.strip(" \t\r"))
            if j < 0:
                return fields
            i = j + 1


def as_bigint(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if BIGINT_MIN <= value <= BIGINT_MAX else None


def as_finite(text):
    if text is None or not re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def classify(value):
    """(kind, movie tuple or None, rating tuple or None, reason)."""
    fields = split_csv(value)
    tag = fields[-1] if fields else None
    kind = {"m": "movie", "r": "rating"}.get(tag)
    if kind is None:
        return None, None, None, "untagged"
    if len(fields) < 4:
        return kind, None, None, "unparsable"
    if kind == "movie":
        movieid = as_bigint(fields[0])
        if movieid is None:
            return kind, None, None, "unparsable"
        return kind, (movieid, fields[1], fields[2] or None), None, None
    userid, movieid, rating = as_bigint(fields[0]), as_bigint(fields[1]), as_finite(fields[2])
    if userid is None or movieid is None or rating is None:
        return kind, None, None, "unparsable"
    return kind, None, (userid, movieid, rating), None
