"""A plain-Python reading of landing lines, written rule by rule, to check the Spark parser."""

from __future__ import annotations

import math
import re

INT_RANGE = {"int": (-2**31, 2**31 - 1), "bigint": (-2**63, 2**63 - 1)}
DOUBLE = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN")
INTEGER = re.compile(r"[+-]?[0-9]+")


def split(line: str) -> list[tuple[bool, str]]:
    """(quoted, text) per field."""
    out, i, n = [], 0, len(line)
    while True:
        done = False
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    if j + 1 == n or line[j + 1] == ",":
                        out.append((True, "".join(buf)))
                        i, done = j + 1, True
                    break
                buf.append(line[j])
                j += 1
        if not done:
            k = line.find(",", i)
            k = n if k < 0 else k
            out.append((False, line[i:k]))
            i = k
        if i < n and line[i] == ",":
            i += 1
            continue
        return out


def value(field):
    if field is None:
        return None
    quoted, text = field
    return text if quoted or text != "" else None


def is_number(v: str, kind: str) -> bool:
    if kind in INT_RANGE:
        lo, hi = INT_RANGE[kind]
        return bool(INTEGER.fullmatch(v)) and lo <= int(v) <= hi
    return bool(DOUBLE.fullmatch(v))


def typed(v, kind):
    if v is None or kind == "string":
        return v
    if not is_number(v, kind):
        return None
    return int(v) if kind in INT_RANGE else float(v)


def strip_cr(text: str) -> str:
    return text[:-1] if text.endswith("\r") else text


def parse(text: str, kinds: list[str]):
    fields = split(strip_cr(text))
    vals = [value(fields[i]) if i < len(fields) else None for i in range(len(kinds))]
    return tuple(typed(v, k) for v, k in zip(vals, kinds))


def judge(text: str, kinds: list[str]):
    fields = split(strip_cr(text))
    if len(fields) != 9:
        return "field_count"
    for f, k in zip(fields, kinds):
        v = value(f)
        if k != "string" and v not in (None, "") and not is_number(v, k):
            return "bad_number"
    return None


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b
