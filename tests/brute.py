"""Plain-Python statements of the sensor rules, used as brute-force checks.

Each function works on lists of dicts and follows the rules word by word,
without any of the staging the Spark operators use, so agreement between the
two is a meaningful test.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict

MICROS = 1_000_000


def parse_payload(data: bytes | None):
    """(id, temp, status, reason) with reason None when valid."""
    text = (data or b"").decode("utf-8", errors="replace")
    while text.endswith(","):
        text = text[:-1]
    fields = text.split(",")
    if len(fields) != 3:
        return None, None, None, "field_count"
    raw = fields[1]
    body = raw[1:] if raw[:1] in ("+", "-") else raw
    if not body or not all(unicodedata.category(ch) == "Nd" for ch in body):
        return None, None, None, "temperature"
    value = int("".join(str(unicodedata.digit(ch)) for ch in body))
    if raw[:1] == "-":
        value = -value
    if not -(2**31) <= value < 2**31:
        return None, None, None, "temperature"
    return fields[0], value, fields[2], None


def epoch_micros(ts) -> int:
    import datetime as dt

    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * MICROS + delta.microseconds


def distinct_records(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["shard_id"], r["seq"]), r)
    return list(seen.values())


def readings(rows):
    out = []
    for r in distinct_records(rows):
        ident, temp, status, reason = parse_payload(r["data"])
        out.append(dict(r, id=ident, currentTemp=temp, status=status, valid=reason is None, reason=reason))
    return out


def hot(rows, threshold=100):
    return [r for r in readings(rows) if r["valid"] and r["currentTemp"] > threshold]


def order_key(r):
    return (-r["currentTemp"], r["id"].encode("utf-8"), r["seq"], r["shard_id"])


def hottest_per_window(rows, k=5, length_s=20, slide_s=2):
    windows = defaultdict(list)
    for r in hot(rows):
        t = epoch_micros(r["arrival_ts"])
        first_end = (t // (slide_s * MICROS) + 1) * slide_s * MICROS
        for j in range(length_s // slide_s):
            windows[first_end + j * slide_s * MICROS].append(r)
    out = []
    for end, members in windows.items():
        for rank, r in enumerate(sorted(members, key=order_key)[:k], start=1):
            out.append((end, rank, r["shard_id"], r["seq"], r["id"], r["currentTemp"], r["status"]))
    return sorted(out)
