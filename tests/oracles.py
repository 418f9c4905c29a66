"""Brute-force, pure-Python statements of the rules the Spark jobs implement.

Slow and simple on purpose: each function follows the written rule step by
step, so the Spark jobs can be checked against it on small inputs.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

HEADER = ["date", "hour", "text", "source", "username", "hashtags"]

_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_HOUR = re.compile(r"([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?")


# ---- CSV records of a feed file -------------------------------------------------------

def _at_end(b: str, i: int) -> bool:
    return b[i] == "\n" or (b[i] == "\r" and i + 1 < len(b) and b[i + 1] == "\n")


def parse_body(body: str) -> list[tuple[list[str] | None, str]]:
    """Records of a CSV body: (fields, 'ok') or (None, 'open') for an unclosed quote."""
    if body.startswith("﻿"):
        body = body[1:]
    recs: list[tuple[list[str] | None, str]] = []
    i, n = 0, len(body)
    while i < n:
        fields: list[str] = []
        while True:
            if i < n and body[i] == '"':
                i += 1
                buf, closed = [], False
                while i < n:
                    c = body[i]
                    if c == '"':
                        if i + 1 < n and body[i + 1] == '"':
                            buf.append('"')
                            i += 2
                            continue
                        i += 1
                        closed = True
                        break
                    buf.append(c)
                    i += 1
                if not closed:
                    recs.append((None, "open"))
                    return recs
                while i < n and body[i] != "," and not _at_end(body, i):
                    i += 1
                fields.append("".join(buf))
            else:
                j = i
                while i < n and body[i] != "," and not _at_end(body, i):
                    i += 1
                fields.append(body[j:i])
            if i < n and body[i] == ",":
                i += 1
                continue
            if i < n and body[i] == "\r":
                i += 2
            elif i < n and body[i] == "\n":
                i += 1
            break
        if fields == [""]:
            continue
        recs.append((fields, "ok"))
    return recs


def good_and_bad(body: str) -> tuple[list[tuple], int]:
    """Good records (six fields, empty as None, header dropped) and the number of bad ones."""
    good, bad = [], 0
    for fields, _ in parse_body(body):
        if fields is None or len(fields) != 6:
            bad += 1
            continue
        if fields == HEADER:
            continue
        good.append(tuple(f if f != "" else None for f in fields))
    return good, bad


# ---- tokens and event time ------------------------------------------------------------

def tokens(text: str | None) -> list[str]:
    if text is None:
        return []
    return [t for t in text.split(" ") if t != ""]


def fold(token: str) -> str:
    return token.upper()


def units(token: str) -> int:
    return len(token.encode("utf-16-le")) // 2


def is_hashtag(token: str, min_units: int = 1) -> bool:
    return token.startswith("#") and units(token) >= min_units


def is_word(token: str) -> bool:
    return units(token) > 3


def event_time(date: str | None, hour: str | None) -> dt.datetime | None:
    if date is None or hour is None:
        return None
    if not _DATE.fullmatch(date):
        return None
    m = _HOUR.fullmatch(hour)
    if not m:
        return None
    try:
        day = dt.date.fromisoformat(date)
    except ValueError:
        return None
    h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0)
    if h > 23 or mi > 59 or s > 59:
        return None
    return dt.datetime(day.year, day.month, day.day, h, mi, s)


def window_starts(t: dt.datetime, size_min: int = 60, slide_min: int = 30) -> list[dt.datetime]:
    """Starts of the windows (aligned to the epoch) that hold instant ``t``."""
    epoch = dt.datetime(1970, 1, 1)
    secs = int((t - epoch).total_seconds())
    slide = slide_min * 60
    first = secs - secs % slide
    starts = []
    s = first
    while s > secs - size_min * 60:
        starts.append(epoch + dt.timedelta(seconds=s))
        s -= slide
    return sorted(starts)


def hashtag_counts(rows, min_units: int = 2) -> Counter:
    c: Counter = Counter()
    for r in rows:
        for t in tokens(r[2]):
            if is_hashtag(t, min_units):
                c[fold(t)] += 1
    return c


def word_counts(rows) -> Counter:
    c: Counter = Counter()
    for r in rows:
        for t in tokens(r[2]):
            if is_word(t):
                c[fold(t)] += 1
    return c


# ---- the paced windowed export --------------------------------------------------------

def paced_export(files, size_min=60, slide_min=30, delay_min=10):
    """Simulate the export: ``files`` is a list of (file_name, records) in arrival order.

    Returns (rows, late) where rows maps (window_start, hashtag) to the count
    written, and late maps file_name to (watermark, late_tokens, partly_late).
    """
    delay = dt.timedelta(minutes=delay_min)
    size = dt.timedelta(minutes=size_min)
    counts: Counter = Counter()
    latest = None
    late = {}
    for name, records in files:
        wm = latest - delay if latest is not None else None
        both = part = 0
        batch_max = None
        for r in records:
            et = event_time(r[0], r[1])
            for t in tokens(r[2]):
                if not is_hashtag(t, 1) or et is None:
                    continue
                batch_max = et if batch_max is None else max(batch_max, et)
                n_late = 0
                for ws in window_starts(et, size_min, slide_min):
                    if wm is not None and ws + size <= wm:
                        n_late += 1
                    else:
                        counts[(ws, fold(t))] += 1
                if n_late == 2:
                    both += 1
                elif n_late == 1:
                    part += 1
        if both or part:
            late[name] = (wm, both, part)
        if batch_max is not None:
            latest = batch_max if latest is None else max(latest, batch_max)
    final = latest - delay if latest is not None else None
    rows = {
        k: v for k, v in counts.items() if final is not None and k[0] + size <= final
    }
    return rows, late


# ---- lines of the windowed JSON export ------------------------------------------------

_ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})")


def export_line(line: str):
    """(window_start, window_end, hashtag, count) of a good export line, else None."""
    import json

    def no_constants(c):
        raise ValueError(c)

    try:
        obj = json.loads(line, parse_constant=no_constants)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def instant(v):
        if not isinstance(v, str) or not _ISO.fullmatch(v):
            return None
        try:
            t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
        except ValueError:
            return None
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None)

    start, end = instant(obj.get("inicio")), instant(obj.get("fim"))
    tag, count = obj.get("conteudo"), obj.get("contagem")
    if start is None or end is None or not isinstance(tag, str):
        return None
    if isinstance(count, bool) or not isinstance(count, int) or not -(2**63) <= count < 2**63:
        return None
    return (start, end, tag, count)
