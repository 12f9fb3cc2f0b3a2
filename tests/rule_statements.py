"""Plain-Python statements of the field, cast and signature rules, used as brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

FIELDS = 6
NULLS = {"NULL", "null", ""}


def split_line(line: str) -> list[str | None]:
    out, i, n = [], 0, len(line)
    while True:
        while i < n and line[i] == " ":
            i += 1
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            j = line.find(",", i)
            tail = line[i:] if j < 0 else line[i:j]
            out.append("".join(buf) + tail.strip(" "))
        else:
            j = line.find(",", i)
            out.append((line[i:] if j < 0 else line[i:j]).strip(" "))
        if j < 0:
            break
        i = j + 1
    out = (out + [None] * FIELDS)[:FIELDS]
    return [None if v is None or v in NULLS else v for v in out]


ASCII_DECIMAL = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")
TS_TEXT = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:[.]([0-9]{1,6}))?")


def whole(text):
    if not ASCII_DECIMAL.fullmatch(text):
        return None
    v = int(Decimal(text).quantize(Decimal(1), ROUND_HALF_UP))
    return v if -2**63 <= v < 2**63 else None


def price(text):
    if not ASCII_DECIMAL.fullmatch(text):
        return None
    v = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return v if abs(v) < Decimal("100000000") else None


def timestamp(text):
    m = TS_TEXT.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s),
                           int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def typed_sales(fields):
    casts = [lambda t: t if len(t) <= 50 else None, whole, whole, whole, price, timestamp]
    names = ["transaction_id", "store_id", "product_id", "quantity", "price", "transaction_date"]
    values, reason = [], None
    for name, cast, text in zip(names, casts, fields):
        v = None if text is None else cast(text)
        if text is not None and v is None and reason is None:
            reason = name
        values.append(v)
    return values, reason


SIGNATURE = re.compile(r"ERR-\d{3}:(.*?)(?=\s|$)")


def signature(text):
    if not text:
        return "UNKNOWN"
    m = SIGNATURE.search(text)
    return m.group(1).strip().upper() if m else "UNKNOWN"


def _raise(_):
    raise ValueError("not JSON")


def documents(line):
    try:
        value = json.loads(line, parse_constant=_raise)
    except (ValueError, RecursionError):
        return None
    return list(enumerate(value)) if isinstance(value, list) else [(0, value)]


_MISSING = object()


def _get(doc, path):
    for key in path:
        if not isinstance(doc, dict) or key not in doc:
            return _MISSING
        doc = doc[key]
    return doc


def _round_whole(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float, str)):
        try:
            d = Decimal(str(v).strip()) if isinstance(v, str) else Decimal(repr(v)) if isinstance(v, float) else Decimal(v)
        except InvalidOperation:
            return None
        if not d.is_finite():
            return None
        r = int(d.quantize(Decimal(1), ROUND_HALF_UP))
        return r if -2**63 <= r < 2**63 else None
    return None


def _double(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


ISO = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?")


def _iso(v):
    if not isinstance(v, str):
        return None
    m = ISO.fullmatch(v)
    if not m:
        return None
    frac = (m.group(3) or ".0")[1:7].ljust(6, "0")
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}").replace(microsecond=int(frac))
    except ValueError:
        return None


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


TELEMETRY = [("event_id", ("event_id",), _text), ("truck_id", ("truck_id",), _round_whole),
             ("speed_mph", ("metrics", "speed"), _round_whole),
             ("engine_temp", ("metrics", "engine_temp"), _double),
             ("latitude", ("location", "lat"), _double), ("longitude", ("location", "lon"), _double),
             ("event_timestamp", ("timestamp",), _iso)]


def typed_document(doc):
    values, bad = [], False
    for _, path, cast in TELEMETRY:
        raw = _get(doc, path)
        if raw is _MISSING or raw is None:
            values.append(None)
            continue
        v = cast(raw)
        bad = bad or v is None
        values.append(v)
    reason = "null_key" if values[0] is None else "bad_value" if bad else None
    return values, reason
