"""Plain-Python statement of how landing lines are read and validated, for tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

MEASURES = ["Temperature", "Humidity", "Rainfall", "pH", "EC", "Solar_Radiation", "Wind_Speed", "NDVI", "EVI"]
TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$")
DECIMAL = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def blank(line: str) -> bool:
    return line.strip(" \t\n\r\x0b\x0c") == ""


def parses(text: str) -> bool:
    m = TIME.match(text.strip())
    if not m:
        return False
    y, mo, d, h, mi, s = (int(x) if x else 0 for x in m.groups()[:6])
    try:
        dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return False
    return True


def as_object(line: str):
    try:
        v = json.loads(line)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def row_of(line: str) -> tuple:
    """The bronze row a non-blank landing line yields."""
    obj = as_object(line)
    if obj is None:
        return (None,) * 11
    out = [text_of(obj.get("sensor_id")), text_of(obj.get("event_time"))]
    for m in MEASURES:
        v = obj.get(m)
        out.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
    return tuple(out)


def errors_of(line: str) -> list[str]:
    obj = as_object(line)
    if obj is None:
        return ["not_json_object"]
    errs = set()
    sid, et = obj.get("sensor_id"), obj.get("event_time")
    if sid is None:
        errs.add("missing:sensor_id")
    elif len(text_of(sid)) > 50:
        errs.add("too_long:sensor_id")
    if et is None:
        errs.add("missing:event_time")
    elif not (isinstance(et, str) and parses(et)):
        errs.add("bad_time")
    for m in MEASURES:
        v = obj.get(m)
        if v is None:
            continue
        number = isinstance(v, (int, float)) and not isinstance(v, bool)
        decimal_text = isinstance(v, str) and bool(DECIMAL.match(v))
        if not (number or decimal_text):
            errs.add(f"bad_type:{m}")
    return sorted(errs)


def same_row(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not (x == y or (math.isnan(x) and math.isnan(y))):
                return False
        elif x != y:
            return False
    return len(a) == len(b)
