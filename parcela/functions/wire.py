"""Order events on the wire: typing one JSON object by field name.

A small per-object helper run inside a Pandas UDF.  Python's JSON reader
accepts exactly JSON plus the NaN and Infinity number tokens the feed uses.
"""

from __future__ import annotations

import json
import re
import math

import numpy as np
import pandas as pd

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1
# Numbers below this round to a float32 without overflow.
_FLOAT32_SAFE = 3e38
EVENT_FIELDS = ("latitude", "longitude", "date", "customer_id", "employee_id", "quantity_products", "order_id")


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _is_number(v) -> bool:
    return (isinstance(v, (int, float))) and not isinstance(v, bool)


def _to_float32(v) -> float:
    """Round a JSON number to the nearest float32 (huge integers become +-inf)."""
    try:
        f = float(v)
    except OverflowError:
        f = math.copysign(math.inf, v)
    if abs(f) < _FLOAT32_SAFE:
        return float(np.float32(f))
    with np.errstate(over="ignore"):
        return float(np.float32(f))


def _unquoted(v):
    """The number that a string spells in full, else the value itself."""
    if not isinstance(v, str) or v != v.strip():
        return v
    try:
        number = json.loads(v)
    except (ValueError, RecursionError):
        return v
    return number if _is_number(number) else v


def parse_event_text(text: str, wide: bool = False):
    """Type one object by field name; None when it is not a valid event.

    latitude/longitude: any JSON number, NaN or Infinity, rounded to float.
    customer_id, employee_id, quantity_products: JSON integers in the signed
    32-bit range.  date, order_id: strings.  Missing keys and null give
    None; other keys are ignored.

    With ``wide``, customer and employee ids may take 64 bits, and numbers
    may come as strings that hold nothing else.
    """
    number = _unquoted if wide else lambda v: v
    try:
        obj = json.loads(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for key in ("latitude", "longitude"):
        v = number(obj.get(key))
        if v is None:
            out[key] = None
        elif _is_number(v):
            out[key] = _to_float32(v)
        else:
            return None
    for key in ("customer_id", "employee_id", "quantity_products"):
        v = number(obj.get(key))
        low, high = (INT64_MIN, INT64_MAX) if wide and key != "quantity_products" else (INT32_MIN, INT32_MAX)
        if v is None:
            out[key] = None
        elif _is_int(v) and low <= v <= high:
            out[key] = v
        else:
            return None
    for key in ("date", "order_id"):
        v = obj.get(key)
        if v is None or isinstance(v, str):
            out[key] = v
        else:
            return None
    return out


_TYPE_NAMES = {str: "string", int: "integer", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def value_types(text: str) -> dict[str, str] | None:
    """Top-level keys of a JSON object and the types of their values; None when it is not valid JSON.

    A number is an integer if it has neither fraction nor exponent.  Of a
    repeated key the last value counts.
    """
    try:
        # Only the kind of a number matters, and endless digits are valid too.
        found = json.loads(text, parse_int=lambda digits: 0)
    except (ValueError, RecursionError):
        return None
    return {_utf8_safe(key): _TYPE_NAMES[type(value)] for key, value in found.items()} if isinstance(found, dict) else None


def _utf8_safe(v):
    """Lone surrogates from \\u escapes cannot travel as UTF-8; keep them as U+FFFD."""
    return re.sub("[\ud800-\udfff]", "\ufffd", v) if isinstance(v, str) and not v.isascii() else v


def _float_text(v):
    """Exact text of a float32 value; Spark casts NaN/Infinity text back to floats.

    Arrow conversion of pandas columns treats NaN as missing, so a NaN
    coordinate would turn into NULL if returned as a float.
    """
    if v is None:
        return None
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    return repr(v)


def parse_event_frame(texts: pd.Series, wide: bool = False) -> pd.DataFrame:
    """Type a batch of object texts: ``valid`` plus the seven fields.

    Coordinates come back as exact text (see ``_float_text``); integers and
    text as Python objects with None for NULL.
    """
    rows = []
    for text in texts:
        ev = parse_event_text(text, wide) if text is not None else None
        if ev is None:
            rows.append((False,) + (None,) * len(EVENT_FIELDS))
        else:
            ev = {k: _utf8_safe(v) for k, v in ev.items()}
            ev["latitude"] = _float_text(ev["latitude"])
            ev["longitude"] = _float_text(ev["longitude"])
            rows.append((True,) + tuple(ev[k] for k in EVENT_FIELDS))
    frame = pd.DataFrame(rows, columns=["valid", *EVENT_FIELDS], dtype=object)
    frame["valid"] = frame["valid"].astype(bool)
    return frame
