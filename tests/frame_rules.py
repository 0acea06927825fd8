"""A plain-Python statement of the frame rules, used as the brute-force reference in tests."""

from __future__ import annotations

import json

INT64 = (-(1 << 63), (1 << 63) - 1)


class _Duplicate(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise _Duplicate("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def parse(text):
    """The JSON value of a line, or raise ValueError."""
    return json.loads(text, object_pairs_hook=_pairs, parse_constant=_reject_constant)


def _number(x):
    return x is None or (isinstance(x, (int, float)) and not isinstance(x, bool))


def _trade_ok(e):
    if e is None:
        return True
    if not isinstance(e, dict):
        return False
    c = e.get("c")
    if c is not None and not (isinstance(c, list) and all(x is None or isinstance(x, str) for x in c)):
        return False
    t = e.get("t")
    if t is not None and not (isinstance(t, int) and not isinstance(t, bool) and INT64[0] <= t <= INT64[1]):
        return False
    s = e.get("s")
    return _number(e.get("p")) and _number(e.get("v")) and (s is None or isinstance(s, str))


def reason(text):
    try:
        obj = parse(text)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    if "data" not in obj:
        return "missing_data"
    if "type" not in obj:
        return "missing_type"
    data, type_ = obj["data"], obj["type"]
    if type_ is not None and not isinstance(type_, str):
        return "bad_type"
    if data is not None and not (isinstance(data, list) and all(_trade_ok(e) for e in data)):
        return "bad_type"
    return None


def trades(text):
    """Rows ``(position, conditions_json, price, symbol, volume, t)`` of an accepted line."""
    obj = parse(text)
    out = []
    for i, e in enumerate(obj["data"] or []):
        e = e or {}
        c = e.get("c")
        cj = None if c is None else json.dumps(c, separators=(",", ":"), ensure_ascii=False)
        p, v = e.get("p"), e.get("v")
        out.append((i, cj, None if p is None else float(p), e.get("s"), None if v is None else float(v), e.get("t")))
    return out
