"""Plain-Python statements of the parsing and validation rules, row by row.

They are written independently of the Spark expressions so the tests can
compare the two on every value in the tables.
"""

import datetime as dt
import json
import re

SENTIMENTS = {"positive", "negative", "neutral", "mixed"}
CATEGORIES = {"bug", "feature_request", "praise", "support_experience", "billing", "other"}
URGENCIES = {"low", "medium", "high"}

WS = set(
    [chr(c) for c in range(0x09, 0x0E)]
    + [chr(c) for c in range(0x1C, 0x21)]
    + ["\u0085", "\u00a0", "\u1680"]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)


def strip_ws(s: str) -> str:
    i, j = 0, len(s)
    while i < j and s[i] in WS:
        i += 1
    while j > i and s[j - 1] in WS:
        j -= 1
    return s[i:j]


def clean_text(s):
    if s is None:
        return ""
    return " ".join(s.split())


def parse_id(s):
    if s is None:
        return None
    t = strip_ws(s)
    body = t[1:] if t[:1] in "+-" else t
    if not body or any(c not in "0123456789" for c in body):
        return None
    v = int(t)
    if not -(2**63) <= v < 2**63:
        return None
    return v


_TS = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?",
    re.ASCII,
)


def parse_created_at(s):
    if s is None:
        return None
    m = _TS.fullmatch(s)
    if not m:
        return None
    y, mo, d, h, mi, sec, frac, zone = m.groups()
    try:
        value = dt.datetime(
            int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(sec or 0), int((frac or "").ljust(6, "0"))
        )
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        oh, om = int(zone[1:3]), int(zone[4:6])
        if oh > 23 or om > 59:
            return None
        value = value - sign * dt.timedelta(hours=oh, minutes=om)
    return value


def strip_fences(s):
    t = strip_ws(s)
    t = t.removeprefix("```json").removeprefix("```").removesuffix("```")
    return strip_ws(t)


def _reject_constant(name):
    raise ValueError(name)


def parse_json(s):
    """(ok, value) for exactly one RFC 8259 JSON value."""
    try:
        return True, json.loads(s, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def json_kind(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def labels(reply):
    if reply is None:
        return None
    ok, v = parse_json(strip_fences(reply))
    if not ok or not isinstance(v, dict):
        return None
    s, c, u, summ = v.get("sentiment"), v.get("category"), v.get("urgency"), v.get("issue_summary")
    if not (isinstance(s, str) and s in SENTIMENTS):
        return None
    if not (isinstance(c, str) and c in CATEGORIES):
        return None
    if not (isinstance(u, str) and u in URGENCIES):
        return None
    if not isinstance(summ, str) or len(summ) > 200:
        return None
    return (s, c, summ, u)


def first_valid(replies):
    """Per feedback id: (attempt, labels) of the first valid attempt 1-3, or (None, None)."""
    by_id = {}
    for r in replies:
        attempts = by_id.setdefault(r["feedback_id"], {})
        cur = attempts.get(r["attempt"])
        if cur is None or r["reply_id"] < cur[0]:
            attempts[r["attempt"]] = (r["reply_id"], r["reply"])
    out = {}
    for fid, attempts in by_id.items():
        out[fid] = (None, None)
        for a in (1, 2, 3):
            if a in attempts:
                lab = labels(attempts[a][1])
                if lab:
                    out[fid] = (a, lab)
                    break
    return out


def ingest_sequential(stored_ids, incoming_rows, outcomes):
    """File-by-file ingest exactly as the rules state it.

    Returns (appended rows by id, per-file ledger dict).
    """
    stored = set(stored_ids)
    files = {}
    for r in incoming_rows:
        files.setdefault(r["file_name"], {})[r["row_no"]] = r
    order = sorted(files, key=lambda f: (next(iter(files[f].values()))["landed_at"], f))
    appended, ledger = {}, {}
    for f in order:
        rows = [files[f][k] for k in sorted(files[f])]
        landed = rows[0]["landed_at"]
        bad_ids = sum(1 for r in rows if parse_id(r["id"]) is None)
        if bad_ids:
            ledger[f] = (landed, "rejected", "bad_id", len(rows), 0, 0, 0, bad_ids)
            continue
        firsts = {}
        for r in rows:
            firsts.setdefault(parse_id(r["id"]), r)
        remaining = {i: r for i, r in firsts.items() if i not in stored}
        bad_dates = sum(1 for r in remaining.values() if parse_created_at(r["created_at"]) is None)
        if bad_dates:
            ledger[f] = (landed, "rejected", "bad_created_at", len(rows), 0, 0, 0, bad_dates)
            continue
        ok = fail = 0
        for i, r in remaining.items():
            attempt, lab = outcomes.get(i, (None, None))
            rec = {
                "id": i,
                "source": r["source"] if r["source"] is not None else "",
                "text": clean_text(r["text"]),
                "created_at": parse_created_at(r["created_at"]),
                "labels": lab,
                "processing_failed": 0 if lab else 1,
            }
            appended[i] = rec
            stored.add(i)
            ok += 1 if lab else 0
            fail += 0 if lab else 1
        ledger[f] = (landed, "loaded", None, len(rows), ok, fail, len(rows) - ok - fail, 0)
    return appended, ledger
