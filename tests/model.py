"""A brute-force, single-process model of the query semantics, for tests only.

Everything here is plain Python over lists of rows: strict JSON through ``json.loads`` with
hooks, Python's own ``lower``/``split``/``strip``, and sequential loops for running results.
It is slow and simple on purpose, so that the Spark plans can be checked against it on
small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

EDGE = ".,!?;:\"'"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def micros(ts) -> int | None:
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - EPOCH) // dt.timedelta(microseconds=1)


class Raw(str):
    """A JSON number kept as the text it was written with."""


def _no_constant(name):
    raise ValueError(f"not standard JSON: {name}")


def _has_surrogate(v) -> bool:
    if isinstance(v, str):
        return any("\ud800" <= ch <= "\udfff" for ch in v)
    if isinstance(v, list):
        return any(_has_surrogate(x) for x in v)
    if isinstance(v, dict):
        return any(_has_surrogate(k) or _has_surrogate(x) for k, x in v.items())
    return False


class Doc:
    """A parsed object: key order of first occurrence, last value wins, all keys listed."""

    def __init__(self, pairs):
        self.keys_in_order = [k for k, _ in pairs]
        self.values = {}
        for k, v in pairs:
            self.values[k] = v


def parse_strict(text: str):
    """Parse one standard JSON document; raise ValueError when it is not one."""
    value = json.loads(
        text,
        object_pairs_hook=Doc,
        parse_int=Raw,
        parse_float=Raw,
        parse_constant=_no_constant,
    )

    def check(v):
        if isinstance(v, Doc):
            for k in v.keys_in_order:
                if _has_surrogate(k):
                    raise ValueError("surrogate")
            for x in v.values.values():
                check(x)
        elif isinstance(v, list):
            for x in v:
                check(x)
        elif isinstance(v, str) and not isinstance(v, Raw) and _has_surrogate(v):
            raise ValueError("surrogate")

    check(value)
    return value


def compact(v) -> str:
    if isinstance(v, Doc):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(v.values[k]) for k in dict.fromkeys(v.keys_in_order)) + "}"
    if isinstance(v, list):
        return "[" + ",".join(compact(x) for x in v) + "]"
    if isinstance(v, Raw):
        return str(v)
    return json.dumps(v, ensure_ascii=False)


def classify_value(value: bytes | None):
    """(status, text, doc, message-value) of a record value."""
    if value is None:
        return "null_value", None, None, None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None, None, None
    try:
        doc = parse_strict(text)
    except (ValueError, RecursionError):
        return "invalid_json", text, None, None
    if not isinstance(doc, Doc):
        return "not_object", text, doc, None
    if "message" not in doc.values:
        return "no_message", text, doc, None
    m = doc.values["message"]
    if isinstance(m, str) and not isinstance(m, Raw):
        return "ok", text, doc, m
    return "non_string", text, doc, m


def scalar_message_text(m) -> str | None:
    """Typed-scan text of a non-string message value."""
    if m is None:
        return None
    if isinstance(m, bool):
        return "true" if m else "false"
    if isinstance(m, Raw):
        return str(m)
    return compact(m)


def distinct_records(records):
    seen = {}
    for r in records:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def classified(records):
    out = []
    for r in distinct_records(records):
        status, text, doc, m = classify_value(r["value"])
        out.append(dict(r, status=status, text=text, doc=doc, msg=m, message=m if status == "ok" else None))
    return out


def space_tokens(m: str) -> list[str]:
    return m.lower().split(" ")


def clean_tokens(m: str) -> list[str]:
    out = []
    for w in m.lower().split():
        w = w.strip(EDGE)
        if w:
            out.append(w)
    return out


def words_in_message(m: str) -> int:
    return len(m.lower().split())


def one_decimal(x):
    return None if x is None else float(f"{x:.1f}")


def typed(records):
    out = []
    for r in classified(records):
        if r["status"] not in ("ok", "non_string", "no_message"):
            continue
        if r["status"] == "ok":
            m = r["message"]
        elif r["status"] == "non_string":
            m = scalar_message_text(r["msg"])
        else:
            m = None
        out.append(dict(r, typed_message=m))
    return out


def minute_start(ts_us: int) -> int:
    return ts_us - ts_us % 60_000_000


def hour_start(ts_us: int) -> int:
    return ts_us - ts_us % 3_600_000_000


def arrival_key(r):
    return (r["offset"], r["partition"])


def top_k(counts: dict, first: dict, k: int):
    ranked = sorted(counts, key=lambda w: (-counts[w], first[w]))[:k]
    return [(i + 1, w, counts[w]) for i, w in enumerate(ranked)]


def top_words(records, k=10):
    by_topic = defaultdict(list)
    for r in classified(records):
        if r["status"] == "ok":
            by_topic[r["topic"]].append(r)
    out = {}
    for topic, rows in by_topic.items():
        counts, first = Counter(), {}
        for r in sorted(rows, key=arrival_key):
            for pos, w in enumerate(clean_tokens(r["message"])):
                counts[w] += 1
                first.setdefault(w, (r["offset"], r["partition"], pos))
        out[topic] = top_k(counts, first, k)
    return out


def running(records, k=5):
    """Sequential replay per topic: running stats rows and running top-k rows."""
    by_topic = defaultdict(list)
    for r in classified(records):
        if r["status"] in ("ok", "non_string"):
            by_topic[r["topic"]].append(r)
    stats, tops, words = [], [], []
    for topic, rows in by_topic.items():
        total, lengths = 0, []
        counts, first = Counter(), {}
        for r in sorted(rows, key=arrival_key):
            total += 1
            if r["status"] != "ok":
                continue
            m = r["message"]
            lengths.append(len(m))
            toks = clean_tokens(m)
            for pos, w in enumerate(toks):
                counts[w] += 1
                first.setdefault(w, (r["offset"], r["partition"], pos))
            for w in dict.fromkeys(toks):
                words.append((topic, r["partition"], r["offset"], w, counts[w]))
            two = len(lengths) > 1
            stats.append(
                (
                    topic, r["partition"], r["offset"], len(m), sum(lengths) / len(lengths), total,
                    min(lengths) if two else None, max(lengths) if two else None, words_in_message(m),
                )
            )
            for rank, w, c in top_k(counts, first, k):
                tops.append((topic, r["partition"], r["offset"], rank, w, c))
    return stats, tops, words


def summary(rows, k=10):
    """The timed consumer's summary over counted rows: total, top words, 1-dp stats."""
    total = len(rows)
    lengths = [len(r["message"]) for r in rows if r["status"] == "ok"]
    counts, first = Counter(), {}
    for r in sorted(rows, key=arrival_key):
        if r["status"] == "ok":
            for pos, w in enumerate(clean_tokens(r["message"])):
                counts[w] += 1
                first.setdefault(w, (r["offset"], r["partition"], pos))
    top = [(w, c) for _, w, c in top_k(counts, first, k)]
    if lengths:
        return total, top, one_decimal(sum(lengths) / len(lengths)), min(lengths), max(lengths)
    return total, top, None, None, None


MEDIA = re.compile(r"^application/[^/\s]+\+json$")


def validate(requests, lo=1, hi=250):
    seen = {}
    for r in requests:
        seen.setdefault(r["request_id"], r)
    out = {}
    for rid, r in seen.items():
        body, ctype = r["body"], r["content_type"]
        reason, message = None, None
        media = None if ctype is None else ctype.split(";", 1)[0].strip(" ").lower()
        json_media = ctype is None or media == "application/json" or bool(MEDIA.match(media or ""))
        if body is None or body == "":
            reason = "missing"
        else:
            try:
                doc = parse_strict(body)
            except (ValueError, RecursionError):
                doc = ValueError
            if doc is ValueError or not isinstance(doc, Doc) or not json_media:
                reason = "invalid_json"
            elif doc.values.get("message") is None:
                reason = "missing"
            else:
                m = doc.values["message"]
                if isinstance(m, (list, Doc)):
                    reason = "wrong_type"
                else:
                    text = m if (isinstance(m, str) and not isinstance(m, Raw)) else scalar_message_text(m)
                    if len(text) < lo:
                        reason = "too_short"
                    elif len(text) > hi:
                        reason = "too_long"
                    else:
                        message = text
        out[rid] = dict(r, accepted=reason is None, reason=reason, message=message)
    return out


def latest_commits(commits):
    rows = {tuple(sorted(c.items())): c for c in commits}.values()
    groups = defaultdict(list)
    for c in rows:
        groups[(c["group_id"], c["topic"], c["partition"])].append(c)
    out = {}
    for key, cs in groups.items():
        best = max(cs, key=lambda c: (micros(c["committed_at"]), c["committed_offset"]))
        out[key] = (best["committed_offset"], micros(best["committed_at"]), len(cs))
    return out


def is_finite(x) -> bool:
    return x is not None and not (isinstance(x, float) and math.isnan(x))
