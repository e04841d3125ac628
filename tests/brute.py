"""Plain-Python versions of the jobs, used as references on small tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pandas as pd

INT = re.compile(r"[+-]?[0-9]+")
MEASURES = [("session_count", 5), ("retrans_count", 6), ("connect_time", 7), ("resp_delay", 10),
            ("total_packets", 11), ("retrans_packets", 12), ("up_bytes", 16), ("down_bytes", 17)]
EPOCH = dt.datetime(1970, 1, 1)


def java_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens(line: str) -> list[str]:
    t = line.rstrip(" ")
    if line != "" and t == "":
        return []
    return t.split(" ")


def naive_utc(ts) -> dt.datetime:
    ts = pd.Timestamp(ts)
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return ts.to_pydatetime()


def micros(ts: dt.datetime) -> int:
    return (ts - EPOCH) // dt.timedelta(microseconds=1)


def floor_to(ts: dt.datetime, seconds: int) -> dt.datetime:
    step = seconds * 1_000_000
    m = micros(ts)
    return EPOCH + dt.timedelta(microseconds=m - m % step)


def read(folder: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{table}.parquet")


def dedup_ids(df: pd.DataFrame) -> pd.DataFrame:
    return df.drop_duplicates(subset=["topic", "partition", "offset"])


def parse_traffic(value) -> dict | None:
    if value is None:
        return None
    f = java_split(bytes(value).decode("utf-8", "replace"), ",")
    if len(f) < 18:
        return None
    out = {"event": f[0], "ip": f[1]}
    for name, pos in MEASURES:
        x = f[pos]
        if not INT.fullmatch(x) or not -(2 ** 63) <= int(x) < 2 ** 63:
            return None
        out[name] = int(x)
    return out


def good_traffic(folder: str) -> list[dict]:
    df = dedup_ids(read(folder, "traffic_feed"))
    rows = []
    for r in df.itertuples(index=False):
        p = parse_traffic(r.value)
        if p is not None:
            p.update(topic=r.topic, partition=r.partition, offset=r.offset,
                     timestamp=naive_utc(r.timestamp))
            rows.append(p)
    return rows


def sums(rows, key, cols, with_records=True):
    acc: dict = defaultdict(lambda: [0] * (len(cols) + 1))
    for r in rows:
        a = acc[key(r)]
        a[0] += 1
        for i, c in enumerate(cols):
            a[i + 1] += r[c]
    out = []
    for k, a in acc.items():
        k = k if isinstance(k, tuple) else (k,)
        out.append(k + ((a[0],) if with_records else ()) + tuple(a[1:]))
    return out


def sliding_windows(ts: dt.datetime) -> list[tuple[dt.datetime, dt.datetime]]:
    """[e - 180 s, e) for multiples e of 150 s that hold ts."""
    m = micros(ts)
    step = 150_000_000
    first = (m // step + 1) * step
    out = []
    e = first
    while e - 180_000_000 <= m:
        out.append((EPOCH + dt.timedelta(microseconds=e - 180_000_000), EPOCH + dt.timedelta(microseconds=e)))
        e += step
    return out


def message_words(folder: str, table: str = "topic_messages", topics=None) -> list[tuple]:
    df = dedup_ids(read(folder, table))
    out = []
    for r in df.itertuples(index=False):
        if r.value is None or (topics is not None and r.topic not in topics):
            continue
        for w in tokens(bytes(r.value).decode("utf-8", "replace")):
            out.append((r.topic, naive_utc(r.timestamp), w))
    return out


def body_words(folder: str) -> list[tuple]:
    df = read(folder, "collector_events")
    out = []
    for r in df.itertuples(index=False):
        for w in tokens(bytes(r.body).decode("utf-8", "replace")):
            out.append((naive_utc(r.landed_at), w))
    return out


def line_words(folder: str) -> list[tuple]:
    df = read(folder, "text_lines")
    return [(naive_utc(r.arrived_at), w) for r in df.itertuples(index=False) if r.value is not None
            for w in tokens(r.value)]


def interval_counts(pairs, seconds: int) -> list[tuple]:
    c = Counter((floor_to(t, seconds), w) for t, w in pairs)
    return [(k[0], k[1], n) for k, n in c.items()]


def word_counts(words) -> list[tuple]:
    return list(Counter(words).items())


def nearest_rank_ok(values: list[int], q: float, got: int, slack: float = 0.01) -> bool:
    """``got`` is a value whose position in the sorted values is within slack*N of ceil(qN)."""
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    lo, hi = max(1, math.floor(target - slack * n)), min(n, math.ceil(target + slack * n))
    return got in s[lo - 1:hi]
