"""Folding streams into state per key, and stream jobs that go on after a stop."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loglens.operators import geo as G
from loglens.sources.streams import landing_folder
from loglens.streaming import traffic as ST
from loglens.streaming import weblog as SW
from loglens.tables import read_table
from tests import brute
from tests.support import assert_same_bag


def incidents(rows):
    """``(ip, incident, opened_at, closed_at, records)`` by looking at each address as a whole."""
    by_ip, out = defaultdict(list), []
    for r in rows:
        by_ip[r["ip"]].append((r["timestamp"], r["topic"], r["partition"], r["offset"], 10 * r["retrans_packets"] > r["total_packets"]))
    for ip, own in by_ip.items():
        own.sort()
        lossy = [r[-1] for r in own]
        at, number = 0, 0
        while (opened := next((i for i in range(at, len(own) - 2) if all(lossy[i:i + 3])), None)) is not None:
            closed = next((i for i in range(opened + 3, len(own) - 2) if not any(lossy[i:i + 3])), None)
            number += 1
            out.append((ip, number, own[opened][0], own[closed][0] if closed else None, (closed or len(own)) - opened))
            if closed is None:
                break
            at = closed + 3
    return out


@pytest.mark.parametrize("name", ["odd", "sf0.001", "sf0.01"])
def test_traffic_incidents(spark, data_root, name):
    d = f"{data_root}/{name}"
    assert_same_bag(ST.traffic_incidents(spark, d).collect(), incidents(brute.good_traffic(d)))


def land(spark, folder, table, schema, parts):
    """Write the rows of a table to a landing folder, one part for each time this is called."""
    for n in range(parts):
        table.where(F.pmod(F.xxhash64(*table.columns), F.lit(parts)) == n).coalesce(1).write.parquet(f"{folder}/{n}")
        yield landing_folder(spark, f"{folder}/*", schema, max_files_per_trigger=1)


def trail(state, records):
    """A fold that depends on the order: remember the last three values."""
    state, made = state or [], []
    for at, n, value in records:
        state = [*state, value][-3:]
        made.append((at, n, "".join(state)))
    return state, made


# ---- a job that stops and goes on has the result of one that doesn't -------

def province_counts(spark, d, lines, ck, out):
    return SW.run_province_counts(lines, G.rule_fields(read_table(spark, d, "ip_rules")), ck, out)
