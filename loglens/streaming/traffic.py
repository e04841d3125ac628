"""Traffic-feed streams: running totals and sliding windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators import messages as M
from loglens.operators import traffic as T
from loglens.session import job_dir
from loglens.sinks.keyed_store import KeyedStore
from loglens.streaming.runner import run_until_done, start
from loglens.streaming.state import fold_in_order, rocksdb_state
from loglens.tables import stream_table


def good_stream(records: DataFrame, topics: Sequence[str] | str | None = None,
                lateness: str | None = None) -> DataFrame:
    """Parsed good flow records of the subscribed topics, each record id once.

    Without ``lateness`` the deduplication state keeps every record id; with
    it a watermark on ``timestamp`` bounds that state and drops records more
    than ``lateness`` behind the newest one seen.
    """
    r = M.subscribed(records, topics).where(F.col("value").isNotNull())
    parsed = T.parse_records(r, ["topic", "partition", "offset", "timestamp"])
    if lateness:
        parsed = parsed.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(M.RECORD_ID)
    else:
        parsed = parsed.dropDuplicates(M.RECORD_ID)
    # Filtering after the dedup keeps the parse from being re-evaluated
    # inside a pushed-down filter.
    parsed = parsed.where(F.col("reason").isNull())
    return parsed.select("timestamp", "event", "ip", *T.MEASURE_NAMES)


def sliding_totals(good: DataFrame) -> DataFrame:
    """The sums of the eight measures per (event, ip) over 180 s, every 150 s.
    Windows are on record time, so a late record still lands in its own windows."""
    sums = good.groupBy(T.sliding_window("timestamp").alias("w"), "event", "ip").agg(
        *T.measure_sums())
    return sums.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "event", "ip", *T.MEASURE_NAMES)


def run_sliding_totals(good: DataFrame, checkpoint_dir: str, out_dir: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the sliding totals in a store keyed by (window_start, event, ip); a
    retried micro-batch rewrites its own rows and leaves the store unchanged."""
    store = KeyedStore(out_dir, ["window_start", "event", "ip"])
    return start(sliding_totals(good), store.write_batch, checkpoint_dir, "update", trigger)


def traffic_sliding_totals(spark: SparkSession, base_dir: str,
                           topics: Sequence[str] | str | None = None,
                           lateness: str | None = None) -> DataFrame:
    """Sliding sums over the feed read as a stream of the subscribed topics
    (all by default).  Without ``lateness`` every record counts however late
    it arrives; with it, window and dedup state is bounded by a watermark."""
    d = job_dir(spark, "traffic_sliding_totals")
    good = good_stream(stream_table(spark, base_dir, "traffic_feed"), topics, lateness)
    run_until_done(run_sliding_totals(good, f"{d}/checkpoint", f"{d}/out"))
    return KeyedStore(f"{d}/out", ["window_start", "event", "ip"]).read(spark, sliding_totals(good).schema)


def running_totals(good: DataFrame) -> DataFrame:
    return good.groupBy("event", "ip").agg(
        F.count(F.lit(1)).alias("records"),
        *T.measure_sums(["session_count", "total_packets", "up_bytes", "down_bytes"]))


def run_running_totals(good: DataFrame, checkpoint_dir: str, out_dir: str,
                       trigger: dict | None = None) -> StreamingQuery:
    return start(running_totals(good), KeyedStore(out_dir, ["event", "ip"]).write_batch, checkpoint_dir, "update",
                 trigger)


def stream_traffic_totals(spark: SparkSession, base_dir: str, lateness: str | None = None) -> DataFrame:
    """Running per-(event, ip) sums over the feed read as a stream."""
    d = job_dir(spark, "stream_traffic_totals")
    good = good_stream(stream_table(spark, base_dir, "traffic_feed"), lateness=lateness)
    run_until_done(run_running_totals(good, f"{d}/checkpoint", f"{d}/out"))
    return KeyedStore(f"{d}/out", ["event", "ip"]).read(spark, running_totals(good).schema)


WINDOW_KEYS = ["window_start", "event", "ip"]


def event_time_windows(good: DataFrame) -> DataFrame:
    """Sliding sums on record time, with the number of records.  The watermark of
    ``good`` drops records whose windows have closed."""
    sums = good.groupBy(T.sliding_window("timestamp").alias("w"), "event", "ip").agg(
        F.count(F.lit(1)).alias("records"), *T.measure_sums())
    return sums.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "event", "ip", "records", *T.MEASURE_NAMES)


def run_event_time_windows(windows: DataFrame, checkpoint_dir: str, out_dir: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep every window's sums in a keyed store, the newest windows included."""
    return start(windows, KeyedStore(out_dir, WINDOW_KEYS).write_batch, checkpoint_dir, "update", trigger)


def traffic_event_time_windows(spark: SparkSession, base_dir: str, lateness: str = "10 minutes") -> DataFrame:
    """Sliding windows of the feed with a lateness bound: records that arrive after
    their windows have closed don't count."""
    d = job_dir(spark, "traffic_event_time_windows")
    windows = event_time_windows(good_stream(stream_table(spark, base_dir, "traffic_feed"), lateness=lateness))
    run_until_done(run_event_time_windows(windows, f"{d}/checkpoint", f"{d}/out"))
    return KeyedStore(f"{d}/out", WINDOW_KEYS).read(spark, windows.schema)


#: Lossy records in a row that open an incident, and others that close it.
IN_A_ROW = 3


def follow_incidents(state: list | None, records: list[list]) -> tuple[list, list[tuple]]:
    """Fold flow records into an address's incidents.

    The state holds the number of the last incident, whether it is open, when it opened
    and its records so far, and how many records in a row speak for a change since when.
    Results are incidents closed among these records, and the one still open after them.
    """
    number, is_open, opened, count, row, since = state or [0, False, None, 0, 0, None]
    made = []
    for at, *_, lossy in records:
        count += 1
        if lossy == is_open:
            row = 0
            continue
        row, since = row + 1, at if row == 0 else since
        if row == IN_A_ROW:
            if is_open:
                made.append((number, opened, since, count - row))
            else:
                number, opened, count = number + 1, since, row
            is_open, row = not is_open, 0
    if is_open:
        made.append((number, opened, None, count))
    return [number, is_open, opened, count, row, since], made


def incidents(records: DataFrame) -> DataFrame:
    """Incidents of each address in a stream of message-log records: times when more than
    a tenth of its packets had to be sent again, for several records in a row.

    Records count in the order of their own time however late they arrive, and once
    however often they are delivered.  Returns ``ip, slot, made`` for :func:`run_incidents`.
    """
    lossy = F.col("retrans_packets").cast("decimal(20,0)") * 10 > F.col("total_packets")
    good = T.good_records(records, ["timestamp", *M.RECORD_ID], dedup=False).withColumn("lossy", lossy)
    return fold_in_order(good, ["ip"], "timestamp", M.RECORD_ID, ["lossy"], follow_incidents,
                         "incident int, opened_at long, closed_at long, records long", unique=True)


def run_incidents(found: DataFrame, checkpoint_dir: str, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    with rocksdb_state(found.sparkSession):
        return start(found, KeyedStore(out_dir, ["ip", "slot"]).write_batch, checkpoint_dir, "update", trigger)


def read_incidents(spark: SparkSession, out_dir: str, found: DataFrame) -> DataFrame:
    """``ip, incident, opened_at, closed_at, records`` as written so far.  An incident that
    spans several slots is taken from the last one."""
    each = KeyedStore(out_dir, ["ip", "slot"]).read(spark, found.schema).select("ip", "slot", F.inline("made"))
    return each.groupBy("ip", "incident").agg(F.max_by(F.struct("opened_at", "closed_at", "records"), "slot").alias("last")).select(
        "ip", "incident", F.timestamp_micros("last.opened_at").alias("opened_at"),
        F.timestamp_micros("last.closed_at").alias("closed_at"), "last.records")


def traffic_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each address's packets kept being retransmitted, over the feed read as a stream."""
    d = job_dir(spark, "traffic_incidents")
    found = incidents(stream_table(spark, base_dir, "traffic_feed"))
    run_until_done(run_incidents(found, f"{d}/checkpoint", f"{d}/out"))
    return read_incidents(spark, f"{d}/out", found)
