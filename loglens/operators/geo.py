"""IPv4 range-table lookups: access-log addresses to provinces.

The rule table holds inclusive numeric ranges.  A plain ``BETWEEN`` join
plans as a nested loop (rows x rules).  Here every rule is exploded over the
fixed-width buckets it touches, each address falls in exactly one bucket, and
the join is an equi-join on the bucket with ``BETWEEN`` as a residual
condition.  The bucket width is picked from one aggregate over the rules so
that the exploded table stays within a fixed row budget; that budget is also
the proof of size that allows a broadcast.  A few rules much wider than the
rest would make every bucket wide, so they get a bucket table of their own.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from loglens.functions import field, ip_to_long, parse_long, split_fields
from loglens.operators.sizing import MAX_BROADCAST_BYTES, ROW_OVERHEAD_BYTES, row_bytes
from loglens.session import reliable_checkpoint

# Exploded (range, bucket) rows above which the bucket table is not broadcast
# (each row is three longs).
MAX_BROADCAST_BUCKET_ROWS = 4_000_000
# The widest rules get their own buckets if they are at most one in so many and
# the other rules' buckets are narrower by so many bits without them.
FEW_WIDE_RULES, BITS_NARROWER = 64, 4


def rule_fields(rule_lines: DataFrame) -> DataFrame:
    """Parse ``start|end|start_num|end_num|continent|country|province|city|district|isp|...``.

    Columns: ``rule`` (the line as stored), ``n_fields``,
    ``start_num``, ``end_num`` (null unless integers), ``province``, ``city``,
    ``isp`` (exactly as written, possibly empty or null when missing).
    """
    f = rule_lines.select(
        F.col("value").alias("rule"),
        split_fields("value", "|").alias("_f"),
    )
    return f.select(
        "rule",
        F.size("_f").alias("n_fields"),
        parse_long(field(F.col("_f"), 2)).alias("start_num"),
        parse_long(field(F.col("_f"), 3)).alias("end_num"),
        field(F.col("_f"), 6).alias("province"),
        field(F.col("_f"), 7).alias("city"),
        field(F.col("_f"), 9).alias("isp"),
    )


def usable_rules(rules: DataFrame) -> DataFrame:
    """Rules that can hold an address: integer bounds, start <= end."""
    return rules.where(
        F.col("start_num").isNotNull() & F.col("end_num").isNotNull()
        & (F.col("start_num") <= F.col("end_num"))
    )


def access_addresses(access_lines: DataFrame) -> DataFrame:
    """Split ``stamp|ip|host|path|agent|referer|`` lines.

    Adds ``stamp`` (field 0), ``ip`` (field 1 as written), ``host`` (field 2),
    ``ip_num`` and ``status``: ``missing_address``, ``malformed_address`` or
    ``ok``.
    """
    f = access_lines.withColumn("_f", split_fields("value", "|"))
    ip = field(F.col("_f"), 1)
    num = ip_to_long(ip)
    return f.select(
        "value",
        field(F.col("_f"), 0).alias("stamp"),
        ip.alias("ip"),
        field(F.col("_f"), 2).alias("host"),
        num.alias("ip_num"),
        F.when(ip.isNull(), F.lit("missing_address"))
        .when(num.isNull(), F.lit("malformed_address"))
        .otherwise(F.lit("ok"))
        .alias("status"),
    )


@dataclass(frozen=True)
class BucketPlan:
    """How to bucket rules: buckets of ``2**shift`` addresses.  With ``wider``, this
    holds for rules up to width class ``widest``, and ``wider`` for the others."""

    shift: int
    rows: int
    rules: int
    payload_bytes: int = 0
    widest: int | None = None
    wider: BucketPlan | None = None


def _width_class() -> Column:
    """The power of two that a rule's width reaches."""
    width = F.col("end_num").cast("double") - F.col("start_num").cast("double") + 1
    return F.floor(F.log2(width)).cast("int")


def _shift_for(n: int, width: float, budget: int | None, payload_bytes: int = 0) -> BucketPlan:
    """Narrowest bucket width whose exploded table provably fits the budget.

    A rule of ``w`` addresses touches at most ``w / 2**k + 2`` buckets of
    ``2**k`` addresses, so ``width / 2**k + 2n`` bounds the exploded rows.
    The default budget is max(64 x rules, 65536).
    """
    limit = budget if budget is not None else max(64 * n, 1 << 16)
    for k in range(0, 64):
        bound = width / float(1 << k) + 2 * n
        if bound <= limit or k == 63:
            return BucketPlan(k, int(bound), n, payload_bytes)
    raise AssertionError("unreachable")


def _rule_profile(rules: DataFrame, min_fields: int = 0) -> list[Row]:
    """One aggregate with a row for each width class (at most 64, and a null one for
    unusable rules): rule count, total width, the largest payload in bytes, and
    defect counts."""
    s, e = F.col("start_num"), F.col("end_num")
    usable = s.isNotNull() & e.isNotNull() & (s <= e)
    return rules.groupBy(F.when(usable, _width_class()).alias("size")).agg(
        F.max(F.when(usable, row_bytes(rules, leave_out=("start_num", "end_num")))).alias("payload"),
        F.count(F.when(usable, 1)).alias("n"),
        F.sum(F.when(usable, e.cast("double") - s.cast("double"))).alias("width"),
        F.count(F.when(F.col("n_fields") < min_fields, 1)).alias("short")
        if "n_fields" in rules.columns else F.count(F.lit(None)).alias("short"),
        F.count(F.when(s.isNull() | e.isNull(), 1)).alias("bounds"),
        F.count(F.when(s > e, 1)).alias("reversed"),
    ).collect()


def _plan_classes(profile: list[Row], budget: int | None = None) -> BucketPlan:
    """A plan for the usable rules of a profile, in two or more parts if a few of
    them are much wider than the rest."""
    classes = sorted((r for r in profile if r["size"] is not None), key=lambda r: r["size"])

    def together(rows: list[Row]) -> BucketPlan:
        return _shift_for(sum(r["n"] for r in rows), sum(r["width"] for r in rows), budget,
                          max((r["payload"] for r in rows), default=0))

    every = together(classes)
    for i in range(1, len(classes)):
        if FEW_WIDE_RULES * sum(r["n"] for r in classes[i:]) <= every.rules:
            most = together(classes[:i])
            if every.shift - most.shift >= BITS_NARROWER:
                return replace(most, widest=classes[i - 1]["size"], wider=_plan_classes(classes[i:], budget))
            break
    return every


def plan_buckets(rules: DataFrame, budget: int | None = None) -> BucketPlan:
    """Pick the bucket width for ``rules`` from one small aggregate."""
    return _plan_classes(_rule_profile(rules), budget)


def bucketed_rules(rules: DataFrame, plan: BucketPlan) -> DataFrame:
    """One row per (distinct range, bucket) the range touches: three longs a row.

    The plan's row bound times that fixed width is the proven size that
    allows the broadcast.
    """
    k = plan.shift
    b = usable_rules(rules).select("start_num", "end_num").distinct().withColumn(
        "_bucket",
        F.explode(F.sequence(F.shiftright("start_num", k), F.shiftright("end_num", k))),
    )
    return F.broadcast(b) if plan.rows <= MAX_BROADCAST_BUCKET_ROWS else b


def range_lookup(points: DataFrame, rules: DataFrame, point_col: str = "ip_num",
                 how: str = "inner", plan: BucketPlan | None = None) -> DataFrame:
    """Join each row of ``points`` to every rule with ``start_num <= point <= end_num``.

    ``how`` is ``inner``, ``left`` (unmatched points keep null rule columns)
    or ``left_anti``.  Each point has one bucket, so a (point, rule) pair is
    found once.  When the plan proves the exploded rules small in bytes (row
    bound times the widest rule), the rules travel whole in one broadcast
    bucket table.  Otherwise only the distinct ranges are exploded (three
    longs a row) and the rules' other columns are attached afterwards by an
    equi-join on the range, once per rule line with that range.

    If the plan keeps a few wide rules apart, the points are looked up among
    both kinds of rules in turn.
    """
    plan = plan or plan_buckets(rules)
    if plan.wider:
        usable, usual = usable_rules(rules), _width_class() <= plan.widest
        parts = [(usable.where(usual), replace(plan, wider=None)), (usable.where(~usual), plan.wider)]
        if how == "left_anti":
            return reduce(lambda p, part: range_lookup(p, part[0], point_col, how, part[1]), parts, points)
        found = reduce(DataFrame.unionByName, [range_lookup(points, r, point_col, "inner", p) for r, p in parts])
        if how == "inner":
            return found
        return found.unionByName(range_lookup(points, rules, point_col, "left_anti", plan), allowMissingColumns=True)
    k = plan.shift
    p = points.withColumn("_pbucket", F.shiftright(F.col(point_col), k))
    cond = (F.col("_pbucket") == F.col("_bucket")) & F.col(point_col).between(
        F.col("start_num"), F.col("end_num")
    )
    payload = [c for c in rules.columns if c not in ("start_num", "end_num")]
    whole_bytes = plan.rows * (ROW_OVERHEAD_BYTES + plan.payload_bytes)
    if whole_bytes > MAX_BROADCAST_BYTES:
        matched = p.join(bucketed_rules(rules, plan), cond, how).drop("_pbucket", "_bucket")
        if how == "left_anti":
            return matched
        side = usable_rules(rules).select("start_num", "end_num", *payload)
        if plan.rules * (ROW_OVERHEAD_BYTES + plan.payload_bytes) <= MAX_BROADCAST_BYTES:
            side = F.broadcast(side)
        return matched.join(side, ["start_num", "end_num"], "left" if how == "left" else "inner")
    whole = usable_rules(rules).withColumn(
        "_bucket", F.explode(F.sequence(F.shiftright("start_num", k), F.shiftright("end_num", k))))
    return p.join(F.broadcast(whole), cond, how).drop("_pbucket", "_bucket")


def overlapping_pairs(rules: DataFrame, plan: BucketPlan | None = None) -> DataFrame:
    """``a_start, a_end, b_start, b_end`` for every pair of rule lines sharing an address.

    Ordering the two lines of a pair as a < b by (start, end, line id), they
    overlap exactly when b's start lies inside a's range, so the pairs are a
    point-in-range lookup of every rule's start: no all-pairs comparison.
    """
    good = usable_rules(rules).withColumn("rule_id", F.monotonically_increasing_id())
    plan = plan or plan_buckets(good)
    pts = good.select(
        F.col("rule_id").alias("b_id"), F.col("start_num").alias("b_start"),
        F.col("end_num").alias("b_end"),
    )
    cand = range_lookup(pts, good.select("rule_id", "start_num", "end_num"), "b_start", "inner", plan)
    a_before_b = (
        (F.col("start_num") < F.col("b_start"))
        | ((F.col("start_num") == F.col("b_start")) & (F.col("end_num") < F.col("b_end")))
        | ((F.col("start_num") == F.col("b_start")) & (F.col("end_num") == F.col("b_end"))
           & (F.col("rule_id") < F.col("b_id")))
    )
    return cand.where(a_before_b).select(
        F.col("start_num").alias("a_start"), F.col("end_num").alias("a_end"), "b_start", "b_end"
    )


def any_overlap(rules: DataFrame) -> bool:
    """Whether two rule lines share an address, from one sort by start.

    A rule overlaps an earlier one exactly if it starts no later than the furthest end so
    far.  That maximum runs within each partition of the sorted rules, and then over one
    row for each partition, so a rule that covers all others costs no more than any.
    """
    placed = reliable_checkpoint(usable_rules(rules).select("start_num", "end_num").orderBy("start_num", "end_num")
                                 .withColumn("_row", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftrightunsigned("_row", 33))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    inside = F.max("end_num").over(earlier(Window.partitionBy("_part").orderBy("_row")))
    parts = placed.withColumn("_reach", inside).groupBy("_part").agg(
        F.max(F.coalesce(F.col("start_num") <= F.col("_reach"), F.lit(False))).alias("found"),
        F.min("start_num").alias("first"), F.max("end_num").alias("last"))
    across = F.coalesce(F.col("first") <= F.max("last").over(earlier(Window.orderBy("_part"))), F.lit(False))
    return bool(parts.withColumn("across", across).agg(F.max(F.col("found") | F.col("across"))).first()[0])


class RuleTableError(ValueError):
    """The IP rule table cannot be used for lookups."""


def validate_rules(rules: DataFrame, min_fields: int = 7) -> BucketPlan:
    """Fail on malformed lines, reversed bounds or overlapping ranges.

    ``min_fields`` is the number of fields a line needs (7 up to the
    province, 10 up to the network provider).  One aggregate checks the
    lines and sizes the buckets; one sort looks for an overlap.  Returns
    the bucket plan, to be reused by the lookups that follow.
    """
    profile = _rule_profile(rules, min_fields)
    bad = {defect: sum(r[defect] for r in profile) for defect in ("short", "bounds", "reversed")}
    if any(bad.values()):
        raise RuleTableError(
            f"malformed rule lines: {bad['short']} short, {bad['bounds']} without integer "
            f"bounds, {bad['reversed']} with start above end"
        )
    plan = _plan_classes(profile)
    if any_overlap(rules):
        raise RuleTableError("two rules share at least one address")
    return plan


def matched_counts(access: DataFrame, rules: DataFrame, keys: list[str],
                   request_keys: list[str] | None = None, plan: BucketPlan | None = None) -> DataFrame:
    """Matched request counts grouped by rule columns ``keys``.

    Requests are first counted per (address number, ``request_keys``), so a
    hot address collapses to one row before the join; the join then runs on
    the distinct addresses only.  Output: ``keys + request_keys + requests``
    plus ``distinct_addresses``.
    """
    request_keys = request_keys or []
    # Count first, filter after: the aggregate stops the status test from
    # being pushed below it, so each address is parsed once.
    per_addr = (
        access.groupBy("status", "ip_num", *request_keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("status") == "ok")
    )
    j = range_lookup(per_addr, rules, "ip_num", "inner", plan)
    return j.groupBy(*keys, *request_keys).agg(
        F.sum("_n").alias("requests"), F.count_distinct("ip_num").alias("distinct_addresses")
    )
