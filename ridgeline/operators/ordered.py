"""Ordered-series primitives that stay exact when a series is split into buckets.

Every operator in this library reduces to a handful of ordered questions about a
row of a series: the value some rows before or after it, a running count, and the
nearest non-null value before or after it.  With moderate series these are plain
window functions over ``Window.partitionBy(*by).orderBy(x)``.  A window cannot
split its partition, though, so one hot series (or a series with no key at all)
would be sorted in a single task.

``scan`` therefore supports a second, split layout.  The series carries a bucket
column that is monotone in ``x`` (see ``assign_buckets``, which cuts buckets
of about equal row counts by range partitioning); windows run within
``(*by, bucket)`` and a small per-bucket summary table (first and last rows,
totals, edge values) is scanned across buckets and joined back.  The results
equal the global window exactly, whatever the bucket boundaries are, including
empty and one-row buckets.  Only the summary (a few rows per bucket) is ever
ordered per series, so the hot series is spread over as many tasks as it has
buckets.  A split scan writes its rows once, after the windows, as a table that
is dealt by bucket: the summary comes from that table, and the next scan reads
it without a shuffle.

``split_by_size`` routes series: moderate ones are processed whole (stacked
windows that share one exchange), those that would hold up the others are
split (see ``most_rows_whole``).  Jobs run their pipeline once per part and unite the results, which is
exact because series are independent.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.columns import col
from ridgeline.plans.lineage import checkpoint, checkpoint_by_key

# Target rows per bucket when a series is split.  Large enough that moderate
# series stay whole (one bucket), small enough that a hot series is spread
# over many tasks.
DEFAULT_ROWS_PER_BUCKET = 1_000_000

# A split series costs about this many times as much per row as a whole one, as each scan is a table of its own.
SPLIT_COST = 4

# A series with more rows is split in any case, as its sorts would no longer fit a task.
MOST_ROWS_WHOLE = 20_000_000

# Buckets of one range exchange.  Beyond them buckets get deeper instead, as
# window tasks can spill but a shuffle of very many ranges can't be planned well.
MAX_BUCKETS = 5_000

_UNB = Window.unboundedPreceding


@dataclass(frozen=True)
class SeriesLayout:
    """How a DataFrame holds its series.

    ``by`` names the series key columns (empty for one global series).
    ``bucket`` names a column that is non-decreasing in the order columns
    within each series; ``None`` means every series is ordered whole.
    """

    by: tuple[str, ...] = ()
    bucket: str | None = None

    @property
    def keys(self) -> list[str]:
        return [*self.by, self.bucket] if self.bucket else list(self.by)

    def extend(self, *cols: str) -> "SeriesLayout":
        """The same layout with more series key columns."""
        return SeriesLayout(tuple(self.by) + tuple(cols), self.bucket)

    def columns(self) -> list[str]:
        return self.keys


def assign_buckets(
    df: DataFrame,
    by: Sequence[str],
    x: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    name: str = "_bucket",
    rows: int | None = None,
) -> tuple[DataFrame, SeriesLayout]:
    """Attach a bucket column of about ``rows_per_bucket`` rows, monotone in ``x`` within each series.

    The rows are range-partitioned on ``(*by, x)`` into ``ceil(rows /
    rows_per_bucket)`` partitions, ``MAX_BUCKETS`` at most.  Spark samples the keys to place the range
    boundaries, so partitions hold about equally many rows however bursty a
    series is in x (equal depth, not equal width), and rows with equal
    ``(*by, x)`` share a partition.  The partition id is the bucket: within a
    series it never decreases as x grows, and a series with many rows spreads
    over many buckets.  Null x sorts first, as in an ascending window.

    The result is written as a table, so every row's bucket is fixed once even
    if later stages are recomputed.  ``rows`` is the row count of ``df`` when
    the caller already knows it.
    """
    by = list(by)
    if rows is None:
        rows = df.count()
    parts = min(MAX_BUCKETS, max(1, -(-rows // rows_per_bucket)))
    ranged = df.repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in [*by, x]])
    out = ranged.select(*df.columns, F.spark_partition_id().cast("long").alias(name))
    return _by_bucket(out, name), SeriesLayout(tuple(by), name)


def _by_bucket(df: DataFrame, bucket: str) -> DataFrame:
    """Write ``df`` dealt by its bucket column, which serves windows on any series key within the buckets."""
    return checkpoint_by_key(df, [bucket], int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def most_rows_whole(rows: int, tasks: int) -> int:
    """The longest series to process whole among series of ``rows`` rows in all, on ``tasks`` cores.

    Splitting pays once a series takes one task longer than split work takes all of them.
    """
    return max(DEFAULT_ROWS_PER_BUCKET, min(MOST_ROWS_WHOLE, SPLIT_COST * rows // tasks))


def split_by_size(
    df: DataFrame,
    by: Sequence[str],
    x: str,
    rows_per_bucket: int | None = None,
    name: str = "_bucket",
    rows: int | None = None,
) -> list[tuple[DataFrame, SeriesLayout]]:
    """Route series to whole or split processing by their size.

    Returns ``[(rows, layout), ...]``: series of moderate size keep a whole
    layout; larger ones get a bucket column and a split layout.  The limit is
    ``rows_per_bucket`` if given, else that of ``most_rows_whole``; for it, ``rows``
    counts the rows of all series processed at the same time, if those are more
    than ``df`` holds.  The split part is only returned when such series exist
    (checked with one aggregation over the key statistics).
    """
    by = list(by)
    stats = checkpoint(df.groupBy(*by).agg(F.count(F.lit(1)).alias("_bn")))
    total, longest = stats.agg(F.sum("_bn"), F.max("_bn")).first()
    limit = rows_per_bucket or most_rows_whole(rows or total or 0, df.sparkSession.sparkContext.defaultParallelism)
    if not longest or longest <= limit:
        return [(df, SeriesLayout(tuple(by)))]
    rows_per_bucket = rows_per_bucket or DEFAULT_ROWS_PER_BUCKET
    if not by:
        split, layout = assign_buckets(df, by, x, rows_per_bucket, name, rows=total)
        return [(split, layout)]
    hot = stats.where(F.col("_bn") > limit)
    hot_rows = hot.agg(F.sum("_bn")).first()[0]
    hot = hot.select(*by)
    cool = df.join(hot, by, "left_anti")
    split, layout = assign_buckets(df.join(hot, by, "left_semi"), by, x, rows_per_bucket, name, rows=hot_rows)
    return [(cool, SeriesLayout(tuple(by))), (split, layout)]


def union_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """Unite per-part results by name; a split part's bucket column is null elsewhere."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


# -- scan specifications ---------------------------------------------------


class Prev(NamedTuple):
    """Value of ``col`` ``offset`` rows earlier in the series (``lag``)."""

    out: str
    col: str
    offset: int = 1


class Next(NamedTuple):
    """Value of ``col`` ``offset`` rows later in the series (``lead``)."""

    out: str
    col: str
    offset: int = 1


class RunningSum(NamedTuple):
    """Running sum of ``value`` (nulls count as 0).

    ``frame`` is ``"rows"`` (rows up to and including this one), ``"range"``
    (also every later row with the same first order value) or ``"reverse"``
    (this row and every later one).
    """

    out: str
    value: str | Column
    frame: str = "rows"


class FillForward(NamedTuple):
    """Last non-null ``value`` at or before (``inclusive``) or strictly before the row."""

    out: str
    value: str | Column
    inclusive: bool = True


class FillBackward(NamedTuple):
    """First non-null ``value`` at or after (``inclusive``) or strictly after the row."""

    out: str
    value: str | Column
    inclusive: bool = False


class ChangeCount(NamedTuple):
    """Running count of rows whose ``col`` differs (null-safe) from the previous row's.

    The first row of a series counts 0.  ``frame`` is ``"rows"`` or ``"range"``
    as for ``RunningSum``; with ``"range"`` rows sharing the first order value
    all see the changes among them.
    """

    out: str
    col: str
    frame: str = "rows"


Spec = Prev | Next | RunningSum | FillForward | FillBackward | ChangeCount


def scan(df: DataFrame, layout: SeriesLayout, order: str | Sequence[str], specs: Sequence[Spec]) -> DataFrame:
    """Add the columns described by ``specs``, computed along each ordered series.

    ``order`` lists the order columns; ties in them must not occur (or must not
    matter) for ``Prev``/``Next``.  All specs of one call share one sort.
    """
    order = [order] if isinstance(order, str) else list(order)
    specs = list(specs)
    base = df
    values: dict[int, str] = {}
    for i, s in enumerate(specs):
        if isinstance(s, (RunningSum, FillForward, FillBackward)):
            values[i] = f"_sv{i}"
            base = base.withColumn(values[i], col(s.value))
    if layout.bucket is None:
        out = _scan_whole(base, layout, order, specs, values)
        return out.select(*df.columns, *[s.out for s in specs])
    return _scan_split(base, layout, order, specs, values).select(*df.columns, *[s.out for s in specs])


def _lead_ignore_nulls(name: str) -> Column:
    return F.expr(f"lead(`{name}`, 1) IGNORE NULLS")


def _change_flag(c: str, w: Window) -> Column:
    prev = F.lag(F.col(c), 1).over(w)
    first = F.lag(F.lit(1), 1).over(w).isNull()
    return F.when(first | F.col(c).eqNullSafe(prev), F.lit(0)).otherwise(F.lit(1))


def _scan_whole(df, layout, order, specs, values) -> DataFrame:
    by = list(layout.by)
    w = Window.partitionBy(*by).orderBy(*order)
    w_rows = w.rowsBetween(_UNB, Window.currentRow)
    w_range = Window.partitionBy(*by).orderBy(order[0]).rangeBetween(_UNB, Window.currentRow)
    # In the order of the other frames, so that Spark computes them together.
    w_all = w.rowsBetween(_UNB, Window.unboundedFollowing)
    first: list[Column] = []
    second: list[Column] = []
    for i, s in enumerate(specs):
        if isinstance(s, Prev):
            first.append(F.lag(s.col, s.offset).over(w).alias(s.out))
        elif isinstance(s, Next):
            first.append(F.lead(s.col, s.offset).over(w).alias(s.out))
        elif isinstance(s, RunningSum):
            v = F.coalesce(F.col(values[i]), F.lit(0))
            if s.frame == "rows":
                first.append(F.sum(v).over(w_rows).alias(s.out))
            elif s.frame == "range":
                first.append(F.sum(v).over(w_range).alias(s.out))
            else:
                first.append((F.sum(v).over(w_all) - F.sum(v).over(w_rows) + v).alias(s.out))
        elif isinstance(s, FillForward):
            frame = w.rowsBetween(_UNB, 0 if s.inclusive else -1)
            first.append(F.last(values[i], ignorenulls=True).over(frame).alias(s.out))
        elif isinstance(s, FillBackward):
            nxt = _lead_ignore_nulls(values[i]).over(w)
            first.append((F.coalesce(F.col(values[i]), nxt) if s.inclusive else nxt).alias(s.out))
        elif isinstance(s, ChangeCount):
            first.append(_change_flag(s.col, w).alias(f"_cf{i}"))
            frame = w_rows if s.frame == "rows" else w_range
            second.append(F.sum(F.col(f"_cf{i}")).over(frame).alias(s.out))
    out = df.select("*", *first)
    if second:
        out = out.select("*", *second)
    return out


def _scan_split(df, layout, order, specs, values) -> DataFrame:
    by = list(layout.by)
    keys = layout.keys
    bucket = layout.bucket
    wb = Window.partitionBy(*keys).orderBy(*order)
    wb_rows = wb.rowsBetween(_UNB, Window.currentRow)
    wb_range = Window.partitionBy(*keys).orderBy(order[0]).rangeBetween(_UNB, Window.currentRow)
    wb_all = wb.rowsBetween(_UNB, Window.unboundedFollowing)

    kp = max([s.offset for s in specs if isinstance(s, Prev)], default=0)
    kn = max([s.offset for s in specs if isinstance(s, Next)], default=0)
    prev_cols = sorted({s.col for s in specs if isinstance(s, Prev)})
    next_cols = sorted({s.col for s in specs if isinstance(s, Next)})

    first = [F.row_number().over(wb).alias("_rn"), F.count(F.lit(1)).over(wb_all).alias("_cnt")]
    second: list[Column] = []
    for i, s in enumerate(specs):
        if isinstance(s, Prev):
            first.append(F.lag(s.col, s.offset).over(wb).alias(f"_l{i}"))
        elif isinstance(s, Next):
            first.append(F.lead(s.col, s.offset).over(wb).alias(f"_l{i}"))
        elif isinstance(s, RunningSum):
            v = F.coalesce(F.col(values[i]), F.lit(0))
            first.append(F.sum(v).over(wb_all).alias(f"_t{i}"))
            if s.frame == "rows":
                first.append(F.sum(v).over(wb_rows).alias(f"_l{i}"))
            elif s.frame == "range":
                first.append(F.sum(v).over(wb_range).alias(f"_l{i}"))
            else:
                first.append((F.sum(v).over(wb_all) - F.sum(v).over(wb_rows) + v).alias(f"_l{i}"))
        elif isinstance(s, FillForward):
            incl = F.last(values[i], ignorenulls=True).over(wb.rowsBetween(_UNB, 0))
            first.append(incl.alias(f"_e{i}"))
            if s.inclusive:
                first.append(incl.alias(f"_l{i}"))
            else:
                first.append(F.last(values[i], ignorenulls=True).over(wb.rowsBetween(_UNB, -1)).alias(f"_l{i}"))
        elif isinstance(s, FillBackward):
            nxt = _lead_ignore_nulls(values[i]).over(wb)
            first.append(F.coalesce(F.col(values[i]), nxt).alias(f"_e{i}"))
            first.append((F.coalesce(F.col(values[i]), nxt) if s.inclusive else nxt).alias(f"_l{i}"))
        elif isinstance(s, ChangeCount):
            first.append(_change_flag(s.col, wb).alias(f"_cf{i}"))
            frame = wb_rows if s.frame == "rows" else wb_range
            second.append(F.sum(F.col(f"_cf{i}")).over(frame).alias(f"_l{i}"))
            second.append(F.sum(F.col(f"_cf{i}")).over(wb_all).alias(f"_t{i}"))
    local = df.select("*", *first)
    if second:
        local = local.select("*", *second)

    # Positions from both ends, and what only the summary needs, are kept for the edge rows alone.
    k = max(kp, kn, 1)
    rn, rev = F.col("_rn"), F.col("_cnt") - F.col("_rn") + 1
    edge = (rn <= k) | (rev <= k)
    rows = [c for c in df.columns if c not in values.values()]
    kept = [c for c in local.columns if c.startswith("_l") and c[2:].isdigit()]
    only_edges = [c for c in local.columns if c[:2] in ("_t", "_e") and c[2:].isdigit()]
    local = _by_bucket(local.select(
        *rows, *kept, F.when(rn <= k, rn).alias("_rn"), F.when(rev <= k, rev).alias("_rev"),
        *[F.when(edge, F.col(c)).alias(c) for c in only_edges]), bucket)
    rn, rev = F.col("_rn"), F.col("_rev")

    # Per-bucket summary: edge rows, totals and edge values.
    aggs: list[Column] = []
    if kp:
        aggs.append(F.sort_array(F.collect_list(F.when(
            rev <= kp, F.struct((-rev).alias("_at"), *[F.col(c) for c in prev_cols])))).alias("_tail"))
    if kn:
        aggs.append(F.sort_array(F.collect_list(F.when(
            rn <= kn, F.struct(rn.alias("_at"), *[F.col(c) for c in next_cols])))).alias("_head"))
    for i, s in enumerate(specs):
        if isinstance(s, RunningSum):
            aggs.append(F.max(f"_t{i}").alias(f"_T{i}"))
        elif isinstance(s, FillForward):
            aggs.append(F.first(F.when(rev == 1, F.col(f"_e{i}")), ignorenulls=True).alias(f"_E{i}"))
        elif isinstance(s, FillBackward):
            aggs.append(F.first(F.when(rn == 1, F.col(f"_e{i}")), ignorenulls=True).alias(f"_E{i}"))
        elif isinstance(s, ChangeCount):
            aggs.append(F.max(f"_t{i}").alias(f"_T{i}"))
            aggs.append(F.first(F.when(rn == 1, F.struct(F.col(s.col).alias("v"))), ignorenulls=True).alias(f"_A{i}"))
            aggs.append(F.first(F.when(rev == 1, F.struct(F.col(s.col).alias("v"))), ignorenulls=True).alias(f"_Z{i}"))
    edges = local.where(rn.isNotNull() | rev.isNotNull()).groupBy(*keys).agg(*aggs)

    # Scan the summary across the buckets of each series.
    wk = Window.partitionBy(*by).orderBy(bucket)
    wk_by = Window.partitionBy(*by)
    carry = [*keys]
    pre: list[Column] = []
    for i, s in enumerate(specs):
        if isinstance(s, ChangeCount):
            prev_last = F.lag(F.col(f"_Z{i}"), 1).over(wk)
            pre.append(F.when(prev_last.isNull(), F.lit(0)).when(
                F.col(f"_A{i}.v").eqNullSafe(prev_last.getField("v")), F.lit(0)).otherwise(F.lit(1)).alias(f"_b{i}"))
    if pre:
        edges = edges.select("*", *pre)
    if kp:
        carry.append(F.flatten(F.collect_list("_tail").over(wk.rowsBetween(-kp, -1))).alias("_prev"))
    if kn:
        carry.append(F.flatten(F.collect_list("_head").over(wk.rowsBetween(1, kn))).alias("_next"))
    for i, s in enumerate(specs):
        if isinstance(s, RunningSum):
            if s.frame == "reverse":
                after = F.sum(f"_T{i}").over(wk_by) - F.sum(f"_T{i}").over(wk.rowsBetween(_UNB, 0))
                carry.append(F.coalesce(after, F.lit(0)).alias(f"_C{i}"))
            else:
                carry.append(F.coalesce(F.sum(f"_T{i}").over(wk.rowsBetween(_UNB, -1)), F.lit(0)).alias(f"_C{i}"))
        elif isinstance(s, FillForward):
            carry.append(F.last(f"_E{i}", ignorenulls=True).over(wk.rowsBetween(_UNB, -1)).alias(f"_C{i}"))
        elif isinstance(s, FillBackward):
            carry.append(_lead_ignore_nulls(f"_E{i}").over(wk).alias(f"_C{i}"))
        elif isinstance(s, ChangeCount):
            before = F.sum(F.col(f"_b{i}") + F.col(f"_T{i}")).over(wk.rowsBetween(_UNB, -1))
            carry.append((F.coalesce(before, F.lit(0)) + F.col(f"_b{i}")).alias(f"_C{i}"))
    # A few rows per bucket, so the rows needn't be moved to meet them.
    joined = local.join(F.broadcast(checkpoint(edges.select(*carry))), keys, "left")
    outs: list[Column] = []
    for i, s in enumerate(specs):
        if isinstance(s, Prev):
            j = s.offset
            from_carry = F.get(F.col("_prev"), F.size("_prev") - j + rn - 1).getField(s.col)
            outs.append(F.when(rn <= j, from_carry).otherwise(F.col(f"_l{i}")).alias(s.out))
        elif isinstance(s, Next):
            j = s.offset
            from_carry = F.get(F.col("_next"), F.lit(j) - rev).getField(s.col)
            outs.append(F.when(rev <= j, from_carry).otherwise(F.col(f"_l{i}")).alias(s.out))
        elif isinstance(s, (RunningSum, ChangeCount)):
            outs.append((F.col(f"_l{i}") + F.col(f"_C{i}")).alias(s.out))
        else:
            outs.append(F.coalesce(F.col(f"_l{i}"), F.col(f"_C{i}")).alias(s.out))
    return joined.select(*rows, *outs)
