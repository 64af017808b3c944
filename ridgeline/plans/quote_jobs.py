"""Peak and trough jobs over the quote log.

Each public function takes a session and the folder holding the Parquet
tables (``quote_ticks.parquet``, ``instruments.parquet``, ...) and returns a
DataFrame.  Band series are keyed by instrument; instruments larger than the
split threshold are cut into x buckets, so a hot instrument is processed by many
tasks (see ``ridgeline.operators.ordered``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.columns import MAXIMA, MINIMA, band_value, epoch_seconds
from ridgeline.operators import bands, pruning
from ridgeline.operators.band_job import band_extrema, band_extrema_parts, starting_candidates
from ridgeline.operators.ordered import (
    FillForward, Prev, SeriesLayout, scan, split_by_size, union_parts,
)
from ridgeline.operators.points import annotate_series
from ridgeline.plans.lineage import checkpoint, work_dir, written
from ridgeline.sources.quotes import (
    QUOTE_SCHEMA, SERIES_COLUMNS, band_series, clean_quotes, judged_copies, judged_quotes, quarantined_quotes, read_table,
)

BAND_COLUMNS = ["instrument", "ts", "x", "hi", "low"]
CANDIDATE_COLUMNS = ["instrument", "ts", "x", "hi", "low", "extrema"]


def _judged(spark: SparkSession, tables: str, columns: list[str] | None = None) -> DataFrame:
    return judged_quotes(read_table(spark, tables, "quote_ticks"), read_table(spark, tables, "instruments"), columns)


def tick_series(spark: SparkSession, tables: str) -> DataFrame:
    """Per-instrument band series of clean quotes."""
    quotes, instruments = read_table(spark, tables, "quote_ticks"), read_table(spark, tables, "instruments")
    return band_series(clean_quotes(judged_copies(quotes.select(*SERIES_COLUMNS), instruments)))


def tick_parts(spark: SparkSession, tables: str, rows_per_bucket: int | None = None,
               series: DataFrame | None = None) -> list[tuple[DataFrame, SeriesLayout]]:
    """The band series routed into whole and split parts by instrument size.

    ``series`` should be a written table (see ``checkpoint``), as the size
    check, the pipeline and the final joins all read it; without one, the
    series of the quote log is written first.
    """
    series = checkpoint(tick_series(spark, tables)) if series is None else series
    return split_by_size(series, ["instrument"], "x", rows_per_bucket)


def _each(parts, fn) -> DataFrame:
    return union_parts([fn(df, layout) for df, layout in parts])


def validate_quote_log(spark: SparkSession, quotes_path: str, instruments: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Split a quote log into its valid and its rejected quotes, one per distinct tick_id.

    They are written to the new folders ``<output>/clean`` and ``<output>/quarantine``, and returned as read back.
    """
    judged = judged_quotes(spark.read.schema(QUOTE_SCHEMA).parquet(quotes_path), instruments)
    return (written(spark, lambda: clean_quotes(judged), "clean", f"{output}/clean"),
            written(spark, lambda: quarantined_quotes(judged), "quarantine", f"{output}/quarantine"))


def _validated_log(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return validate_quote_log(spark, f"{tables.rstrip('/')}/quote_ticks.parquet", read_table(spark, tables, "instruments"),
                              work_dir(spark, "quote-log"))


def clean_quote_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """Valid quotes, one per distinct tick_id, with normalised instrument codes."""
    return _validated_log(spark, tables)[0]


def quarantine_quote_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected quotes, one per distinct tick_id, with the first failing reason."""
    return _validated_log(spark, tables)[1]


def tick_band_series(spark: SparkSession, tables: str) -> DataFrame:
    """One band point per instrument and event time, ordered by x."""
    return tick_series(spark, tables).select("instrument", "ts", "tick_id", "x", "hi", "low").orderBy("instrument", "x")


def _on_slopes(spark, tables, fn, columns):
    def run(df, layout):
        return fn(bands.band_slope(df, layout), layout).select(*columns)
    return _each(tick_parts(spark, tables), run)


def band_slope_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """Backward slopes of ask (hi) and bid (low) per instrument."""
    return _on_slopes(spark, tables, lambda s, _: s, [*BAND_COLUMNS, "diff_hi", "diff_low"])


def band_turning_points(spark: SparkSession, tables: str) -> DataFrame:
    """Raw band turns, flats not skipped."""
    return _on_slopes(spark, tables, bands.band_turning_points, CANDIDATE_COLUMNS)


def trough_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Turns of the ask from falling to rising, skipping flats."""
    return _on_slopes(spark, tables, bands.trough_candidates, CANDIDATE_COLUMNS)


def peak_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Turns of the bid from rising to falling, skipping flats."""
    return _on_slopes(spark, tables, bands.peak_candidates, CANDIDATE_COLUMNS)


def band_candidates_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """Candidate peaks and troughs: second-order and rolling candidates, distinct."""
    return _on_slopes(spark, tables, bands.band_candidates, CANDIDATE_COLUMNS)


def _on_first_order(spark, tables, fn):
    def run(first, layout):
        return fn(first, layout).select(*CANDIDATE_COLUMNS)
    return _on_slopes(spark, tables, lambda s, layout: run(bands.first_order_candidates(s, layout), layout),
                      CANDIDATE_COLUMNS)


def first_order_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Trough candidates of the ask and peak candidates of the bid together."""
    return _on_first_order(spark, tables, lambda f, _: f)


def second_order_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Peaks among peak candidates and troughs among trough candidates."""
    return _on_first_order(spark, tables, bands.second_order_candidates)


def collapse_runs(spark: SparkSession, tables: str) -> DataFrame:
    """First-order candidates with each run of equal labels collapsed to its best row."""
    return _on_first_order(spark, tables, bands.collapse_runs)


def first_extremum(spark: SparkSession, tables: str) -> DataFrame:
    """The first first-order candidate of each instrument, checked against the second."""
    return _on_first_order(spark, tables, bands.first_extremum)


def last_extremum(spark: SparkSession, tables: str) -> DataFrame:
    """The last first-order candidate of each instrument, checked against the one before."""
    return _on_first_order(spark, tables, bands.last_extremum)


def rolling_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Two-label rows resolved both ways, each version collapsed and pruned once."""
    return _on_first_order(spark, tables, bands.rolling_candidates)


def _on_start(spark, tables, fn, columns):
    def run(df, layout):
        return fn(starting_candidates(df, layout), layout).select(*columns)
    return _each(tick_parts(spark, tables), run)


def prune_forward(spark: SparkSession, tables: str) -> DataFrame:
    """Collapsed candidates that pass the forward test (distance 0)."""
    return _on_start(spark, tables, pruning.prune_forward, [*BAND_COLUMNS, "extrema_pass1"])


def prune_backward(spark: SparkSession, tables: str) -> DataFrame:
    """Collapsed candidates that pass the backward test (distance 0)."""
    return _on_start(spark, tables, pruning.prune_backward, [*BAND_COLUMNS, "extrema_pass2"])


def prune_once(spark: SparkSession, tables: str) -> DataFrame:
    """One pruning round over collapsed candidates, as a bag."""
    return _on_start(spark, tables, pruning.prune_once, CANDIDATE_COLUMNS)


def _final(spark, tables, min_distance=0.0, converge=False, final_below=0, series=None):
    """The written series and its final turns; ``series`` is that of the quote log unless given."""
    series = tick_series(spark, tables) if series is None else series
    if isinstance(min_distance, str):
        swing = read_table(spark, tables, "instruments").select(
            "instrument", F.coalesce(F.col("min_swing"), F.lit(0.0)).alias(min_distance))
        series = series.join(swing, "instrument", "left").fillna(0.0, [min_distance])
    series = checkpoint(series)
    parts = tick_parts(spark, tables, series=series)
    return series, band_extrema_parts(parts, min_distance, converge, final_below=final_below)


def prune_tick_extrema(spark: SparkSession, tables: str) -> DataFrame:
    """Final band turns per instrument under the count-based stop rule."""
    _, result = _final(spark, tables)
    return result.extrema.select(*CANDIDATE_COLUMNS)


def prune_to_fixed_point(spark: SparkSession, tables: str) -> DataFrame:
    """Final band turns per instrument when pruning runs until a round removes nothing."""
    _, result = _final(spark, tables, converge=True)
    return result.extrema.select(*CANDIDATE_COLUMNS)


def attach_extrema(spark: SparkSession, tables: str) -> DataFrame:
    """Every band series row with its final label, ordered by instrument and x."""
    series, result = _final(spark, tables)
    return bands.attach_extrema(series.select(*BAND_COLUMNS), result.extrema, ["instrument"]).select(*CANDIDATE_COLUMNS)


def _annotated_quotes(spark, tables, min_distance=0.0, **stop):
    # Written once: the series and the final join both read the judged quotes.
    judged = checkpoint(_judged(spark, tables, SERIES_COLUMNS))
    _, result = _final(spark, tables, min_distance, series=band_series(clean_quotes(judged)), **stop)
    labels = result.extrema.select("tick_id", "extrema")
    out = judged.select("tick_id", F.col("code").alias("instrument"), "ts", "bid", "ask")
    return out.join(labels, "tick_id", "left")


def annotate_tick_bands(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every distinct quote, labelled when it is a confirmed band peak or trough, as a table written to ``output``."""
    return written(spark, lambda: _annotated_quotes(spark, tables), "annotated-quotes", output)


def annotate_tick_bands_min_swing(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """As annotate_tick_bands, pruning with each instrument's own minimum swing."""
    return written(spark, lambda: _annotated_quotes(spark, tables, "_min_swing"), "annotated-quotes", output)


def annotate_band_converged(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """As annotate_tick_bands_min_swing, pruning each instrument until a round removes nothing.

    Turns then alternate, and each swing exceeds the instrument's minimum.  A
    set that shrinks below four turns is final as it is.
    """
    return written(spark, lambda: _annotated_quotes(spark, tables, "_min_swing", converge=True, final_below=4),
                   "annotated-quotes", output)


def pruning_round_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Candidate counts entering, after pruning and after collapsing, per instrument and round."""
    series, result = _final(spark, tables)
    rounds = result.rounds.select("instrument", F.col("round").cast("int").alias("round"),
                                  "n_in", "n_pruned", "n_collapsed", "last")
    idle = (series.select("instrument").distinct().join(rounds.select("instrument"), "instrument", "left_anti")
            .select("instrument", F.lit(1).alias("round"), F.lit(0).cast("long").alias("n_in"),
                    F.lit(0).cast("long").alias("n_pruned"), F.lit(0).cast("long").alias("n_collapsed"),
                    F.lit(True).alias("last")))
    return rounds.unionByName(idle)


def labelled_parts(spark: SparkSession, tables: str) -> tuple[DataFrame, list[tuple[DataFrame, SeriesLayout]]]:
    """(series, parts): every part's series rows with their final label (or null).

    A turn is a labelled row; its price is the bid (low) for a peak and the
    ask (hi) for a trough, in column ``price``.
    """
    series = checkpoint(tick_series(spark, tables))
    parts = tick_parts(spark, tables, series=series)
    out = []
    for df, layout in parts:
        final = band_extrema(df, layout).extrema.select("instrument", "x", "extrema")
        out.append((df.join(final, ["instrument", "x"], "left").withColumn("price", band_value()), layout))
    return series, out


def band_turn_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Per instrument: turns, repeated labels, separation and dominance failures."""
    series, parts = labelled_parts(spark, tables)
    return union_parts([_turn_checks(df, layout) for df, layout in parts])


def _turn_checks(labelled: DataFrame, layout: SeriesLayout) -> DataFrame:
    series = labelled
    turns = labelled.where(F.col("extrema").isNotNull())
    t = scan(turns, layout, "x", [Prev("_pe", "extrema"), Prev("_ph", "hi"), Prev("_pl", "low")])
    repeat = (F.col("_pe") == F.col("extrema")).cast("int")
    separation = (((F.col("extrema") == MAXIMA) & (F.col("low") < F.col("_ph")))
                  | ((F.col("extrema") == MINIMA) & (F.col("hi") > F.col("_pl")))).cast("int")
    per_turn = t.groupBy("instrument").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.coalesce(F.sum(repeat), F.lit(0)).alias("n_repeats"),
        F.coalesce(F.sum(separation), F.lit(0)).alias("n_separation"))
    # Dominance: rows after a turn and before the next belong to it.
    seg = scan(labelled, layout, "x", [FillForward(
        "_turn", F.when(F.col("extrema").isNotNull(), F.struct("x", "extrema", "hi", "low")), inclusive=True)])
    beaten = (((F.col("_turn.extrema") == MAXIMA) & (F.col("low") > F.col("_turn.low")))
              | ((F.col("_turn.extrema") == MINIMA) & (F.col("hi") < F.col("_turn.hi"))))
    dominated = (seg.where(F.col("extrema").isNull() & F.col("_turn").isNotNull() & beaten)
                 .select("instrument", F.col("_turn.x").alias("_tx")).distinct()
                 .groupBy("instrument").agg(F.count(F.lit(1)).alias("n_dominance")))
    keys = series.select("instrument").distinct()
    out = keys.join(per_turn, "instrument", "left").join(dominated, "instrument", "left")
    return out.select("instrument", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                      for c in ["n_turns", "n_repeats", "n_separation", "n_dominance"]])


def annotate_mid_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Peak and trough plateaus of each instrument's mid price, with turn indexes."""
    mid = checkpoint(tick_series(spark, tables).select("instrument", "ts", "x", ((F.col("hi") + F.col("low")) / 2).alias("mid")))
    parts = split_by_size(mid, ["instrument"], "x")
    return _each(parts, lambda df, layout: annotate_series(df, layout, "x", "mid").select(
        "instrument", "ts", "mid", "extrema", "extrema_index"))


def minute_bands_from_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """One-minute bid/ask bands per instrument, labelled with confirmed turns."""
    clean = clean_quotes(_judged(spark, tables, SERIES_COLUMNS))
    minutes = clean.groupBy("instrument", F.date_trunc("minute", "ts").alias("minute_start")).agg(
        F.max("ask").alias("hi"), F.min("bid").alias("low"), F.count(F.lit(1)).alias("n_quotes"))
    minutes = checkpoint(minutes.withColumn("x", epoch_seconds("minute_start")))
    final = band_extrema_parts(split_by_size(minutes, ["instrument"], "x")).extrema
    out = minutes.join(final.select("instrument", "x", "extrema"), ["instrument", "x"], "left")
    return out.select("instrument", "minute_start", "hi", "low", F.col("n_quotes").cast("long"), "extrema")


# -- Reference SQL (DuckDB, tables registered as views by name) -------------
# Plain statements of what the queries above return, used by the tests.

_CLEAN_QUOTES_CTE = r"""
q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tick_id) AS _r FROM quote_ticks) WHERE _r = 1),
j AS (SELECT q.*, i.instrument AS code
      FROM q LEFT JOIN instruments i
        ON upper(regexp_replace(q.instrument, '^\s+|\s+$', '', 'g')) = i.instrument),
judged AS (SELECT *, CASE
      WHEN code IS NULL THEN 'unknown_instrument'
      WHEN ts IS NULL THEN 'missing_ts'
      WHEN bid IS NULL OR ask IS NULL OR isnan(bid) OR isnan(ask) THEN 'missing_price'
      WHEN bid <= 0 OR ask <= 0 THEN 'nonpositive_price'
      WHEN bid > ask THEN 'crossed' END AS reason FROM j),
clean AS (SELECT tick_id, code AS instrument, venue, ts, received_at, bid, ask, bid_size, ask_size,
                 condition, source_file FROM judged WHERE reason IS NULL),
series AS (SELECT c.instrument, c.ts, c.tick_id, epoch_us(c.ts) / 1e6 AS x, c.ask AS hi, c.bid AS low
           FROM (SELECT instrument, ts, max(tick_id) AS tick_id FROM clean GROUP BY instrument, ts) k
           JOIN clean c ON c.tick_id = k.tick_id),
slopes AS (SELECT *, (hi - lag(hi) OVER w) / (x - lag(x) OVER w) AS diff_hi,
                     (low - lag(low) OVER w) / (x - lag(x) OVER w) AS diff_low
           FROM series WINDOW w AS (PARTITION BY instrument ORDER BY x)
           QUALIFY lag(x) OVER w IS NOT NULL),
troughs AS (SELECT instrument, ts, x, hi, low, 'minima' AS extrema FROM (
              SELECT *, lead(diff_hi) OVER (PARTITION BY instrument ORDER BY x) AS nd
              FROM slopes WHERE diff_hi <> 0) WHERE diff_hi < 0 AND nd > 0),
peaks AS (SELECT instrument, ts, x, hi, low, 'maxima' AS extrema FROM (
            SELECT *, lead(diff_low) OVER (PARTITION BY instrument ORDER BY x) AS nd
            FROM slopes WHERE diff_low <> 0) WHERE diff_low > 0 AND nd < 0),
first_order AS (SELECT * FROM troughs UNION ALL SELECT * FROM peaks)
"""

CLEAN_QUOTE_TICKS_SQL = f"WITH {_CLEAN_QUOTES_CTE} SELECT * FROM clean"

QUARANTINE_QUOTE_TICKS_SQL = f"""WITH {_CLEAN_QUOTES_CTE}
SELECT tick_id, instrument, ts, bid, ask, reason FROM judged WHERE reason IS NOT NULL"""

TICK_BAND_SERIES_SQL = f"WITH {_CLEAN_QUOTES_CTE} SELECT * FROM series"

BAND_SLOPE_TICKS_SQL = f"""WITH {_CLEAN_QUOTES_CTE}
SELECT instrument, ts, x, hi, low, diff_hi, diff_low FROM slopes"""

BAND_TURNING_POINTS_SQL = f"""WITH {_CLEAN_QUOTES_CTE},
n AS (SELECT *, lead(diff_hi) OVER w AS nh, lead(diff_low) OVER w AS nl
      FROM slopes WINDOW w AS (PARTITION BY instrument ORDER BY x))
SELECT instrument, ts, x, hi, low, 'maxima' AS extrema FROM n WHERE diff_low > 0 AND nl < 0
UNION ALL
SELECT instrument, ts, x, hi, low, 'minima' AS extrema FROM n WHERE diff_hi < 0 AND nh > 0"""

TROUGH_CANDIDATES_SQL = f"WITH {_CLEAN_QUOTES_CTE} SELECT * FROM troughs"

PEAK_CANDIDATES_SQL = f"WITH {_CLEAN_QUOTES_CTE} SELECT * FROM peaks"

FIRST_ORDER_CANDIDATES_SQL = f"WITH {_CLEAN_QUOTES_CTE} SELECT * FROM first_order"

SECOND_ORDER_CANDIDATES_SQL = f"""WITH {_CLEAN_QUOTES_CTE},
s AS (SELECT *, (hi - lag(hi) OVER w) / (x - lag(x) OVER w) AS dh,
                (low - lag(low) OVER w) / (x - lag(x) OVER w) AS dl
      FROM first_order WINDOW w AS (PARTITION BY instrument, extrema ORDER BY x)
      QUALIFY lag(x) OVER w IS NOT NULL),
t AS (SELECT *, lead(dh) OVER (PARTITION BY instrument ORDER BY x) AS nd
      FROM s WHERE extrema = 'minima' AND dh <> 0),
p AS (SELECT *, lead(dl) OVER (PARTITION BY instrument ORDER BY x) AS nd
      FROM s WHERE extrema = 'maxima' AND dl <> 0)
SELECT instrument, ts, x, hi, low, extrema FROM t WHERE dh < 0 AND nd > 0
UNION ALL
SELECT instrument, ts, x, hi, low, extrema FROM p WHERE dl > 0 AND nd < 0"""

COLLAPSE_RUNS_SQL = f"""WITH {_CLEAN_QUOTES_CTE},
c AS (SELECT *, CASE WHEN lag(extrema) OVER w IS NULL OR lag(extrema) OVER w = extrema THEN 0 ELSE 1 END AS chg
      FROM first_order WINDOW w AS (PARTITION BY instrument ORDER BY x, extrema)),
r AS (SELECT *, sum(chg) OVER (PARTITION BY instrument ORDER BY x
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             CASE WHEN extrema = 'maxima' THEN low ELSE hi END AS v FROM c),
m AS (SELECT *, max(v) OVER (PARTITION BY instrument, run) AS vmax,
                min(v) OVER (PARTITION BY instrument, run) AS vmin FROM r)
SELECT instrument, ts, x, hi, low, extrema FROM m
WHERE (extrema = 'maxima' AND v = vmax) OR (extrema = 'minima' AND v = vmin)
QUALIFY row_number() OVER (PARTITION BY instrument, run ORDER BY x, extrema) = 1"""

FIRST_EXTREMUM_SQL = f"""WITH {_CLEAN_QUOTES_CTE},
o AS (SELECT *, row_number() OVER w AS pos, count(*) OVER (PARTITION BY instrument) AS n,
             lead(extrema) OVER w AS ne, lead(hi) OVER w AS nh, lead(low) OVER w AS nl
      FROM first_order WINDOW w AS (PARTITION BY instrument ORDER BY x, extrema))
SELECT instrument, ts, x, hi, low,
       CASE WHEN ne <> extrema THEN extrema
            WHEN extrema = 'maxima' AND low >= nl THEN extrema
            WHEN extrema = 'minima' AND hi <= nh THEN extrema END AS extrema
FROM o WHERE pos = 1 AND n >= 2"""

LAST_EXTREMUM_SQL = f"""WITH {_CLEAN_QUOTES_CTE},
o AS (SELECT *, row_number() OVER w AS pos, count(*) OVER (PARTITION BY instrument) AS n,
             lag(extrema) OVER w AS pe, lag(hi) OVER w AS ph, lag(low) OVER w AS pl
      FROM first_order WINDOW w AS (PARTITION BY instrument ORDER BY x, extrema))
SELECT instrument, ts, x, hi, low,
       CASE WHEN pe <> extrema THEN extrema
            WHEN extrema = 'maxima' AND low > pl THEN extrema
            WHEN extrema = 'minima' AND hi < ph THEN extrema END AS extrema
FROM o WHERE pos = n AND n >= 2"""

ANNOTATE_MID_PRICES_SQL = f"""WITH {_CLEAN_QUOTES_CTE},
m AS (SELECT instrument, ts, x, (hi + low) / 2 AS mid FROM series),
d AS (SELECT *, (mid - lag(mid) OVER w) / (x - lag(x) OVER w) AS diff
      FROM m WINDOW w AS (PARTITION BY instrument ORDER BY x)),
s AS (SELECT *, CASE WHEN diff > 0 THEN 1 WHEN diff < 0 THEN -1 END AS sg FROM d),
ab AS (SELECT *, last_value(sg IGNORE NULLS) OVER (PARTITION BY instrument ORDER BY x
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a,
                 first_value(sg IGNORE NULLS) OVER (PARTITION BY instrument ORDER BY x
                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b FROM s),
l AS (SELECT *, CASE WHEN a > 0 AND b < 0 THEN 'maxima' WHEN a < 0 AND b > 0 THEN 'minima' END AS extrema FROM ab)
SELECT instrument, ts, mid, extrema,
       CASE WHEN extrema IS NOT NULL THEN sum(CASE WHEN extrema IS NOT NULL AND sg IS NOT NULL THEN 1 ELSE 0 END)
            OVER (PARTITION BY instrument ORDER BY x ROWS UNBOUNDED PRECEDING) - 1 END AS extrema_index
FROM l"""
