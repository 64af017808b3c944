"""Peak and trough jobs over plain ``(x, y)`` series (the ``series_points`` table).

Each public function takes a session and the folder holding the Parquet tables
and returns a DataFrame.  Detection rows are the 'ok' rows of
``validate_series_points``; series larger than the split threshold are cut
into x buckets (see ``ridgeline.operators.ordered``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import points
from ridgeline.operators.ordered import (
    FillBackward, FillForward, Next, Prev, SeriesLayout, scan, split_by_size, union_parts,
)
from ridgeline.plans.lineage import checkpoint, written, work_dir
from ridgeline.sources.quotes import read_table
from ridgeline.sources.series import validate_points

POINT_COLUMNS = ["point_id", "series_id", "x", "y"]
SLOPE_COLUMNS = [*POINT_COLUMNS, "diff"]


def _validated(spark: SparkSession, tables: str) -> DataFrame:
    return validate_points(read_table(spark, tables, "series_points"))


def _parts(validated: DataFrame):
    """The detection rows of a written table of validated points, by series size."""
    return split_by_size(validated.where(F.col("status") == "ok").select(*POINT_COLUMNS), ["series_id"], "x")


def _each(spark, tables, fn, columns) -> DataFrame:
    validated = checkpoint(_validated(spark, tables))
    return union_parts([fn(df, layout).select(*columns) for df, layout in _parts(validated)])


def validate_series_points(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct point with its status: 'ok', 'missing' or 'repeated_x'."""
    return _validated(spark, tables).select(*POINT_COLUMNS, "status")


def slope_points(spark: SparkSession, tables: str) -> DataFrame:
    """Backward slope of every detection row against the previous one of its series."""
    return _each(spark, tables, points.slope, SLOPE_COLUMNS)


def drop_flats(spark: SparkSession, tables: str) -> DataFrame:
    """Slope rows without the flat ones."""
    return _each(spark, tables, lambda df, layout: points.drop_flats(points.slope(df, layout)), SLOPE_COLUMNS)


def turning_points(spark: SparkSession, tables: str) -> DataFrame:
    """Slope rows where the slope changes sign, flats not skipped."""
    return _each(spark, tables, lambda df, layout: points.turning_points(points.slope(df, layout), layout),
                 [*SLOPE_COLUMNS, "extrema"])


def index_extrema(spark: SparkSession, tables: str) -> DataFrame:
    """Turning points numbered from 0 per series."""
    def run(df, layout):
        return points.index_extrema(points.turning_points(points.slope(df, layout), layout), layout)
    return _each(spark, tables, run, [*SLOPE_COLUMNS, "extrema", "extrema_index"])


def reduced_extrema_points(spark: SparkSession, tables: str) -> DataFrame:
    """Each peak and trough once, at the first point of its plateau, with a running index."""
    return _each(spark, tables, lambda df, layout: points.reduced_extrema(points.slope(df, layout), layout),
                 [*SLOPE_COLUMNS, "extrema", "extrema_index"])


def plateau_starts(spark: SparkSession, tables: str) -> DataFrame:
    """Slope rows tagged with the x at which their flat run began."""
    return _each(spark, tables, lambda df, layout: points.plateau_starts(points.slope(df, layout), layout),
                 [*SLOPE_COLUMNS, "start_of_flat_x"])


def spread_plateau_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Plateau rows that take their plateau's first label and index."""
    def run(df, layout):
        slopes = points.slope(df, layout)
        reduced = points.reduced_extrema(slopes, layout).select("point_id", "extrema", "extrema_index")
        tagged = points.plateau_starts(slopes, layout).join(reduced, "point_id", "left")
        return points.spread_plateau_labels(tagged, layout)
    return _each(spark, tables, run, [*SLOPE_COLUMNS, "start_of_flat_x", "extrema", "extrema_index"])


def complete_extrema_points(spark: SparkSession, tables: str) -> DataFrame:
    """Every point of every peak and trough plateau, with the turn's index."""
    def run(df, layout):
        slopes = points.slope(df, layout)
        return points.complete_extrema(slopes, points.reduced_extrema(slopes, layout), layout, ["point_id"])
    return _each(spark, tables, run, [*POINT_COLUMNS, "extrema", "extrema_index"])


def labelled_points(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct point with its label and turn index (nulls when unlabelled or not usable)."""
    return _annotated(checkpoint(_validated(spark, tables)))


def annotate_series_points(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """``labelled_points`` as a table written to ``output``."""
    return written(spark, lambda: labelled_points(spark, tables), "annotated-points", output)


def _annotated(validated: DataFrame) -> DataFrame:
    labelled = union_parts([points.annotate_series(df, layout).select(*POINT_COLUMNS, "extrema", "extrema_index")
                            for df, layout in _parts(validated)])
    others = validated.where(F.col("status") != "ok").select(
        *POINT_COLUMNS, F.lit(None).cast("string").alias("extrema"), F.lit(None).cast("long").alias("extrema_index"))
    return labelled.unionByName(others)


def series_turn_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per series: points, detection rows, peaks, troughs and labelled rows."""
    points_read = checkpoint(_validated(spark, tables))
    validated = points_read.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum((F.col("status") == "ok").cast("long")).alias("n_ok"))
    annotated = _annotated(points_read).where(F.col("extrema").isNotNull())
    turns = annotated.groupBy("series_id", "extrema", "extrema_index").agg(F.count(F.lit(1)).alias("_rows"))
    per_series = turns.groupBy("series_id").agg(
        F.sum((F.col("extrema") == "maxima").cast("long")).alias("n_maxima"),
        F.sum((F.col("extrema") == "minima").cast("long")).alias("n_minima"),
        F.sum("_rows").alias("n_labelled"))
    out = validated.join(per_series, "series_id", "left")
    return out.select("series_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ["n_points", "n_ok", "n_maxima", "n_minima", "n_labelled"]])


def plateau_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Extent of every peak and trough plateau: first and last x, points, value and width."""
    annotated = labelled_points(spark, tables).where(F.col("extrema").isNotNull())
    spans = annotated.groupBy("series_id", "extrema_index").agg(
        F.min("extrema").alias("extrema"), F.min("x").alias("first_x"), F.max("x").alias("last_x"),
        F.count(F.lit(1)).alias("n_points"), F.min("y").alias("y"))
    return spans.select("series_id", "extrema_index", "extrema", "first_x", "last_x",
                        F.col("n_points").cast("long"), "y", (F.col("last_x") - F.col("first_x")).alias("width"))


def thin_series(labelled: DataFrame, layout: SeriesLayout, x: str = "x", y: str = "y") -> DataFrame:
    """Keep the ends of each annotated series and of each of its turns.

    Returns the kept points with ``n_dropped``, the points left out up to the
    next kept one, and ``max_error``, their largest distance in ``y`` from the
    straight line between the two (0 when it is under 1e-9).
    """
    s = scan(labelled, layout, x, [Prev("_before", x), Next("_after", x),
                                   Prev("_turn_before", "extrema_index"), Next("_turn_after", "extrema_index")])
    turn = F.col("extrema_index")
    ends_turn = turn.isNotNull() & ~(turn.eqNullSafe(F.col("_turn_before")) & turn.eqNullSafe(F.col("_turn_after")))
    s = s.withColumn("_kept", F.col("_before").isNull() | F.col("_after").isNull() | ends_turn)
    point = F.when(F.col("_kept"), F.struct(F.col(x).alias("x"), F.col(y).alias("y")))
    s = scan(s, layout, x, [FillForward("_from", point), FillBackward("_to", point, inclusive=False)])
    run = (F.col(x) - F.col("_from.x")) / (F.col("_to.x") - F.col("_from.x"))
    error = F.abs(F.col(y) - F.col("_from.y") - run * (F.col("_to.y") - F.col("_from.y")))
    thinned = s.groupBy(*layout.by, F.col("_from").alias("_point")).agg(
        F.max(F.when(F.col("_kept"), F.col("extrema"))).alias("extrema"),
        F.count_if(~F.col("_kept")).alias("n_dropped"), F.max(F.when(~F.col("_kept"), error)).alias("_error"))
    return thinned.select(*layout.by, F.col("_point.x").alias(x), F.col("_point.y").alias(y), "extrema", "n_dropped",
                          F.when(F.col("_error") >= 1e-9, F.col("_error")).otherwise(F.lit(0.0)).alias("max_error"))


def write_thinned_series(spark: SparkSession, tables: str, output_path: str) -> DataFrame:
    """Thin every plain series to its ends and turns, write the result to ``output_path`` and return it."""
    validated = checkpoint(_validated(spark, tables))
    thinned = union_parts([thin_series(points.annotate_series(df, layout), layout) for df, layout in _parts(validated)])
    thinned.write.parquet(output_path)
    return spark.read.schema(thinned.schema).parquet(output_path)


def compress_series_to_turns(spark: SparkSession, tables: str) -> DataFrame:
    """Every plain series thinned to its ends and turns, with the error of straight lines between them."""
    return write_thinned_series(spark, tables, work_dir(spark, "thinned-series"))


# -- Reference SQL (DuckDB, tables registered as views by name) -------------
# The composed form: slopes, flats removed, turns, indexes, plateau spreading.

_POINTS_CTE = r"""
pts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY point_id) AS _r FROM series_points) WHERE _r = 1),
usable AS (SELECT * FROM pts WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
rep AS (SELECT series_id, x FROM usable GROUP BY series_id, x HAVING count(*) > 1),
validated AS (
  SELECT p.point_id, p.series_id, p.x, p.y,
         CASE WHEN p.x IS NULL OR p.y IS NULL OR isnan(p.x) OR isnan(p.y) THEN 'missing'
              WHEN r.x IS NOT NULL THEN 'repeated_x' ELSE 'ok' END AS status
  FROM pts p LEFT JOIN rep r ON p.series_id = r.series_id AND p.x = r.x),
ok AS (SELECT point_id, series_id, x, y FROM validated WHERE status = 'ok'),
slopes AS (SELECT *, (y - lag(y) OVER w) / (x - lag(x) OVER w) AS diff
           FROM ok WINDOW w AS (PARTITION BY series_id ORDER BY x) QUALIFY lag(x) OVER w IS NOT NULL),
turns_all AS (SELECT *, CASE WHEN diff > 0 AND nd < 0 THEN 'maxima' WHEN diff < 0 AND nd > 0 THEN 'minima' END AS extrema
              FROM (SELECT *, lead(diff) OVER (PARTITION BY series_id ORDER BY x) AS nd FROM slopes)),
nz AS (SELECT *, CASE WHEN diff > 0 AND nd < 0 THEN 'maxima' WHEN diff < 0 AND nd > 0 THEN 'minima' END AS extrema
       FROM (SELECT *, lead(diff) OVER (PARTITION BY series_id ORDER BY x) AS nd FROM slopes WHERE diff <> 0)),
reduced AS (SELECT point_id, series_id, x, y, diff, extrema,
                   row_number() OVER (PARTITION BY series_id ORDER BY x) - 1 AS extrema_index
            FROM nz WHERE extrema IS NOT NULL),
tagged AS (SELECT s.point_id, s.series_id, s.x, s.y, s.diff,
                  max(CASE WHEN s.diff <> 0 THEN s.x END) OVER (PARTITION BY s.series_id ORDER BY s.x
                      ROWS UNBOUNDED PRECEDING) AS start_of_flat_x,
                  r.extrema, r.extrema_index
           FROM slopes s LEFT JOIN reduced r ON s.point_id = r.point_id),
spread AS (SELECT *, first_value(extrema) OVER g AS g_ext, first_value(extrema_index) OVER g AS g_idx
           FROM tagged WINDOW g AS (PARTITION BY series_id, start_of_flat_x ORDER BY x
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
complete AS (SELECT point_id, series_id, x, y, diff, start_of_flat_x,
                    CASE WHEN diff = 0 THEN g_ext ELSE extrema END AS extrema,
                    CASE WHEN diff = 0 THEN g_idx ELSE extrema_index END AS extrema_index
             FROM spread WHERE start_of_flat_x IS NOT NULL)
"""

VALIDATE_SERIES_POINTS_SQL = f"WITH {_POINTS_CTE} SELECT * FROM validated"

SLOPE_POINTS_SQL = f"WITH {_POINTS_CTE} SELECT point_id, series_id, x, y, diff FROM slopes"

DROP_FLATS_SQL = f"WITH {_POINTS_CTE} SELECT point_id, series_id, x, y, diff FROM slopes WHERE diff <> 0"

TURNING_POINTS_SQL = f"""WITH {_POINTS_CTE}
SELECT point_id, series_id, x, y, diff, extrema FROM turns_all WHERE extrema IS NOT NULL"""

INDEX_EXTREMA_SQL = f"""WITH {_POINTS_CTE}
SELECT point_id, series_id, x, y, diff, extrema,
       row_number() OVER (PARTITION BY series_id ORDER BY x) - 1 AS extrema_index
FROM turns_all WHERE extrema IS NOT NULL"""

REDUCED_EXTREMA_POINTS_SQL = f"WITH {_POINTS_CTE} SELECT * FROM reduced"

PLATEAU_STARTS_SQL = f"WITH {_POINTS_CTE} SELECT point_id, series_id, x, y, diff, start_of_flat_x FROM tagged"

SPREAD_PLATEAU_LABELS_SQL = f"WITH {_POINTS_CTE} SELECT * FROM complete WHERE extrema IS NOT NULL"

COMPLETE_EXTREMA_POINTS_SQL = f"""WITH {_POINTS_CTE}
SELECT point_id, series_id, x, y, extrema, extrema_index FROM complete WHERE extrema IS NOT NULL"""

ANNOTATE_SERIES_POINTS_SQL = f"""WITH {_POINTS_CTE}
SELECT v.point_id, v.series_id, v.x, v.y, c.extrema, c.extrema_index
FROM validated v LEFT JOIN (SELECT * FROM complete WHERE extrema IS NOT NULL) c ON v.point_id = c.point_id"""

SERIES_TURN_COUNTS_SQL = f"""WITH {_POINTS_CTE},
lab AS (SELECT * FROM complete WHERE extrema IS NOT NULL)
SELECT v.series_id, count(*) AS n_points, count(*) FILTER (WHERE status = 'ok') AS n_ok,
       coalesce(max(t.n_maxima), 0) AS n_maxima, coalesce(max(t.n_minima), 0) AS n_minima,
       coalesce(max(t.n_labelled), 0) AS n_labelled
FROM validated v LEFT JOIN (
  SELECT series_id, count(DISTINCT extrema_index) FILTER (WHERE extrema = 'maxima') AS n_maxima,
         count(DISTINCT extrema_index) FILTER (WHERE extrema = 'minima') AS n_minima,
         count(*) AS n_labelled FROM lab GROUP BY series_id) t ON v.series_id = t.series_id
GROUP BY v.series_id"""

PLATEAU_SPANS_SQL = f"""WITH {_POINTS_CTE}
SELECT series_id, extrema_index, min(extrema) AS extrema, min(x) AS first_x, max(x) AS last_x,
       count(*) AS n_points, min(y) AS y, max(x) - min(x) AS width
FROM complete WHERE extrema IS NOT NULL GROUP BY series_id, extrema_index"""
