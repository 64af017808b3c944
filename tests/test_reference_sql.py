"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from sql_check import compare
from ridgeline.plans import bar_jobs, event_jobs, point_jobs, quote_jobs

CASES = {
    "clean_quote_ticks": (quote_jobs.clean_quote_ticks, quote_jobs.CLEAN_QUOTE_TICKS_SQL),
    "quarantine_quote_ticks": (quote_jobs.quarantine_quote_ticks, quote_jobs.QUARANTINE_QUOTE_TICKS_SQL),
    "tick_band_series": (quote_jobs.tick_band_series, quote_jobs.TICK_BAND_SERIES_SQL),
    "band_slope_ticks": (quote_jobs.band_slope_ticks, quote_jobs.BAND_SLOPE_TICKS_SQL),
    "band_turning_points": (quote_jobs.band_turning_points, quote_jobs.BAND_TURNING_POINTS_SQL),
    "trough_candidates": (quote_jobs.trough_candidates, quote_jobs.TROUGH_CANDIDATES_SQL),
    "peak_candidates": (quote_jobs.peak_candidates, quote_jobs.PEAK_CANDIDATES_SQL),
    "first_order_candidates": (quote_jobs.first_order_candidates, quote_jobs.FIRST_ORDER_CANDIDATES_SQL),
    "second_order_candidates": (quote_jobs.second_order_candidates, quote_jobs.SECOND_ORDER_CANDIDATES_SQL),
    "collapse_runs": (quote_jobs.collapse_runs, quote_jobs.COLLAPSE_RUNS_SQL),
    "first_extremum": (quote_jobs.first_extremum, quote_jobs.FIRST_EXTREMUM_SQL),
    "last_extremum": (quote_jobs.last_extremum, quote_jobs.LAST_EXTREMUM_SQL),
    "annotate_mid_prices": (quote_jobs.annotate_mid_prices, quote_jobs.ANNOTATE_MID_PRICES_SQL),
    "validate_series_points": (point_jobs.validate_series_points, point_jobs.VALIDATE_SERIES_POINTS_SQL),
    "slope_points": (point_jobs.slope_points, point_jobs.SLOPE_POINTS_SQL),
    "drop_flats": (point_jobs.drop_flats, point_jobs.DROP_FLATS_SQL),
    "turning_points": (point_jobs.turning_points, point_jobs.TURNING_POINTS_SQL),
    "index_extrema": (point_jobs.index_extrema, point_jobs.INDEX_EXTREMA_SQL),
    "reduced_extrema_points": (point_jobs.reduced_extrema_points, point_jobs.REDUCED_EXTREMA_POINTS_SQL),
    "plateau_starts": (point_jobs.plateau_starts, point_jobs.PLATEAU_STARTS_SQL),
    "spread_plateau_labels": (point_jobs.spread_plateau_labels, point_jobs.SPREAD_PLATEAU_LABELS_SQL),
    "complete_extrema_points": (point_jobs.complete_extrema_points, point_jobs.COMPLETE_EXTREMA_POINTS_SQL),
    "annotate_series_points": (point_jobs.annotate_series_points, point_jobs.ANNOTATE_SERIES_POINTS_SQL),
    "series_turn_counts": (point_jobs.series_turn_counts, point_jobs.SERIES_TURN_COUNTS_SQL),
    "plateau_spans": (point_jobs.plateau_spans, point_jobs.PLATEAU_SPANS_SQL),
    "latest_bar_revisions": (bar_jobs.latest_bar_revisions, bar_jobs.LATEST_BAR_REVISIONS_SQL),
    "annotate_bar_closes": (bar_jobs.annotate_bar_closes, bar_jobs.ANNOTATE_BAR_CLOSES_SQL),
    "user_value_turns": (event_jobs.user_value_turns, event_jobs.USER_VALUE_TURNS_SQL),
    "event_step_turns": (event_jobs.event_step_turns, event_jobs.EVENT_STEP_TURNS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    fn, sql = CASES[name]
    compare(fn(spark, tables), tables, sql)
