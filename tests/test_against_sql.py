"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from fxstrength.plans import file_jobs, label_jobs, label_sql, report_jobs, report_sql, signal_jobs, signal_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

SIGNAL_JOBS = [
    "clean_bars", "bar_quarantine", "align_panel", "previous_row", "find_gaps", "interpolate_gaps",
    "repaired_panel", "fill_audit", "sample_timeframe", "moving_average", "basket_strength_m30",
    "currency_strength", "strongest_currency", "threshold_breaches", "breach_gaps", "usd_signals_m30",
    "usd_signals_m5", "signal_preview", "pair_strength_series",
]
LABEL_JOBS = [
    "trade_entries", "first_touch", "admit_trades", "signal_outcomes", "result_log", "label_matrix",
    "signal_features", "complete_cases", "training_tables", "training_tables_positional",
    "reconcile_counts", "count_consistency",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SIGNAL_JOBS)
def test_signal_program(spark, scale, name):
    tables = data_dir(scale)
    got = getattr(signal_jobs, name)(spark, tables)
    assert_same_rows(got, duckdb_rows(getattr(signal_sql, f"{name.upper()}_SQL"), tables))


@pytest.mark.parametrize("name", LABEL_JOBS)
def test_labelling_program(spark, name):
    tables = data_dir("sf0.01")
    got = getattr(label_jobs, name)(spark, tables)
    assert_same_rows(got, duckdb_rows(getattr(label_sql, f"{name.upper()}_SQL"), tables))


REPORT_JOBS = [
    "reference_checks", "bar_quality_daily", "duplicate_bars", "late_bars", "feed_coverage",
    "missing_minute_runs", "frozen_price_runs", "read_closes", "read_basket", "compact_time_closes",
    "daily_strength_summary",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports(spark, scale, name):
    tables = data_dir(scale)
    got = getattr(report_jobs, name)(spark, tables)
    assert_same_rows(got, duckdb_rows(getattr(report_sql, f"{name.upper()}_SQL"), tables))


@pytest.mark.parametrize("name", ["signal_files_roundtrip", "panel_csv_export"])
def test_file_round_trips(spark, name):
    tables = data_dir("sf0.01")
    got = getattr(file_jobs, name)(spark, tables)
    assert_same_rows(got, duckdb_rows(getattr(signal_sql, f"{name.upper()}_SQL"), tables))


def test_approximate_distinct_minutes_within_two_percent(spark):
    tables = data_dir("sf0.01")
    got = {(r["feed_id"], r["pair"]): r["approx_minutes"]
           for r in report_jobs.approx_distinct_minutes(spark, tables).collect()}
    exact = duckdb_rows(report_sql.EXACT_DISTINCT_MINUTES_SQL, tables)
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        assert abs(got[(rec.feed_id, rec.pair)] - rec.minutes) <= 0.02 * rec.minutes


def test_approximate_strength_quantiles_within_one_percent_of_rank(spark):
    from fxstrength.plans.inputs import Inputs

    tables = data_dir("sf0.01")
    got = report_jobs.approx_strength_quantiles(spark, tables).collect()
    by_group = {}
    for r in report_jobs._strength_values(Inputs(spark, tables)).collect():
        by_group.setdefault((r["feed_id"], r["ccy"]), []).append(r["strength"])
    assert len(got) == 7 * len(by_group)
    for row in got:
        vals = sorted(by_group[(row["feed_id"], row["ccy"])])
        n = len(vals)
        assert row["n"] == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == row["value"]]
        assert any(abs(r - row["q"] * n) <= 0.01 * n for r in ranks)


@pytest.mark.parametrize("module,name,scale", [
    (label_sql, "outcome_summary", "sf0.01"),
    (label_sql, "trade_durations", "sf0.01"),
    (label_sql, "signal_hour_profile", "sf0.01"),
    (report_sql, "breach_persistence", "sf0.1"),
    (report_sql, "signal_to_bar_lineage", "sf0.1"),
    (report_sql, "feed_scorecard", "sf0.01"),
])
def test_outcome_and_feed_reports(spark, module, name, scale):
    tables = data_dir(scale)
    got = getattr(report_jobs, name)(spark, tables)
    assert_same_rows(got, duckdb_rows(getattr(module, f"{name.upper()}_SQL"), tables))
