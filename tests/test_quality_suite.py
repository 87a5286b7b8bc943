from pyspark.sql import functions as F

from skyledger.marts import staging
from skyledger.marts.daily import DAILY
from skyledger.plans.queries import marts_rebuild
from skyledger.quality.freshness import table_freshness
from skyledger.quality.queries import latest_daily_rows, layer_row_counts, quality_tests
from skyledger.quality.suite import SUITE, accepted_values, not_null, run_suite, unique
from skyledger.sources.tables import Warehouse
from tests.support import (
    at,
    make_input_df,
    make_raw_series,
    values,
    make_raw_row,
    write_input_tables,
)


def test_suite_declares_22_checks():
    assert sum(map(len, SUITE.values())) == 22


def test_each_check_type_counts_its_failures(spark):
    rows = make_raw_series(
        "2025-01-01",
        city=["A", "A", "A", "B", None, None],
        weather_code=[1, 7, 7, 9, None, 2],
    )
    checks = [
        not_null("city"),
        not_null("country"),
        unique("city"),
        accepted_values("weather_code", [1, 2]),
    ]
    models = {
        "full": make_input_df(spark, "raw_weather", rows),
        "empty": make_input_df(spark, "raw_weather", []),
    }

    results_df = run_suite(
        models, {"full": checks, "empty": [unique("city", "recorded_at")]}
    )

    assert values(
        results_df, "model", "test", "column_names", "failures", "status"
    ) == [
        ("empty", "unique", "city,recorded_at", 0, "pass"),
        ("full", "accepted_values", "weather_code", 2, "fail"),
        ("full", "not_null", "city", 2, "fail"),
        ("full", "not_null", "country", 0, "pass"),
        ("full", "unique", "city", 2, "fail"),
    ]


def test_superseded_versions_do_not_fail_staging_checks(spark):
    rows = make_raw_series("2025-01-01", temperature_c=[None, None]) + [
        make_raw_row("2025-01-01", "2025-02-28")
    ]
    checks = [not_null("temperature_c")]
    staged_df = staging.stage(make_input_df(spark, "raw_weather", rows))
    assert values(
        run_suite({"staging": staged_df}, {"staging": checks}), "failures"
    ) == [1]


def test_freshness_status_changes_only_when_threshold_is_exceeded(spark):
    ingested_at = "2025-02-27 06:00"
    check_times = [at(ingested_at, hours) for hours in (-1, 25, 25.001, 49, 49.001)]
    freshness_df = table_freshness(
        make_input_df(
            spark, "raw_weather", [make_raw_row(None, ingested_at, city=None)]
        ),
        check_times,
    )
    assert [status for _, status in values(freshness_df, "checked_at", "status")] == [
        "pass",
        "pass",
        "warn",
        "warn",
        "error",
    ]


def test_broken_staging_view_fails_check_and_changes_row_count(
    spark, tmp_path, monkeypatch
):
    data_dir = write_input_tables(
        tmp_path, raw_weather=make_raw_series("2025-01-01", weather_code=[0, 1, 2])
    )
    original_stage = staging.stage
    label_override = {"weather_description": F.lit("Sunny")}
    monkeypatch.setattr(
        staging,
        "stage",
        lambda raw, **options: original_stage(raw, **options)
        .filter("record_hour > 0")
        .withColumns(label_override),
    )

    failed_df = quality_tests(spark, data_dir).filter("status = 'fail'")

    assert values(failed_df, "model", "test") == [
        (staging.STAGING_VIEW, "accepted_values")
    ]
    assert (
        dict(values(marts_rebuild(spark, data_dir), "model", "row_count"))[
            staging.STAGING_VIEW
        ]
        == 2
    )


def test_daily_layer_queries_reflect_empty_stored_mart(spark, tmp_path):
    data_dir = write_input_tables(tmp_path, raw_weather=[make_raw_row("2025-01-01")])
    Warehouse(spark, data_dir)[DAILY].prepare()
    assert latest_daily_rows(spark, data_dir).collect() == []
    assert values(layer_row_counts(spark, data_dir), "raw_rows", "daily_rows") == [
        (1, 0)
    ]
