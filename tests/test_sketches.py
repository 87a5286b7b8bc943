"""Compare sketch-based approximations against exact aggregates."""

import pytest

from skyledger.analytics import queries
from skyledger.analytics.sketches import QUANTILES
from skyledger.schemas import METRICS
from tests.support import run_reference_query


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def months(data_dir):
    staged = run_reference_query("staged_readings", data_dir).to_pandas()
    return dict(
        iter(
            staged.groupby(["country", staged.record_year * 100 + staged.record_month])
        )
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir, months):
    estimates = queries.approx_metric_percentiles(spark, data_dir).collect()

    assert len(estimates) == sum(
        month_rows[metric].notna().any()
        for month_rows in months.values()
        for metric in METRICS
    )
    for row in estimates:
        metric_values = months[row.country, row.record_yyyymm][row.metric].dropna()
        assert row.value_count == len(metric_values)
        assert (
            metric_values.min()
            <= row.p05
            <= row.p50
            <= row.p95
            <= row.p99
            <= metric_values.max()
        )
        for column, quantile in QUANTILES.items():
            assert (metric_values < row[column]).sum() <= (quantile + 0.005) * len(
                metric_values
            ) + 1
            assert (metric_values <= row[column]).sum() >= (quantile - 0.005) * len(
                metric_values
            ) - 1


def test_dominant_labels_and_codes_are_the_most_frequent(spark, data_dir, months):
    estimates = queries.approx_dominant_weather(spark, data_dir).collect()

    assert len(estimates) == len(months)
    for row in estimates:
        month_rows = months[row.country, row.record_yyyymm]
        label_counts = month_rows.weather_description.value_counts()
        code_counts = month_rows.weather_code.value_counts().to_dict()
        assert row.readings == len(month_rows)
        assert (
            row.label_count == label_counts[row.dominant_weather] == label_counts.max()
        )
        assert (
            row.code_count
            == code_counts.get(row.dominant_code)
            == max(code_counts.values(), default=None)
        )


def test_distinct_hour_and_city_counts_are_within_five_percent(spark, data_dir):
    compacted = run_reference_query("raw_compaction", data_dir).to_pandas()
    rows_by_period = {0: compacted, **dict(iter(compacted.groupby("record_yyyymm")))}

    estimates = queries.approx_version_overhead(spark, data_dir).collect()

    assert sorted(row.record_yyyymm for row in estimates) == sorted(rows_by_period)
    for row in estimates:
        period_rows = rows_by_period[row.record_yyyymm]
        assert row.stored_rows == period_rows.merged_rows.sum()
        assert row.distinct_keys == pytest.approx(len(period_rows), rel=0.05)
        assert row.distinct_cities == pytest.approx(
            period_rows.city.nunique(), rel=0.05
        )
        assert row.rows_per_key == row.stored_rows / row.distinct_keys
