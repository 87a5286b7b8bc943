"""Compare each query against its reference SQL, executed on a second engine."""

import pytest

from skyledger.catalog import QUERIES
from skyledger.sql_definitions import has_sql
from tests.support import assert_same_rows, run_reference_query, run_queries

# Cases included in a quick run. All other query/dataset combinations are marked exhaustive.
DEFAULT_QUERIES_BY_DATASET = {
    "odd_dir": set(QUERIES),
    "sample_dir": {
        "staged_readings",
        "daily_summary",
        "city_profile",
        "extreme_days",
        "weekly_trends",
        "ingest_run",
    },
    "empty_dir": {
        "quality_tests",
        "source_freshness",
        "history_backfill",
        "regional_rain_systems",
        "climate_clusters",
    },
}

CASES = [
    pytest.param(
        name, tables, marks=[] if name in default_queries else pytest.mark.exhaustive
    )
    for tables, default_queries in DEFAULT_QUERIES_BY_DATASET.items()
    for name in QUERIES
    if has_sql(name) or tables == "empty_dir"
]


@pytest.fixture(scope="module")
def results(spark, request):
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    return run_queries(
        spark,
        [
            (case["name"], request.getfixturevalue(case["tables"]))
            for case in selected_cases
        ],
    )


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(results, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    actual = results[name, data_dir].result()
    if has_sql(name):
        assert_same_rows(actual, run_reference_query(name, data_dir))
    elif name == "catalog_publish":
        assert set(actual["row_count"].to_pylist()) == {0}
    else:
        assert actual.num_rows == 0
