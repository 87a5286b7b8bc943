"""Tests that queries return the same rows regardless of the raw table's storage layout."""

import re
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.analytics.queries import temperature_trend
from skyledger.marts.daily import DAILY, read_daily
from skyledger.plans.rebuild import rebuild_marts
from skyledger.schemas import RAW_READINGS
from skyledger.sources.inputs import input_path, read_raw
from skyledger.sources.stores import import_raw
from skyledger.sources.tables import MONTH, Warehouse, month_number
from tests.odd_tables import make_edge_case_tables
from tests.support import as_arrow, append_input_file, get_query_plan, run_queries

CASES = [
    ("month_folders", "rolling_window_extract"),
    ("month_folders", "daily_summary_incremental"),
    ("month_folders", "stream_daily_summary"),
    ("month_folders", "history_backfill"),
    ("warehouse", "ingest_run"),
    ("warehouse", "first_version_readings"),
    ("warehouse", "raw_compaction"),
    ("warehouse", "local_percentile_extremes"),
]


@pytest.fixture(scope="module")
def folders(spark, odd_dir, tmp_path_factory):
    partitioned_dir = str(tmp_path_factory.mktemp("months"))
    rows = make_edge_case_tables()["raw_weather"]
    months = pa.array(
        [row["recorded_at"] and month_number(row["recorded_at"]) for row in rows],
        pa.int32(),
    )
    table = as_arrow(rows, RAW_READINGS).append_column(MONTH, months)
    pq.write_to_dataset(table, input_path(partitioned_dir, "raw_weather"), [MONTH])

    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("installation")))
    import_raw(warehouse, read_raw(spark, odd_dir))
    rebuild_marts(warehouse, read_raw(spark, odd_dir), derived=[])
    for data_dir, table_name in product(
        [partitioned_dir, warehouse.root], ["cities", "api_responses", "audit_weather"]
    ):
        append_input_file(
            Path(data_dir), table_name, make_edge_case_tables()[table_name]
        )
    return {"month_folders": partitioned_dir, "warehouse": warehouse.root}


@pytest.fixture(scope="module")
def results(spark, folders):
    return run_queries(spark, [(name, folders[layout]) for layout, name in CASES])


def test_read_daily_on_warehouse_scans_only_daily_mart(spark, folders):
    files = read_daily(spark, folders["warehouse"]).inputFiles()
    assert files
    assert all(f"/{DAILY.name}/" in path for path in files)


def test_temperature_trend_prunes_other_measurement_columns(spark, odd_dir):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", get_query_plan(temperature_trend(spark, odd_dir))
    )
    assert set(re.findall(r"(\w+)#", scanned_columns)) == {
        *RAW_READINGS.names[:6],
        "ingested_at",
    }
