"""Test helpers for building synthetic input rows and comparing results."""

import io
import json
from collections import Counter
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.catalog import QUERIES
from skyledger.sources.inputs import INPUT_SCHEMAS, input_path
from skyledger.sources.responses import HOURLY_API_FIELDS
from skyledger.sources.tables import Table
from skyledger.sql_definitions import standalone_sql

CITIES = [
    {"city": "Alba", "country": "North", "lat": 1.0, "lon": 30.0},
    {"city": "Brem", "country": "South", "lat": -2.5, "lon": 31.5},
]
CALM_WEATHER = {
    "temperature_c": 20.0,
    "humidity_pct": 50.0,
    "precipitation_mm": 0.0,
    "wind_speed_kmh": 10.0,
    "weather_code": 0,
}


def at(timestamp: str | datetime | None, hours: float = 0) -> datetime | None:
    if timestamp is None:
        return None
    return datetime.fromisoformat(str(timestamp)) + timedelta(hours=hours)


def make_raw_row(recorded_at, ingested_at="2025-02-27 06:00", **overrides) -> dict:
    """Build a raw row that defaults to calm weather in Alba, with ``overrides`` applied."""
    location = {"city": "Alba", "country": "North", "latitude": 1.0, "longitude": 30.0}
    return {
        **location,
        "recorded_at": at(recorded_at),
        **CALM_WEATHER,
        "ingested_at": at(ingested_at),
        **overrides,
    }


def make_raw_series(
    start: str, step_hours: float = 1, **column_values: list
) -> list[dict]:
    """Build a time series of raw rows from ``start``, one per index in the ``column_values`` lists."""
    return [
        make_raw_row(at(start, index * step_hours), **dict(zip(column_values, row)))
        for index, row in enumerate(zip(*column_values.values()))
    ]


def payload(times: list, **overrides: list) -> str:
    """Build a JSON response body for ``times``, using calm weather for columns not in ``overrides``."""
    arrays = {
        name: overrides.get(column, [CALM_WEATHER[column]] * len(times))
        for column, name in HOURLY_API_FIELDS.items()
    }
    return json.dumps({"hourly": {"time": times, **arrays}})


def make_response(
    response_id: int, body: str | None, fetched_at="2025-03-01 06:00", **overrides
) -> dict:
    request_fields = {
        "city": "Alba",
        "start_date": date(2025, 1, 30),
        "end_date": date(2025, 3, 1),
    }
    response_fields = {
        "fetched_at": at(fetched_at),
        "http_status": 200,
        "payload": body,
    }
    return {
        "response_id": response_id,
        **request_fields,
        **response_fields,
        **overrides,
    }


def make_message(
    message_id: int,
    recorded_at: str | None,
    received_at,
    city: str | None = "Alba",
    **overrides,
) -> dict:
    body = json.dumps({"recorded_at": recorded_at, **CALM_WEATHER, **overrides})
    return {
        "message_id": message_id,
        "city": city,
        "received_at": at(received_at),
        "payload": body,
    }


def as_arrow(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the input table's schema."""
    return spark.createDataFrame(
        as_arrow(rows, INPUT_SCHEMAS[table]), INPUT_SCHEMAS[table]
    ).coalesce(2)


def append_input_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append ``rows`` to an input table as a new Parquet file."""
    table_dir = Path(input_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        as_arrow(rows, INPUT_SCHEMAS[table]),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_input_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all five input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table in INPUT_SCHEMAS:
        append_input_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect ``columns`` in sorted order, nulls first, as scalars for one column or tuples for several."""
    collected_rows = [tuple(row) for row in rows.select(*columns).collect()]
    collected_rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected_rows] if len(columns) == 1 else collected_rows


def bag(rows: DataFrame) -> Counter:
    """Collect rows into a multiset for order-insensitive comparisons in which NaN equals NaN."""
    return Counter(repr(tuple(row)) for row in rows.collect())


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def assert_files_sorted(table: Table) -> None:
    paths = list_parquet_files(table.path)
    sort_columns = table.layout.order_by
    assert paths
    for path in paths:
        keys = pq.ParquetFile(path).read(list(sort_columns))
        assert keys == keys.sort_by(
            [(name, "ascending") for name in sort_columns], null_placement="at_start"
        )


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain()
    return buffer.getvalue()


def run_queries(
    spark: SparkSession, cases: Iterable[tuple[str, str]], **parameters
) -> dict[tuple[str, str], Future]:
    """Run (query name, data directory) cases concurrently, since a small query uses only one core."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir, **parameters).toArrow()

    with ThreadPoolExecutor(min(spark.sparkContext.defaultParallelism, 6)) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run a query's SQL definition in DuckDB to get an independent reference result."""
    return run_duckdb_sql(standalone_sql(name), data_dir)


def run_duckdb_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(input_path(data_dir, table))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            matches = np.isclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
            matches &= (
                actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
            )
        elif actual[name].equals(expected[name]):
            continue
        else:
            matches = np.array(
                [
                    actual_value == expected_value
                    for actual_value, expected_value in zip(
                        actual[name], expected[name]
                    )
                ]
            )
        if not matches.all():
            mismatch_index = int(np.argmin(matches))
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            ), f"{name} differs"
