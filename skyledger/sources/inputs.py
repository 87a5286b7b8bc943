"""The five input tables, each a Parquet file or directory named ``<table>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.operators.versions import nullify_unused_columns
from skyledger.session import run_concurrently, tune_task_size_for_readings
from skyledger.sources.files import Folder
from skyledger.sources.stores import AUDIT, RAW, import_audit, import_raw
from skyledger.sources.tables import MONTH, Table, Warehouse

INPUT_SCHEMAS = {
    "cities": schemas.CITIES,
    "api_responses": schemas.RESPONSES,
    "reading_feed": schemas.FEED,
    RAW.name: schemas.RAW_READINGS,
    AUDIT.name: schemas.AUDIT_READINGS,
}

_STORES = {RAW.name: RAW, AUDIT.name: AUDIT}


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its fixed schema; any partition columns come last.

    If the data directory is also a warehouse, its raw and audit stores take precedence over the input files.
    """
    if (
        table_name in _STORES
        and (store := Table(spark, data_dir, _STORES[table_name])).exists()
    ):
        tune_task_size(spark, table_name, store.path)
        return store.scan().select(*INPUT_SCHEMAS[table_name].names, MONTH)
    tune_task_size(spark, table_name, input_path(data_dir, table_name))
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def tune_task_size(spark: SparkSession, table_name: str, path: str) -> None:
    """Tune the session's task size for the input table at ``path``, if it contains hourly time series."""
    if (
        table_name in (*_STORES, "api_responses")
        and (folder := Folder(spark, path)).exists()
    ):
        tune_task_size_for_readings(spark, stored_bytes=folder.usage()[1])


def import_stores(warehouse: Warehouse, data_dir: str) -> None:
    """Bootstrap the warehouse's raw and audit stores from ``data_dir``, partitioning them by month."""
    run_concurrently(
        warehouse.spark,
        lambda: import_audit(warehouse, read_audit(warehouse.spark, data_dir)),
        lambda: import_raw(warehouse, read_raw(warehouse.spark, data_dir)),
    )


def import_cities(spark: SparkSession, csv_path: str, data_dir: str) -> None:
    """Append new cities from a CSV file with a header to the cities table, creating the table if needed.

    Rows identical to existing ones are skipped, so the same file can be extended and imported again.
    """
    cities = spark.read.csv(
        csv_path, schemas.CITIES, header=True, enforceSchema=False, mode="FAILFAST"
    )
    if cities.dropna().select("city").distinct().count() != cities.count():
        raise ValueError(f"{csv_path} names a city twice or leaves a value empty.")
    if Folder(spark, input_path(data_dir, "cities")).exists():
        existing = read_cities(spark, data_dir)
        cities = cities.subtract(existing)
        if conflict := cities.join(existing, "city", "left_semi").first():
            raise ValueError(
                f"{conflict.city} is listed already, with another country or position than in {csv_path}."
            )
    cities.write.mode("append").parquet(input_path(data_dir, "cities"))


def read_raw(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the raw table. If ``columns`` are given, read only what is needed to find their latest values."""
    raw = read_input(spark, data_dir, RAW.name)
    return nullify_unused_columns(raw, *columns) if columns else raw


def raw_location(spark: SparkSession, data_dir: str) -> str:
    """Return the path that :func:`read_raw` reads from."""
    store = Table(spark, data_dir, RAW)
    return store.path if store.exists() else input_path(data_dir, RAW.name)


def read_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, AUDIT.name)


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "cities")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "api_responses")
