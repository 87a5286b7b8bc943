"""Register the staging view and the marts in the Spark catalog, with descriptions, for SQL clients to query."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from skyledger.functions.expressions import SqlExpr, comma_separated, literal, struct
from skyledger.marts.catalog import MARTS
from skyledger.marts.daily import DAILY
from skyledger.marts.descriptions import COLUMN_DESCRIPTIONS, MODEL_DESCRIPTIONS
from skyledger.marts.staging import STAGING_VIEW, staging_sql
from skyledger.operators.combine import union_all
from skyledger.sources.files import Folder
from skyledger.sources.stores import RAW
from skyledger.sources.tables import Warehouse

_LINEAGE_KEY = "built_from"


def publish_catalog(
    warehouse: Warehouse, prefix: str, raw_path: str | None = None
) -> dict[str, str]:
    """Register the view in ``<prefix>_staging`` and the stored marts in ``<prefix>_marts``; return qualified names.

    The view reads the raw store, or the Parquet files at ``raw_path``. Tables are external and point at the
    warehouse directories. Republish after a build to register new month partitions.
    """
    if not re.fullmatch(r"\w+", prefix, re.ASCII):
        raise ValueError(
            f"A prefix starts the name of a schema, so it cannot be {prefix!r}."
        )
    spark = warehouse.spark
    staging_schema = f"{prefix}_staging"
    marts_schema = f"{prefix}_marts"
    for schema in (staging_schema, marts_schema):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")

    raw_table = f"{staging_schema}.{RAW.name}"
    qualified_names = {STAGING_VIEW: f"{staging_schema}.{STAGING_VIEW}"}
    if raw_path:
        _register_table(
            spark, raw_table, spark.read.schema(RAW.schema).parquet(raw_path), raw_path
        )
    else:
        _register_table(spark, raw_table, warehouse[RAW].scan(), warehouse[RAW].path)
    query = staging_sql(raw_table)
    columns = comma_separated(
        f"{name} COMMENT {literal(COLUMN_DESCRIPTIONS[name])}"
        for name in spark.sql(query).columns
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified_names[STAGING_VIEW]} ({columns}) {_model_metadata_clause(STAGING_VIEW, RAW.name)} AS {query}"
    )

    for mart in MARTS:
        qualified_names[mart.name], table = (
            f"{marts_schema}.{mart.name}",
            warehouse[mart],
        )
        metadata_clause = _model_metadata_clause(
            mart.name, STAGING_VIEW if mart == DAILY else DAILY.name
        )
        _register_table(
            spark, qualified_names[mart.name], table.scan(), table.path, metadata_clause
        )
    return qualified_names


def data_dictionary(spark: SparkSession, qualified_names: dict[str, str]) -> DataFrame:
    """Return one row per documented column of each published model, with catalog metadata and row and null counts."""
    return union_all(
        _describe_model(spark, model, name) for model, name in qualified_names.items()
    )


def _model_metadata_clause(model: str, upstream_model: str) -> SqlExpr:
    return f"COMMENT {literal(MODEL_DESCRIPTIONS[model])} TBLPROPERTIES ({literal(_LINEAGE_KEY)} = {literal(upstream_model)})"


def _register_table(
    spark: SparkSession,
    name: str,
    df: DataFrame,
    path: str,
    metadata_clause: SqlExpr = "",
) -> None:
    """Create or replace an external table, leaving its files intact. Spark infers partition columns from the paths."""

    def format_column_ddl(field: StructField) -> SqlExpr:
        comment = (
            f"COMMENT {literal(COLUMN_DESCRIPTIONS[field.name])}"
            if field.name in COLUMN_DESCRIPTIONS
            else ""
        )
        return f"{field.name} {field.dataType.simpleString()} {comment}"

    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} was not published from a warehouse; choose another prefix."
            )
        spark.sql(f"DROP TABLE {name}")
    location = literal(Folder(spark, path).address())
    spark.sql(
        f"CREATE TABLE {name} ({comma_separated(map(format_column_ddl, df.schema))}) USING parquet LOCATION {location} {metadata_clause}"
    )
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)


def _describe_model(spark: SparkSession, model: str, name: str) -> DataFrame:
    table = spark.catalog.getTable(name)
    documented_columns = [
        column for column in spark.catalog.listColumns(name) if column.description
    ]
    column_structs = [
        struct(
            column_name=literal(column.name),
            ordinal=literal(ordinal),
            data_type=literal(column.dataType),
            column_description=literal(column.description),
            row_count="count(*)",
            null_count=f"count_if({column.name} IS NULL)",
        )
        for ordinal, column in enumerate(documented_columns, start=1)
    ]
    metadata = {
        "model": model,
        "layer": table.database.rpartition("_")[2],
        "object_type": "view" if table.tableType == "VIEW" else "table",
        "qualified_name": name,
        "built_from": spark.sql(f"SHOW TBLPROPERTIES {name} ({literal(_LINEAGE_KEY)})")
        .first()
        .value,
        "model_description": table.description,
    }
    column_stats = spark.table(name).selectExpr(
        f"array({comma_separated(column_structs)}) AS columns"
    )
    return column_stats.select(
        *[F.lit(value).alias(key) for key, value in metadata.items()],
        F.inline("columns"),
    )
