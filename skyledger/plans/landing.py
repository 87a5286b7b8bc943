"""Fetch job: call the weather service and write every response or failure to the landing zone for ingestion."""

from datetime import date

from pyspark.sql import DataFrame

from skyledger.functions.expressions import (
    as_column_map,
    generate_ids_after,
    aliased_columns,
    value_if,
)
from skyledger.functions.times import in_date_range
from skyledger.schemas import RESPONSES
from skyledger.session import materialize
from skyledger.sources.files import Folder
from skyledger.sources.inputs import input_path, read_responses
from skyledger.sources.responses import validate_responses
from skyledger.sources.service import WeatherService, fetch


def land_responses(
    requests: DataFrame, service: WeatherService, data_dir: str
) -> DataFrame:
    """Fetch one response per request, append them to ``api_responses`` in ``data_dir`` and return the written rows."""
    return land_fetch_results(fetch(requests, service), data_dir)


def land_fetch_results(fetch_results: DataFrame, data_dir: str) -> DataFrame:
    """Assign new IDs to ``fetch_results``, append them to ``api_responses`` in ``data_dir`` and return the written rows.

    The results are materialized in scratch storage first, so a failed write does not call the service again.
    """
    spark = fetch_results.sparkSession
    landing_path = input_path(data_dir, "api_responses")
    max_response_id = 0
    if Folder(spark, landing_path).matching("*"):
        max_response_id = (
            read_responses(spark, data_dir).selectExpr("max(response_id)").first()[0]
            or 0
        )
    fetch_results = fetch_results.withColumns(
        as_column_map(response_id=generate_ids_after(max_response_id))
    )
    responses = materialize(fetch_results.select(*RESPONSES.names), "responses")
    responses.write.mode("append").parquet(landing_path)
    return responses


def outcomes_by_city(
    responses: DataFrame, cities: DataFrame, run_date: date
) -> DataFrame:
    """Summarise fetch outcomes per listed city for ``run_date``, flagging cities with no readings as ``needs_retry``."""
    validated_responses = validate_responses(
        responses.filter(in_date_range("fetched_at", run_date, run_date)), cities
    )
    outcome_aggregates = aliased_columns(
        responses="count(*)",
        rejected="count(reason)",
        readings=f"sum({value_if('reason IS NULL', 'size(times)')})",
        last_rejection=f"max({value_if('reason IS NOT NULL', 'struct(fetched_at, response_id, reason)')}).reason",
    )
    return (
        cities.select("city")
        .join(
            validated_responses.groupBy("city").agg(*outcome_aggregates), "city", "left"
        )
        .fillna(0)
        .selectExpr("*", "readings = 0 AS needs_retry")
    )
