"""Reconcile first writes in the audit trail with the current readings.

Both sides are unique by city and hour, so the joins are not skewed and reuse staging's partitioning and sort order.
"""

from pyspark.sql import DataFrame

from skyledger.functions.exact import exact_difference, exact_mean
from skyledger.functions.expressions import aliased_columns, unpivot_variants, struct
from skyledger.functions.times import hours_between, observation_time_to_utc, year_month
from skyledger.marts.extreme import FLAG_THRESHOLDS, score_days
from skyledger.operators.combine import never_broadcast
from skyledger.schemas import DAY_KEY, HOUR_KEY, METRICS
from skyledger.sources.stores import first_writes

_MEASURED = struct(
    **{metric: f"double({metric})" for metric in METRICS}, weather_code="weather_code"
)


def reconcile_stores(audit: DataFrame, staged: DataFrame) -> DataFrame:
    """Count the hours that exist in only one store, match, or were revised, per city and month.

    If an imported audit trail has duplicates for an hour, the earliest row is used.
    """
    aggregates = aliased_columns(
        only_audit="count_if(latest IS NULL)",
        only_raw="count_if(earliest IS NULL)",
        same_values="count_if(earliest = latest)",
        revised="count_if(earliest != latest)",
        max_temp_change_c=f"max(abs({exact_difference('earliest.temperature_c', 'latest.temperature_c')}))",
    )
    return (
        first_writes(audit)
        .selectExpr(*HOUR_KEY, f"{_MEASURED} AS earliest")
        .join(
            staged.selectExpr(*HOUR_KEY, f"{_MEASURED} AS latest"),
            list(HOUR_KEY),
            "full",
        )
        .groupBy("city", *aliased_columns(record_yyyymm=year_month("recorded_at")))
        .agg(*aggregates)
    )


def forecast_errors(audit: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute errors by lead hour between forecasts (first written before their hour) and actuals (loaded after)."""
    recorded_at_utc = observation_time_to_utc("recorded_at")
    forecasts = audit.filter(f"ingested_at < {recorded_at_utc}").selectExpr(
        *HOUR_KEY,
        f"ceil({hours_between('ingested_at', recorded_at_utc)}) AS lead_hours",
        f"{_MEASURED} AS forecast",
    )
    actuals = staged.filter(f"ingested_at >= {recorded_at_utc}").selectExpr(
        *HOUR_KEY, *METRICS
    )
    errors = {
        metric: {"error": exact_difference(f"forecast.{metric}", metric)}
        for metric in METRICS
    }
    aggregates = aliased_columns(
        pair_count="count(*)",
        bias=exact_mean("error"),
        mae=exact_mean("abs(error)"),
        rmse="sqrt(avg(error * error))",
    )
    return (
        never_broadcast(forecasts)
        .join(actuals, list(HOUR_KEY))
        .selectExpr("lead_hours", unpivot_variants("metric", errors))
        .filter("error IS NOT NULL")
        .groupBy("lead_hours", "metric")
        .agg(*aggregates)
    )


def verify_alerts(initial_daily: DataFrame, current_daily: DataFrame) -> DataFrame:
    """Compute a confusion matrix and rates for first-written versus current alert flags, per country and flag."""
    flags = {
        **{flag: flag for flag in FLAG_THRESHOLDS},
        "any_alert": "severity_score > 0",
    }
    initial = score_days(initial_daily).select(
        *DAY_KEY, *aliased_columns(before=struct(**flags))
    )
    current = score_days(current_daily).select(
        *DAY_KEY, *aliased_columns(now=struct(**flags))
    )
    unpivoted_flags = unpivot_variants(
        "flag",
        {
            flag: {"was_set": f"before.{flag}", "is_set": f"now.{flag}"}
            for flag in flags
        },
    )
    outcome_counts = aliased_columns(
        hits="count_if(was_set AND is_set)",
        false_alarms="count_if(was_set AND NOT is_set)",
        misses="count_if(NOT was_set AND is_set)",
        correct_negatives="count_if(NOT was_set AND NOT is_set)",
        undecided="count_if(was_set IS NULL OR is_set IS NULL)",
    )
    rates = aliased_columns(
        detection_rate="try_divide(hits, hits + misses)",
        false_alarm_ratio="try_divide(false_alarms, hits + false_alarms)",
    )
    pairs = initial.join(never_broadcast(current), list(DAY_KEY)).selectExpr(
        "country", unpivoted_flags
    )
    return pairs.groupBy("country", "flag").agg(*outcome_counts).select("*", *rates)
