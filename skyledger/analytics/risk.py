"""Severe-weather summaries: rollups by country and month, city risk rankings and episodes."""

from pyspark.sql import DataFrame

from skyledger.functions.expressions import (
    first_matching_case,
    literal,
    aliased_columns,
    unpivot_variants,
    value_if,
)
from skyledger.functions.times import year_month
from skyledger.marts.extreme import FLAG_THRESHOLDS, SEVERITY_LEVELS, score_days
from skyledger.operators.ranking import top_per_group
from skyledger.operators.series import date_runs
from skyledger.schemas import DAY_KEY, LOCATION_KEY

# Grouping sets of the country/month cube, ordered by grouping id.
_GRAINS = ("country_month", "country", "month", "total")


def build_severity_cube(daily: DataFrame) -> DataFrame:
    """Count days per severity level by country and month, including subtotals and unscored days.

    Days are pre-aggregated per city and month, so the four grouping sets and the distinct count process fewer rows.
    """
    count_exprs = {
        "day_count": "count(*)",
        "normal_days": "count_if(severity_score = 0)",
        **{
            f"{level.lower()}_days": f"count_if(severity_level = {literal(level)})"
            for level in SEVERITY_LEVELS
        },
        "unscored_days": "count_if(severity_score IS NULL)",
    }
    cube_aggregations = aliased_columns(
        grain=first_matching_case(
            {
                name: f"grouping_id() = {grouping_id}"
                for grouping_id, name in enumerate(_GRAINS)
            }
        ),
        **{name: f"sum({name})" for name in count_exprs},
        cities_affected=f"count(DISTINCT {value_if('worst_score > 0', 'city')})",
    )
    return (
        score_days(daily)
        .groupBy(
            *LOCATION_KEY, *aliased_columns(record_yyyymm=year_month("record_date"))
        )
        .agg(*aliased_columns(**count_exprs, worst_score="max(severity_score)"))
        .cube("country", "record_yyyymm")
        .agg(*cube_aggregations)
        .selectExpr(
            "grain", "country", "record_yyyymm", *count_exprs, "cities_affected"
        )
    )


def rank_cities_by_risk(
    daily: DataFrame, top_n: int = 5, min_days: int = 30
) -> DataFrame:
    """Return the ``top_n`` cities in each country by severity score per observed day."""
    aggregations = {
        "day_count": "count(*)",
        "extreme_day_count": "count_if(severity_score > 0)",
        "severity_total": "sum(severity_score)",
        "severity_per_day": "sum(severity_score) / count(*)",
    }
    totals = (
        score_days(daily).groupBy(*LOCATION_KEY).agg(*aliased_columns(**aggregations))
    )
    candidates = totals.filter(f"day_count >= {min_days} AND extreme_day_count > 0")
    ranked = top_per_group(
        candidates, ["country"], ["severity_per_day DESC", "city"], top_n
    )
    return ranked.selectExpr("country", "rank AS risk_rank", "city", *aggregations)


def group_flag_episodes(extreme_days: DataFrame) -> DataFrame:
    """Return one row per city, flag and run of consecutive flagged dates, with the run's most severe day."""
    flags = unpivot_variants(
        "flag", {flag: {"is_set": flag} for flag in FLAG_THRESHOLDS}
    )
    return date_runs(
        extreme_days.selectExpr(*DAY_KEY, "severity_score", flags).filter("is_set"),
        (*LOCATION_KEY, "flag"),
        peak_score="max(severity_score)",
        peak_date="min_by(record_date, struct(-severity_score, record_date))",
    )
