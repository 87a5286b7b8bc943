"""Incrementally refresh the stored marts after a load, reading hourly data only for the affected days.

Each affected day is recomputed from all its versions instead of applying deltas. This corrects revised minima,
maxima and labels, handles late-arriving rows of any age, and makes an interrupted refresh safe to rerun.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.functions.expressions import (
    as_column_map,
    first_matching_case,
    aliased_columns,
    window_spec,
)
from skyledger.functions.times import week_start
from skyledger.marts.daily import DAILY, daily_from_raw
from skyledger.marts.extreme import EXTREME, find_extreme_days
from skyledger.marts.profile import PROFILE, profile_cities
from skyledger.marts.weekly import ROLLING_WEEKS, WEEKLY, add_trends, summarise_weeks
from skyledger.operators.combine import anti_join, union_all, semi_join
from skyledger.operators.days import TouchedDays, prune_superseded_versions
from skyledger.schemas import DAY_KEY
from skyledger.session import cached, run_concurrently, materialize
from skyledger.sources.stores import RAW
from skyledger.sources.tables import Warehouse

_CITY_WEEK = ("city", "week_start_date")


def refresh_marts(
    warehouse: Warehouse,
    days: TouchedDays,
    raw: DataFrame | None = None,
    since: datetime | None = None,
) -> None:
    """Refresh every existing mart for the affected ``days``.

    ``raw`` defaults to the warehouse's raw store and must already contain the load. The daily mart is refreshed
    first because the others are derived from it. If ``since`` gives a lower bound on the load's ingestion time,
    fully superseded versions are pruned first, and days left without duplicates skip the shuffle.
    """
    if not days.dates:
        return
    raw = warehouse[RAW].scan(days.dates) if raw is None else raw
    if since is not None and days.fit_a_broadcast:
        recomputed_days = daily_from_raw(
            days.readings_of(prune_superseded_versions(raw, since)), bulk=True
        )
    else:
        recomputed_days = daily_from_raw(days.readings_of(raw))
    daily_table = warehouse[DAILY]
    if daily_table.exists():
        daily_table.merge(recomputed_days, days.scope, days.dates)
        recomputed_days = semi_join(daily_table.read(days.dates), days.scope)
    updates = {
        EXTREME: lambda: warehouse[EXTREME].merge(
            find_extreme_days(recomputed_days), days.scope, days.dates
        ),
        WEEKLY: lambda: _update_weeks(warehouse, days),
        PROFILE: lambda: _update_profiles(warehouse, days),
    }
    run_concurrently(
        warehouse.spark,
        *[update for mart, update in updates.items() if warehouse[mart].exists()],
    )


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of the extreme-day mart and return the raised, withdrawn, escalated and eased alerts."""
    old_alerts = before.selectExpr(
        *DAY_KEY, "severity_score AS old_score", "severity_level AS old_level"
    )
    new_alerts = after.selectExpr(
        *DAY_KEY, "severity_score AS new_score", "severity_level AS new_level"
    )
    change_conditions = {
        "raised": "old_score IS NULL",
        "withdrawn": "new_score IS NULL",
        "escalated": "new_score > old_score",
    }
    change_type = first_matching_case(change_conditions, otherwise="'eased'")
    return (
        old_alerts.join(new_alerts, list(DAY_KEY), "full")
        .filter("old_score IS DISTINCT FROM new_score")
        .selectExpr(
            *DAY_KEY,
            f"{change_type} AS change_type",
            "old_score",
            "old_level",
            "new_score",
            "new_level",
        )
    )


def _update_weeks(warehouse: Warehouse, days: TouchedDays) -> None:
    """Recompute the affected weeks and upsert them, along with later weeks whose trends depend on them.

    Trend windows skip missing weeks, so dependent weeks are found by row position within each city.
    """
    weekly_table = warehouse[WEEKLY]
    week_start_expr = week_start("record_date")
    week_keys = materialize(
        days.rows.select(
            "city", *aliased_columns(week_start_date=week_start_expr)
        ).distinct(),
        "touched-weeks",
    )
    week_starts = TouchedDays.counted(
        week_keys.withColumnRenamed("week_start_date", "record_date")
    )
    candidate_days = warehouse[DAILY].read(days.widened(6, 6).dates)
    recomputed_weeks = summarise_weeks(
        week_starts.rows_of(candidate_days, week_start_expr)
    )
    other_weeks = anti_join(
        semi_join(weekly_table.read(), days.city_scope), week_keys
    ).selectExpr(*recomputed_weeks.columns)
    affected_weeks = (
        add_trends(
            union_all(
                [other_weeks, recomputed_weeks.selectExpr("*", "true AS is_fresh")]
            )
        )
        .withColumns(
            as_column_map(follows_fresh=f"bool_or(is_fresh) OVER {ROLLING_WEEKS}")
        )
        .withColumns(
            as_column_map(
                is_affected=f"bool_or(follows_fresh) OVER {window_spec(_CITY_WEEK)}"
            )
        )
        .filter("is_affected")
    )
    with cached(affected_weeks, shuffled=True) as weeks:
        weekly_table.merge(
            weeks, weeks.select(*_CITY_WEEK), weekly_table.dates_of(weeks)
        )


def _update_profiles(warehouse: Warehouse, days: TouchedDays) -> None:
    """Recompute affected cities' profiles from the daily mart, since a revision can invalidate an all-time record."""
    cities = days.city_scope
    warehouse[PROFILE].merge(
        profile_cities(semi_join(warehouse[DAILY].read(), cities)), cities
    )
