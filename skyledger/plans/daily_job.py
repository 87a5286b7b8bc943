"""Scheduled job that ingests and stages data, then rebuilds and tests the marts. Interrupted runs are resumable."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import cache

from pyspark.sql import DataFrame

from skyledger.functions.expressions import literal, aliased_columns
from skyledger.functions.times import in_date_range
from skyledger.marts.catalog import stored_marts
from skyledger.marts.daily import DAILY
from skyledger.marts.extreme import EXTREME
from skyledger.marts.profile import PROFILE
from skyledger.marts.staging import STAGING_VIEW, publish_staging
from skyledger.marts.weekly import WEEKLY
from skyledger.operators.combine import join_aggregates, union_all
from skyledger.operators.days import prune_superseded_versions
from skyledger.plans.ingest import (
    QUARANTINE,
    append_to_raw,
    insert_into_audit,
    quarantine_rejected,
)
from skyledger.plans.rebuild import transform
from skyledger.quality.suite import record_results
from skyledger.schemas import DATE, LONG, LOCATION_KEY, schema
from skyledger.session import cached, materialize
from skyledger.sources.inputs import read_cities, read_responses
from skyledger.sources.responses import accepted_readings, validate_responses
from skyledger.sources.stores import AUDIT, RAW
from skyledger.sources.tables import COMPRESSION, TableLayout, Warehouse

log = logging.getLogger(__name__)

STEPS = ("quarantine", "audit", "raw", "transform", "test")

RUN_LOG = TableLayout(
    name="run_log",
    schema=schema(
        run_date=DATE,
        responses_loaded=LONG,
        responses_rejected=LONG,
        audit_rows=LONG,
        raw_rows=LONG,
        daily_rows=LONG,
        extreme_rows=LONG,
    ),
    order_by=("run_date",),
)


@dataclass(frozen=True)
class DailyRun:
    """A pipeline run over the responses in ``data_dir`` fetched on ``run_date``, or all responses if it is None.

    Each step is idempotent and is checkpointed in the warehouse only after its writes complete, so any process
    can resume the run. Triggering a completed run is a no-op unless more responses have landed for it, in which
    case all steps run again to load the new data.

    The marts are fully rebuilt by default. With ``incremental``, only the days loaded since the last build are
    refreshed, which produces the same rows.
    """

    warehouse: Warehouse
    data_dir: str
    run_date: date | None = None
    incremental: bool = False
    retries: int = 2
    retry_pause_seconds: float = 180.0

    @property
    def run_id(self) -> str:
        return f"run-{self.run_date or 'all'}"

    def execute(self, stop_after: str = STEPS[-1]) -> None:
        """Run the pending steps up to and including ``stop_after``.

        A step that exhausts its retries aborts the run. Rejected responses and failed quality tests are
        recorded but do not abort it; see :meth:`failed_tests`.
        """
        warehouse, responses, progress = (
            self.warehouse,
            self._responses(),
            self._progress(),
        )
        if progress.get("responses") != (response_count := responses.count()):
            progress = {"responses": response_count}
        pending_steps = [
            step
            for step in STEPS[: STEPS.index(stop_after) + 1]
            if step not in progress
        ]
        if not pending_steps:
            return

        def run_steps(**actions: Callable[[], int | None]) -> None:
            for step in (step for step in pending_steps if step in actions):
                progress[step] = self._with_retries(step, actions[step])
                warehouse.notes.write_note(self.run_id, progress)
                log.info("%s: finished step %s", self.run_id, step)

        @cache
        def get_staged_readings() -> DataFrame:
            """Return the staging view, materialized to avoid recomputation if a full rebuild and the tests both read it."""
            view = self._publish_staging()
            is_read_twice = {"transform", "test"} <= set(pending_steps)
            return (
                materialize(view, STAGING_VIEW, COMPRESSION)
                if is_read_twice and not self.incremental
                else view
            )

        def run_quality_tests() -> int:
            return record_results(
                warehouse,
                warehouse[RAW].read(),
                stored_marts(warehouse),
                get_staged_readings(),
            ).failed_tests

        with cached(
            validate_responses(responses, read_cities(warehouse.spark, self.data_dir))
        ) as validated_responses:
            readings = accepted_readings(validated_responses)
            run_steps(
                quarantine=lambda: quarantine_rejected(
                    warehouse, validated_responses, self.run_id
                ),
                audit=lambda: insert_into_audit(warehouse, readings, self.run_id),
                raw=lambda: append_to_raw(warehouse, readings, self.run_id),
            )
        run_steps(
            transform=lambda: transform(
                warehouse, incremental=self.incremental, staged=get_staged_readings()
            ),
            test=run_quality_tests,
        )

    def has_finished(self, step: str, response_count: int) -> bool:
        """Return whether this run has completed ``step`` for exactly ``response_count`` responses."""
        progress = self._progress()
        return progress.get("responses") == response_count and step in progress

    def failed_tests(self) -> int | None:
        """Return the number of failed quality tests (0 if all passed), or None if the test step has not completed."""
        return self._progress().get("test")

    def log_row_counts(self) -> None:
        """Upsert this run's response counts and the main tables' current row counts into the run log."""
        warehouse = self.warehouse
        tables_by_metric = {
            "responses_rejected": warehouse[QUARANTINE].read_loads(self.run_id),
            "audit_rows": warehouse[AUDIT].read(),
            "raw_rows": warehouse[RAW].read(),
            "daily_rows": warehouse[DAILY].read(),
            "extreme_rows": warehouse[EXTREME].read(),
        }
        tagged_rows = union_all(
            table.selectExpr(f"1 AS {name}") for name, table in tables_by_metric.items()
        )
        counts = tagged_rows.agg(
            *aliased_columns(**{name: f"count({name})" for name in tables_by_metric})
        )
        loaded_count_expr = f"{self._progress()['responses']} - responses_rejected"
        entry = counts.select(
            "*",
            *aliased_columns(
                run_date=literal(self.run_date), responses_loaded=loaded_count_expr
            ),
        )
        run_log = warehouse[RUN_LOG].prepare()
        other_runs = run_log.read().filter(
            f"run_date IS DISTINCT FROM {literal(self.run_date)}"
        )
        run_log.replace(other_runs.unionByName(RUN_LOG.conform(entry)))

    def city_report(self) -> DataFrame:
        """Return one row per city and country with key metrics from all four stored marts."""
        marts = stored_marts(self.warehouse)
        profile_columns = (
            "last_record_date",
            "total_days_observed",
            "overall_avg_temp_c",
            "avg_daily_precipitation_mm",
        )
        latest_rolling_avg = "max_by(rolling_4w_avg_temp_c, week_start_date)"
        report = join_aggregates(
            LOCATION_KEY,
            (marts[PROFILE.name], {name: f"max({name})" for name in profile_columns}),
            (marts[DAILY.name], {"hourly_records": "sum(hourly_records_count)"}),
            (marts[EXTREME.name], {"extreme_day_count": "count(*)"}),
            (
                marts[WEEKLY.name],
                {
                    "week_count": "count(*)",
                    "latest_rolling_4w_avg_temp_c": latest_rolling_avg,
                },
            ),
        )
        failed_tests = f"bigint({literal(self.failed_tests())}) AS failed_tests"
        return report.fillna(0, "extreme_day_count").selectExpr("*", failed_tests)

    def _responses(self) -> DataFrame:
        responses = read_responses(self.warehouse.spark, self.data_dir)
        if self.run_date is None:
            return responses
        return responses.filter(
            in_date_range("fetched_at", self.run_date, self.run_date)
        )

    def _publish_staging(self) -> DataFrame:
        """Publish the staging view over the entire raw store.

        Each fetch reloads a month of readings, so the latest one supersedes most duplicates. These are pruned first.
        """
        raw = self.warehouse[RAW].read()
        if (
            last_fetch_date := self.run_date
            or self._responses().selectExpr("max(date(fetched_at))").first()[0]
        ):
            raw = prune_superseded_versions(
                raw, since=datetime.combine(last_fetch_date, datetime.min.time())
            )
        return publish_staging(raw, bulk=True)

    def _progress(self) -> dict:
        """Read the run's checkpoint: its response count and the result of each completed step."""
        return self.warehouse.notes.read_note(self.run_id)

    def _with_retries(self, step: str, action: Callable[[], int | None]) -> int | None:
        for _ in range(self.retries):
            try:
                return action()
            except Exception:
                log.exception(
                    "%s: step %s failed, next try in %g s",
                    self.run_id,
                    step,
                    self.retry_pause_seconds,
                )
                time.sleep(self.retry_pause_seconds)
        return action()


def pending_dates(
    warehouse: Warehouse, data_dir: str, step: str = STEPS[-1]
) -> list[date]:
    """Return the fetch dates with responses not yet processed through ``step``, oldest first."""
    response_counts = (
        read_responses(warehouse.spark, data_dir)
        .groupBy(*aliased_columns(day="date(fetched_at)"))
        .count()
        .collect()
    )
    return sorted(
        day
        for day, count in response_counts
        if not DailyRun(warehouse, data_dir, day).has_finished(step, count)
    )
