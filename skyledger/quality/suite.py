"""Declarative data quality tests: not null, unique and accepted values, per model and column."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.conditions import LABELS
from skyledger.functions.expressions import (
    SqlExpr,
    any_of,
    comma_separated,
    literal,
    aliased_columns,
    value_if,
    struct,
)
from skyledger.marts.daily import DAILY
from skyledger.marts.extreme import EXTREME, SEVERITY_LEVELS
from skyledger.marts.profile import PROFILE
from skyledger.marts.staging import STAGING_VIEW, publish_staging
from skyledger.marts.weekly import WEEKLY
from skyledger.operators.combine import union_all
from skyledger.schemas import LONG, STRING, schema
from skyledger.sources.tables import TableLayout, Warehouse

log = logging.getLogger(__name__)

RESULTS = TableLayout(
    name="quality_results",
    schema=schema(
        model=STRING, test=STRING, column_names=STRING, failures=LONG, status=STRING
    ),
    order_by=("model", "test", "column_names"),
)


@dataclass(frozen=True)
class Check:
    """A data quality test. For row-level tests, ``finding`` evaluates to a string on failing rows, else null."""

    kind: str
    columns: tuple[str, ...]
    finding: SqlExpr | None = None


def not_null(column: str) -> Check:
    """Build a check that counts one failure per row where ``column`` is null."""
    return Check("not_null", (column,), value_if(f"{column} IS NULL", "'null'"))


def unique(*columns: str) -> Check:
    """Build a check that counts one failure per duplicated combination of values."""
    return Check("unique", columns)


def accepted_values(column: str, values: Sequence[str | int]) -> Check:
    """Build a check that counts one failure per distinct value not in ``values``; nulls pass."""
    is_invalid = f"{column} NOT IN ({comma_separated(map(literal, values))})"
    return Check(
        "accepted_values", (column,), value_if(is_invalid, f"string({column})")
    )


# Data quality tests, keyed by model name.
SUITE = {
    STAGING_VIEW: [
        not_null("city"),
        not_null("recorded_at"),
        not_null("weather_description"),
        accepted_values("weather_description", LABELS),
    ],
    DAILY.name: [
        unique("city", "record_date"),
        not_null("city"),
        not_null("record_date"),
        not_null("avg_temp_c"),
        not_null("hourly_records_count"),
    ],
    PROFILE.name: [
        unique("city", "country"),
        not_null("city"),
        not_null("country"),
        not_null("overall_avg_temp_c"),
    ],
    EXTREME.name: [
        not_null("city"),
        not_null("record_date"),
        not_null("severity_score"),
        not_null("severity_level"),
        accepted_values("severity_level", tuple(SEVERITY_LEVELS)),
    ],
    WEEKLY.name: [
        unique("city", "week_start_date"),
        not_null("city"),
        not_null("week_start_date"),
        not_null("avg_temp_c"),
    ],
}


@dataclass(frozen=True)
class SuiteOutcome:
    results: DataFrame
    failed_tests: int

    @property
    def passed(self) -> bool:
        return self.failed_tests == 0


def run_suite(
    models: Mapping[str, DataFrame], suite: Mapping[str, Sequence[Check]] = SUITE
) -> DataFrame:
    """Return one row per test with its failure count and status.

    All row-level tests share one scan of their model; each uniqueness test adds one aggregation.
    """
    findings = []
    for model, checks in suite.items():
        df = models[model]
        row_checks = {check: check.finding for check in checks if check.finding}
        # A placeholder row with null findings ensures that passing tests appear in the result.
        findings.append(
            _findings(
                df.sparkSession.sql("SELECT 1"),
                model,
                dict.fromkeys(checks, "string(NULL)"),
            )
        )
        if row_checks:
            findings.append(
                _findings(df.filter(_fails_any(row_checks)), model, row_checks)
            )
        for check in checks:
            if check not in row_checks:
                duplicates = (
                    df.groupBy(*check.columns)
                    .agg(*aliased_columns(occurrences="count(*)"))
                    .filter("occurrences > 1")
                )
                findings.append(_findings(duplicates, model, {check: "'repeated'"}))
    return (
        union_all(findings)
        .groupBy("model", "test", "column_names")
        .agg(
            *aliased_columns(
                failures="if(test = 'accepted_values', count(DISTINCT finding), count(finding))"
            )
        )
        .selectExpr("*", "if(failures = 0, 'pass', 'fail') AS status")
    )


def record_results(
    warehouse: Warehouse,
    raw: DataFrame,
    marts: Mapping[str, DataFrame],
    staged: DataFrame | None = None,
) -> SuiteOutcome:
    """Test the staging view over ``raw`` and the marts, publish the results, and log each one and a summary.

    Pass ``staged`` to reuse staging rows that have already been computed.
    """
    staged = publish_staging(raw, bulk=True) if staged is None else staged
    results = warehouse.publish(RESULTS, run_suite({STAGING_VIEW: staged, **marts}))
    result_rows = results.collect()
    for model, test, columns, failures, status in result_rows:
        level = logging.WARNING if failures else logging.INFO
        log.log(
            level,
            "%s: %s(%s) on %s, %d failures",
            status,
            test,
            columns,
            model,
            failures,
        )
    outcome = SuiteOutcome(
        results, failed_tests=sum(row.failures > 0 for row in result_rows)
    )
    suite_status = "passed" if outcome.passed else "failed"
    log.info(
        "Suite %s: %d of %d tests failed",
        suite_status,
        outcome.failed_tests,
        len(result_rows),
    )
    return outcome


def _fails_any(checks: Iterable[Check]) -> SqlExpr:
    return any_of(f"{check.finding} IS NOT NULL" for check in checks)


def _findings(
    df: DataFrame, model: str, findings: Mapping[Check, SqlExpr]
) -> DataFrame:
    """Explode each input row into one row per test."""
    test_structs = [
        struct(
            test=literal(check.kind),
            column_names=literal(",".join(check.columns)),
            finding=finding,
        )
        for check, finding in findings.items()
    ]
    return df.selectExpr(
        f"{literal(model)} AS model", f"inline(array({comma_separated(test_structs)}))"
    )
