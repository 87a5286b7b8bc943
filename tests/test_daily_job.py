"""Tests for the daily job's step order, retries and restarts."""

from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest

from skyledger.marts.catalog import MARTS
from skyledger.plans import daily_job
from skyledger.plans.daily_job import DailyRun
from skyledger.plans.queries import daily_run_restart
from skyledger.plans.rebuild import transform
from skyledger.sources.inputs import read_raw
from skyledger.sources.stores import RAW, import_raw
from tests.support import (
    CITIES,
    assert_files_sorted,
    assert_same_rows,
    run_reference_query,
    append_input_file,
    payload,
    make_response,
    make_raw_row,
    write_input_tables,
)

ACTIONS = [
    "quarantine_rejected",
    "insert_into_audit",
    "append_to_raw",
    "transform",
    "record_results",
]


@pytest.fixture
def steps(monkeypatch):
    """Replace the steps with stubs that record their calls and fail the number of times set in ``failures``."""
    stub_state = SimpleNamespace(calls=[], failures=Counter(), pauses=[])

    def make_stub(name: str):
        def stub(*_args, **_kwargs):
            stub_state.calls.append(name)
            if stub_state.failures[name]:
                stub_state.failures[name] -= 1
                raise OSError(f"{name} broke")
            return SimpleNamespace(failed_tests=2) if name == "record_results" else None

        return stub

    for name in ACTIONS:
        monkeypatch.setattr(daily_job, name, make_stub(name))
    monkeypatch.setattr(daily_job, "stored_marts", lambda _warehouse: {})
    monkeypatch.setattr(
        daily_job, "time", SimpleNamespace(sleep=stub_state.pauses.append)
    )
    return stub_state


@pytest.fixture
def new_run(warehouse, tmp_path):
    warehouse[RAW].prepare()
    data_dir = write_input_tables(tmp_path)
    return lambda: DailyRun(
        warehouse, data_dir, date(2025, 3, 1), retry_pause_seconds=7
    )


def test_steps_run_in_order_and_rerun_is_noop(steps, new_run):
    assert new_run().failed_tests() is None
    new_run().execute()
    new_run().execute()
    assert steps.calls == ACTIONS
    assert new_run().failed_tests() == 2


def test_new_response_before_restart_reruns_all_steps(steps, new_run, tmp_path):
    new_run().execute(stop_after="audit")
    append_input_file(tmp_path, "api_responses", [make_response(1, payload([]))])
    new_run().execute()
    assert steps.calls == ACTIONS[:2] + ACTIONS


def test_failed_step_is_retried_twice_with_delay(steps, new_run):
    steps.failures["append_to_raw"] = 2
    new_run().execute()
    assert steps.calls == [*ACTIONS[:2], *["append_to_raw"] * 3, *ACTIONS[3:]]
    assert steps.pauses == [7, 7]


def test_exhausted_retries_abort_run_and_restart_resumes_at_failed_step(steps, new_run):
    steps.failures["append_to_raw"] = 3
    with pytest.raises(OSError, match="append_to_raw broke"):
        new_run().execute()
    assert "transform" not in steps.calls

    steps.calls.clear()
    new_run().execute()
    assert steps.calls == ACTIONS[2:]


def test_restart_between_store_writes_does_not_lose_or_duplicate_rows(spark, tmp_path):
    responses = [
        make_response(
            1, payload(["2025-02-28T10:00", "2025-03-01T10:00"], temperature_c=[36, 20])
        ),
        make_response(2, None, http_status=500),
        make_response(
            3,
            payload(["2025-03-01T10:00", "2025-03-02T10:00"], temperature_c=[37, 38]),
            "2025-03-02 06:00",
        ),
        make_response(
            4, payload(["2025-03-02T10:00"] * 2), "2025-03-02 23:59:59.5", city="Brem"
        ),
    ]
    existing_rows = [
        make_raw_row("2025-02-27"),
        make_raw_row("2025-02-27"),
        make_raw_row(None),
    ]
    data_dir = write_input_tables(
        tmp_path, cities=CITIES, api_responses=responses, raw_weather=existing_rows
    )

    run_log = sorted(map(tuple, daily_run_restart(spark, data_dir).collect()))

    assert run_log == [
        (date(2025, 3, 1), 1, 1, 2, 5, 3, 1),
        (date(2025, 3, 2), 2, 0, 4, 9, 5, 3),
    ]


def test_incremental_run_matches_full_run_and_keeps_files_sorted(
    spark, warehouse, odd_dir
):
    import_raw(warehouse, read_raw(spark, odd_dir))
    transform(warehouse)
    run = DailyRun(warehouse, odd_dir, incremental=True, retries=0)
    run.execute()
    assert_same_rows(
        run.city_report().toArrow(), run_reference_query("daily_run", odd_dir)
    )
    for layout in (RAW, *MARTS):
        assert_files_sorted(warehouse[layout])
