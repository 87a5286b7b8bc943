"""Tests for date filtering of landed responses during a backfill. All payloads are synthetic."""

from datetime import date

import pytest

from skyledger.plans.backfill import backfill
from skyledger.plans.ingest import QUARANTINE
from skyledger.sources.responses import filter_by_date_range
from tests.support import at, make_input_df, payload, make_response, values


@pytest.mark.parametrize(
    ("first", "last"),
    [
        (date(2021, 12, 25), date(2023, 2, 3)),
        (date(2022, 3, 10), date(2022, 3, 10)),
        (date.min, date(2021, 1, 31)),
    ],
)
def test_date_filter_covers_range_with_at_most_nine_extra_days_per_side(
    spark, first, last
):
    days = [at("2021-01-01", 24 * day_offset).date() for day_offset in range(3 * 365)]
    responses_df = make_input_df(
        spark,
        "api_responses",
        [make_response(day.toordinal(), payload([f"{day}T00:00"])) for day in days],
    )

    matched_ids = set(
        values(filter_by_date_range(responses_df, first, last), "response_id")
    )

    assert {day.toordinal() for day in days if first <= day <= last} <= matched_ids
    assert (
        first.toordinal() - 9
        <= min(matched_ids)
        <= max(matched_ids)
        <= last.toordinal() + 9
    )


def test_loads_unrequested_and_escaped_timestamps_and_skips_out_of_range_failures(
    spark, warehouse, cities
):
    date_range = {"start_date": date(2024, 10, 1), "end_date": date(2024, 10, 5)}
    responses = [
        make_response(1, payload(["2024-10-01T00:00"])),
        make_response(2, payload(["2024-10-02T00:00"]).replace("2024", "\\u0032024")),
        make_response(3, None, http_status=500, **date_range),
        make_response(4, None, http_status=500),
    ]

    daily_df = backfill(
        warehouse,
        make_input_df(spark, "api_responses", responses),
        cities,
        **date_range,
    )

    assert values(daily_df, "record_date") == [date(2024, 10, 1), date(2024, 10, 2)]
    assert values(warehouse[QUARANTINE].read(), "response_id") == [3]
