from decimal import Decimal

import pyarrow.compute as pc
import pytest

from skyledger.plans.ingest import insert_into_audit
from skyledger.plans.queries import audit_insert_ignore
from skyledger.schemas import HOUR_KEY
from skyledger.sources.responses import accepted_readings, validate_responses
from skyledger.sources.stores import AUDIT, import_audit
from skyledger.sql_definitions import standalone_sql
from tests.support import (
    CITIES,
    assert_same_rows,
    at,
    bag,
    make_input_df,
    payload,
    make_response,
    run_duckdb_sql,
    values,
    write_input_tables,
)

HOURS = ["2025-02-01T00:00", "2025-02-01T01:00", "2025-02-01T02:00"]

# Imported audit rows with duplicate keys: four rows for the first hour and two for the second.
AUDIT_ROWS_WITH_DUPLICATES = [
    {
        "id": row_id,
        "city": "Alba",
        "country": "North",
        "recorded_at": at(hour),
        "ingested_at": at(ingested_at),
    }
    for row_id, hour, ingested_at in [
        (1, HOURS[0], None),
        (2, HOURS[0], "2025-02-03"),
        (4, HOURS[0], "2025-02-02"),
        (3, HOURS[0], "2025-02-02"),
        (9, HOURS[1], None),
        (8, HOURS[1], None),
    ]
]


def test_preserves_existing_rows_and_inserts_earliest_reading_per_new_hour_with_higher_id(
    spark, odd_dir
):
    audit_table = audit_insert_ignore(spark, odd_dir).toArrow()
    existing_rows, inserted_rows = (
        audit_table.filter(pc.field("inserted") == flag).drop_columns("inserted")
        for flag in (False, True)
    )

    new_hours_sql = f"FROM ({standalone_sql('landed_first_writes')}) ANTI JOIN audit_weather USING (city, recorded_at)"
    assert_same_rows(existing_rows, run_duckdb_sql("FROM audit_weather", odd_dir))
    assert_same_rows(
        inserted_rows.drop_columns("id"), run_duckdb_sql(new_hours_sql, odd_dir)
    )
    assert len(inserted_rows["id"].unique()) == inserted_rows.num_rows
    assert pc.min(inserted_rows["id"]).as_py() > pc.max(existing_rows["id"]).as_py()


def test_later_loads_do_not_update_rows_or_reuse_ids(spark, warehouse, cities):
    def load_reading(load_id: str, recorded_at: str, temperature: float) -> None:
        responses_df = make_input_df(
            spark,
            "api_responses",
            [make_response(1, payload([recorded_at], temperature_c=[temperature]))],
        )
        insert_into_audit(
            warehouse,
            accepted_readings(validate_responses(responses_df, cities)),
            load_id,
        )

    load_reading("first", "2025-02-01T00:00", 21.125)
    rows_before = bag(warehouse[AUDIT].read())
    load_reading("resent", "2025-02-01T00:00", 30.0)
    assert bag(warehouse[AUDIT].read()) == rows_before

    load_reading("other-month", "2024-06-01T00:00", -1.005)
    (first_id, first_temperature), (second_id, second_temperature) = values(
        warehouse[AUDIT].read(), "id", "temperature_c"
    )
    assert first_id < second_id
    assert (first_temperature, second_temperature) == (
        Decimal("21.13"),
        Decimal("-1.01"),
    )

    with pytest.raises(ValueError, match="has taken loads"):
        import_audit(warehouse, make_input_df(spark, "audit_weather", []))


def test_deduplicates_hours_by_earliest_ingestion_then_lowest_id(spark, tmp_path):
    responses = [make_response(1, payload(HOURS))]
    data_dir = write_input_tables(
        tmp_path,
        cities=CITIES,
        audit_weather=AUDIT_ROWS_WITH_DUPLICATES,
        api_responses=responses,
    )

    *existing_rows, (new_id, inserted) = values(
        audit_insert_ignore(spark, data_dir), "id", "inserted"
    )

    assert existing_rows == [(3, False), (8, False)]
    assert inserted and new_id > 9


def test_imported_duplicates_remain_in_audit_table(spark, warehouse, cities):
    import_audit(
        warehouse, make_input_df(spark, "audit_weather", AUDIT_ROWS_WITH_DUPLICATES)
    )
    responses_df = make_input_df(
        spark, "api_responses", [make_response(1, payload(HOURS))]
    )
    insert_into_audit(
        warehouse, accepted_readings(validate_responses(responses_df, cities)), "landed"
    )

    assert values(warehouse[AUDIT].read().groupBy(*HOUR_KEY).count(), "count") == [
        1,
        2,
        4,
    ]
