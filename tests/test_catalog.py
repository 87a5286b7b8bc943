from skyledger.plans.queries import catalog_publish
from tests.support import assert_same_rows, run_reference_query


def test_published_models_are_readable_from_new_session_and_match_data_dictionary(
    spark, odd_dir
):
    first_result = catalog_publish(spark, odd_dir).toArrow()
    assert_same_rows(catalog_publish(spark, odd_dir).toArrow(), first_result)

    data_dictionary = first_result.to_pandas().sort_values("ordinal")
    for (model, qualified_name), columns in data_dictionary.groupby(
        ["model", "qualified_name"]
    ):
        expected = run_reference_query(model, odd_dir)
        assert_same_rows(
            spark.newSession()
            .table(qualified_name)
            .select(*columns["column_name"])
            .toArrow(),
            expected,
        )
        assert set(columns["row_count"]) == {expected.num_rows}
        assert columns["null_count"].tolist() == [
            column.null_count for column in expected.columns
        ]
        assert columns["column_description"].is_unique

    assert data_dictionary["model_description"].nunique() == 5
    assert set(
        data_dictionary[["model", "layer", "object_type", "built_from"]].itertuples(
            index=False
        )
    ) == {
        ("staged_readings", "staging", "view", "raw_weather"),
        ("daily_summary", "marts", "table", "staged_readings"),
        *[
            (mart, "marts", "table", "daily_summary")
            for mart in ("city_profile", "extreme_days", "weekly_trends")
        ],
    }
