"""Model tests: holdout accuracy, absence of data leakage, and agreement with dense linear algebra solutions."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from skyledger.models.country_index import _solve_country
from skyledger.models.clusters import CLIMATE_COLUMNS
from skyledger.models.outliers import MEASURES
from skyledger.models.queries import SPLIT_DATE
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    at,
    run_reference_query,
    run_queries,
    make_raw_series,
    make_raw_row,
    write_input_tables,
)

DAY_KEY_COLUMNS = ["city", "country", "record_date"]
CHANGED_FROM = date(2025, 2, 22)

PREDICTION_COLUMN_BY_MODEL = {
    "next_day_temperature_model": "predicted_temp_c",
    "next_day_extreme_model": "probability",
}
OUTLOOK_QUERY = "next_day_outlook"
QUERIES_BY_DATASET = {
    "sample": [
        *PREDICTION_COLUMN_BY_MODEL,
        "unknown_condition_model",
        "climate_clusters",
        "unusual_day_scores",
    ],
    "learnable": [
        *PREDICTION_COLUMN_BY_MODEL,
        "unknown_condition_model",
        "climate_clusters",
    ],
    "odd": [
        *PREDICTION_COLUMN_BY_MODEL,
        "unknown_condition_model",
        "unusual_day_scores",
        "country_temperature_index",
        OUTLOOK_QUERY,
    ],
    "until_split": [OUTLOOK_QUERY],
    "other_future": list(PREDICTION_COLUMN_BY_MODEL),
    "other_codes": ["unknown_condition_model"],
    "no_past": [
        *PREDICTION_COLUMN_BY_MODEL,
        "unknown_condition_model",
        "climate_clusters",
    ],
}


def make_learnable_weather() -> list[dict]:
    """Generate readings for cities in four climates, with mean-reverting temperatures and rain-dependent codes."""
    rng = random.Random(6)
    rows = [make_raw_row(None), make_raw_row("2025-02-01", city=None)]
    faults = [
        {"temperature_c": float("nan")},
        {"temperature_c": 90.0},
        {"humidity_pct": None},
        {"weather_code": 85},
    ]
    for city_index, (mean_temp, humidity, wind) in enumerate(
        [(6, 60, 30), (20, 40, 10), (24, 75, 20), (37, 20, 5)] * 8
    ):
        anomaly = 0.0
        for day in rng.choice([range(34), [*range(9), *range(11, 34)]]):
            anomaly = 0.4 * anomaly + rng.gauss(0, 2)
            for hour in (6, 18):
                rain = rng.choice((0.0, 0.0, humidity / 20))
                metrics = {
                    "temperature_c": mean_temp + anomaly,
                    "humidity_pct": humidity,
                    "wind_speed_kmh": wind,
                }
                metrics |= {
                    "precipitation_mm": rain,
                    "weather_code": 61 if rain else rng.choice((0, 0, 0, 2)),
                }
                metrics |= rng.choice(faults) if rng.random() < 0.02 else {}
                rows.append(
                    make_raw_row(
                        at("2025-01-27", 24 * day + hour),
                        city=f"City {city_index}",
                        **metrics,
                    )
                )
    return rows + rng.sample(rows, 50)


@pytest.fixture(scope="module")
def folders(tmp_path_factory, sample_dir, odd_dir):
    def override_rows_since(since: date, **overrides) -> list[dict]:
        rows = make_edge_case_tables()["raw_weather"]
        return [
            (
                {**row, **overrides}
                if row["recorded_at"] and row["recorded_at"] >= at(since)
                else row
            )
            for row in rows
        ]

    temperatures = {"A": [20.0, 24.0], "B": [20.0, 24.0], "C": [5.0, 3.0]}
    datasets = {
        "learnable": make_learnable_weather(),
        "until_split": [
            row
            for row in make_learnable_weather()
            if (row["recorded_at"] or at(date.min)) < at(SPLIT_DATE)
        ],
        "other_future": override_rows_since(
            CHANGED_FROM, temperature_c=45.0, precipitation_mm=30.0
        ),
        "other_codes": override_rows_since(SPLIT_DATE, weather_code=95),
        "no_past": [
            {**row, "city": city}
            for city, daily_temps in temperatures.items()
            for row in make_raw_series("2025-02-20", 24, temperature_c=daily_temps)
        ],
    }
    generated_dirs = {
        name: write_input_tables(tmp_path_factory.mktemp(name), raw_weather=rows)
        for name, rows in datasets.items()
    }
    return {"sample": sample_dir, "odd": odd_dir, **generated_dirs}


@pytest.fixture(scope="module")
def result(spark, folders):
    futures = run_queries(
        spark,
        [
            (name, folders[tables])
            for tables, names in QUERIES_BY_DATASET.items()
            for name in names
        ],
    )
    return lambda name, tables: futures[name, folders[tables]].result().to_pandas()


@pytest.fixture(scope="module")
def defined(folders):
    return lambda name, tables: run_reference_query(name, folders[tables]).to_pandas()


def join_previous_day(daily: pd.DataFrame, column: str) -> pd.DataFrame:
    previous = daily[DAY_KEY_COLUMNS].assign(
        record_date=daily.record_date + timedelta(days=1), previous=daily[column]
    )
    return (
        daily[[*DAY_KEY_COLUMNS, column]]
        .merge(previous, on=DAY_KEY_COLUMNS)
        .sort_values(DAY_KEY_COLUMNS)
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_temperature_model_covers_every_holdout_day_with_a_previous_day(
    result, defined, tables
):
    day_pairs = join_previous_day(
        defined("daily_summary", tables).dropna(subset="avg_temp_c"), "avg_temp_c"
    )
    predictions = result("next_day_temperature_model", tables).sort_values(
        DAY_KEY_COLUMNS
    )
    assert (
        predictions.iloc[:, :5].values.tolist()
        == day_pairs[day_pairs.record_date >= SPLIT_DATE].values.tolist()
    )
    assert np.isfinite(predictions.predicted_temp_c).all()


@pytest.mark.parametrize("tables", ["sample", "learnable"])
def test_temperature_model_beats_persistence_baseline(result, tables):
    predictions = result("next_day_temperature_model", tables)
    mae = (
        predictions[["predicted_temp_c", "previous_temp_c"]]
        .sub(predictions.actual_temp_c, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_temp_c <= 0.99 * mae.previous_temp_c


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_extreme_model_covers_every_holdout_day_with_a_previous_day(
    result, defined, tables
):
    daily = defined("daily_summary", tables).merge(
        defined("extreme_days", tables)[[*DAY_KEY_COLUMNS, "severity_score"]], "left"
    )
    day_pairs = join_previous_day(
        daily.assign(is_extreme=daily.severity_score.notna()), "is_extreme"
    )
    predictions = result("next_day_extreme_model", tables).sort_values(DAY_KEY_COLUMNS)
    assert (
        predictions.iloc[:, :5].values.tolist()
        == day_pairs[day_pairs.record_date >= SPLIT_DATE].values.tolist()
    )
    assert np.allclose(
        predictions.base_rate,
        day_pairs[day_pairs.record_date < SPLIT_DATE].is_extreme.mean(),
    )
    assert predictions.probability.between(0, 1).all()


@pytest.mark.parametrize("tables", ["sample", "learnable"])
def test_extreme_model_beats_base_rate(result, tables):
    predictions = result("next_day_extreme_model", tables)
    brier_scores = (
        predictions[["probability", "base_rate"]].sub(predictions.is_extreme, axis=0)
        ** 2
    ).mean()
    assert brier_scores.probability <= 0.8 * brier_scores.base_rate


@pytest.mark.parametrize(("name", "forecast"), PREDICTION_COLUMN_BY_MODEL.items())
def test_forecasts_do_not_leak_same_day_or_future_data(result, name, forecast):
    joined = result(name, "odd").merge(result(name, "other_future"), on=DAY_KEY_COLUMNS)
    is_unchanged = np.isclose(joined[f"{forecast}_x"], joined[f"{forecast}_y"])
    assert (joined.record_date == CHANGED_FROM).any()
    assert is_unchanged[joined.record_date <= CHANGED_FROM].all()
    assert not is_unchanged[joined.record_date > CHANGED_FROM].any()


@pytest.mark.parametrize("tables", ["sample", "learnable"])
def test_condition_model_labels_all_non_training_rows_and_beats_majority_class(
    result, defined, tables
):
    staged = defined("staged_readings", tables)
    predictions = result("unknown_condition_model", tables)
    train_labels = staged[
        (staged.record_date < SPLIT_DATE) & (staged.weather_description != "Unknown")
    ].weather_description
    true_labels, predicted_labels = (
        predictions[predictions.weather_description != "Unknown"].iloc[:, 2:].values.T
    )
    assert len(predictions) == len(staged) - len(train_labels)
    assert set(predictions.predicted_description) <= set(train_labels)
    assert (predicted_labels == true_labels).mean() >= (
        train_labels.mode()[0] == true_labels
    ).mean() + 0.1


def test_predicted_labels_do_not_depend_on_holdout_weather_codes(result):
    original, recoded = (
        result("unknown_condition_model", tables) for tables in ("odd", "other_codes")
    )
    assert (
        len(
            original.merge(recoded, on=["city", "recorded_at", "predicted_description"])
        )
        == len(original)
        > 0
    )


def test_models_fall_back_without_training_data(result):
    assert sorted(result("next_day_temperature_model", "no_past").predicted_temp_c) == [
        5.0,
        20.0,
        20.0,
    ]
    assert list(result("next_day_extreme_model", "no_past").probability) == [0.0] * 3
    assert (
        list(result("unknown_condition_model", "no_past").predicted_description)
        == [None] * 6
    )


@pytest.mark.parametrize("tables", ["sample", "learnable"])
def test_kmeans_converges_to_compact_clusters(result, defined, tables):
    profiles = defined("city_profile", tables).dropna(subset=list(CLIMATE_COLUMNS))
    clustered = profiles.merge(
        result("climate_clusters", tables), "outer", validate="1:1"
    )
    points = clustered[list(CLIMATE_COLUMNS)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [
            points[clustered.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert np.allclose(
        clustered.distance, distances[np.arange(len(clustered)), clustered.cluster_id]
    )
    assert (distances.argmin(axis=1) == clustered.cluster_id).mean() >= 0.95
    assert (clustered.distance**2).sum() <= 0.6 * (points**2).sum()


def test_each_distinct_profile_gets_its_own_cluster_when_fewer_than_k(result):
    clustered = result("climate_clusters", "no_past")
    assert dict(zip(clustered.city, clustered.cluster_id)) == {"A": 1, "B": 1, "C": 0}
    assert np.allclose(clustered.distance, 0)


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_unusual_day_scores_match_squared_mahalanobis_distance(result, defined, tables):
    daily = defined("daily_summary", tables).dropna(subset=list(MEASURES))
    scored = daily.merge(result("unusual_day_scores", tables), "outer", validate="1:1")
    assert scored.score.notna().any()
    for _, city_rows in scored.groupby(["city", "country"]):
        points = city_rows[list(MEASURES)]
        assert (city_rows.day_count == len(city_rows)).all()
        if (
            len(city_rows) < 30
            or points.nunique().min() == 1
            or np.linalg.det(points.corr()) < 1e-6
        ):
            assert city_rows[["score", "is_unusual"]].isna().all(axis=None)
        else:
            centred = (points - points.mean()).to_numpy()
            assert np.allclose(
                city_rows.score,
                (centred @ np.linalg.inv(points.cov()) * centred).sum(axis=1),
            )
            assert list(city_rows.is_unusual) == list(city_rows.score > 18.47)


def test_country_index_matches_dense_least_squares_solution(result, defined):
    daily = defined("daily_summary", "odd").dropna(subset="avg_temp_c")
    actual = result("country_temperature_index", "odd")
    assert set(actual.country) == set(daily.country)
    for country, rows in daily.groupby("country"):
        city_dummies = pd.get_dummies(rows.city).to_numpy(float)
        date_dummies = pd.get_dummies(rows.record_date).to_numpy(float)
        date_count = date_dummies.shape[1]
        design_matrix = np.block(
            [
                [date_dummies, city_dummies],
                [np.eye(date_count), np.zeros((date_count, city_dummies.shape[1]))],
            ]
        )
        date_effects = np.linalg.lstsq(
            design_matrix, np.append(rows.avg_temp_c, np.zeros(date_count))
        )[0][:date_count]
        country_index = actual[actual.country == country].sort_values("record_date")
        assert np.allclose(country_index.index_c, date_effects, atol=1e-4)
        daily_stats = rows.groupby("record_date").avg_temp_c.agg([len, "mean"])
        assert np.allclose(country_index[["city_count", "plain_mean_c"]], daily_stats)


def test_outlook_covers_day_after_latest_date_per_city(result, defined):
    latest_days = (
        defined("daily_summary", "odd")
        .sort_values(DAY_KEY_COLUMNS)
        .groupby(DAY_KEY_COLUMNS[:2])
        .tail(1)
    )
    outlook = result(OUTLOOK_QUERY, "odd").sort_values(DAY_KEY_COLUMNS)
    expected_keys = latest_days[DAY_KEY_COLUMNS].assign(
        record_date=latest_days.record_date + timedelta(days=1)
    )
    assert outlook[DAY_KEY_COLUMNS].values.tolist() == expected_keys.values.tolist()
    assert (
        np.isfinite(outlook.predicted_temp_c).tolist()
        == latest_days.avg_temp_c.notna().tolist()
    )
    assert outlook.extreme_probability.between(0, 1).all()


def test_outlook_for_split_date_matches_holdout_forecasts(result):
    outlook = (
        result(OUTLOOK_QUERY, "until_split")
        .rename(columns={"extreme_probability": "probability"})
        .sort_values(DAY_KEY_COLUMNS)
    )
    for name, column in PREDICTION_COLUMN_BY_MODEL.items():
        holdout = result(name, "learnable").sort_values(DAY_KEY_COLUMNS)
        expected = holdout[holdout.record_date == SPLIT_DATE]
        assert (
            outlook[DAY_KEY_COLUMNS].values.tolist()
            == expected[DAY_KEY_COLUMNS].values.tolist()
        )
        assert np.allclose(outlook[column], expected[column])


def test_country_index_raises_when_solver_does_not_converge():
    dates = pd.DataFrame(
        {"country": "North", "day": [0, 1], "city_count": 1, "pull": [1.0, np.nan]}
    )
    with pytest.raises(ArithmeticError, match="North does not converge"):
        _solve_country(
            dates, pd.DataFrame({"row_day": [0], "column_day": [0], "value": [0.5]})
        )
