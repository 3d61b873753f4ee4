import random
import shutil
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressionModel

from millrace.plans import air_features, air_features_sql, air_models, air_reports
from tests.comparing import to_records, run_sql, to_sorted_tuples
from tests.inputs import InputTables

NUM_DAYS = 70
NUM_STATIONS = 24


def start_of_day(day):
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days=day)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Synthetic PM2.5 data, higher on weekdays and lower in wind and rain. Station 0's last forecast lacks lead 3."""
    rng = random.Random(1)
    readings, forecasts = [], []
    for station in map(str, range(NUM_STATIONS)):
        for day in range(NUM_DAYS + 7):
            wind = rng.uniform(3, 25)
            rain = rng.random() < 0.3
            if day < NUM_DAYS:
                pm2_5 = (
                    25
                    - 0.5 * wind
                    - 3 * rain
                    - 4 * (start_of_day(day).weekday() >= 5)
                    + rng.gauss(0, 0.4)
                )
                readings.append(
                    (station, start_of_day(day), round(pm2_5, 2), start_of_day(day + 1))
                )
            for lead in range(1, 8):
                if 0 <= day - lead < NUM_DAYS and (station, day - lead, lead) != (
                    "0",
                    NUM_DAYS - 1,
                    3,
                ):
                    weather = (
                        rng.randrange(200) / 10,
                        float(rain),
                        round(wind + rng.uniform(-lead, lead) / 4, 1),
                        0.0,
                    )
                    issued_at = start_of_day(day - lead)
                    forecasts.append(
                        (
                            station,
                            start_of_day(day),
                            issued_at,
                            lead,
                            *weather,
                            issued_at + timedelta(days=1),
                        )
                    )
    inputs = InputTables(tmp_path_factory.mktemp("planted-air"))
    inputs.add("air_observations", readings)
    return inputs.add("weather_forecasts", forecasts)


@pytest.fixture(scope="module")
def trained(spark, planted_dir, tmp_path_factory):
    """Train models on both feature sets and return the model directory and the scores by feature set."""
    model_dir = str(tmp_path_factory.mktemp("air-models"))
    scores = to_records(air_models.air_train_models(spark, planted_dir, model_dir))
    return model_dir, {row["feature_set"]: row for row in scores}


def test_weekend_model_beats_weather_model_and_both_beat_persistence_baseline(trained):
    _, scores = trained
    assert scores["v2"]["mae"] < scores["v1"]["mae"] < scores["v1"]["baseline_mae"]
    assert (scores["v1"]["alias"], scores["v2"]["alias"]) == ("champion", "challenger")
    for feature_set, row in scores.items():
        assert len(row["importances"]) == len(air_models.FEATURE_SETS[feature_set])
        assert min(row["importances"]) >= 0 and sum(
            row["importances"]
        ) == pytest.approx(1)


def test_scores_match_saved_model_on_holdout_set(planted_dir, trained):
    model_dir, scores = trained
    rows = to_records(run_sql(air_features_sql.TRAINING_SET, planted_dir))
    test_rows = [row for row in rows if row["is_test"]]
    model = GBTRegressionModel.load(f"{model_dir}/models/v2")
    assert (model.getNumTrees, model.getMaxDepth()) == (20, 5)
    features = air_models.FEATURE_SETS["v2"]
    errors = [
        model.predict(Vectors.dense([row[name] for name in features])) - row["pm2_5"]
        for row in test_rows
    ]
    mean = sum(row["pm2_5"] for row in test_rows) / len(test_rows)
    v2_scores = scores["v2"]
    assert (v2_scores["train_rows"], v2_scores["test_rows"]) == (
        len(rows) - len(test_rows),
        len(test_rows),
    )
    assert v2_scores["test_start"] == min(row["day"] for row in test_rows)
    assert v2_scores["mae"] == pytest.approx(sum(map(abs, errors)) / len(test_rows))
    assert v2_scores["r2"] == pytest.approx(
        1
        - sum(e * e for e in errors)
        / sum((row["pm2_5"] - mean) ** 2 for row in test_rows)
    )


def test_forecast_skips_incomplete_stations_and_overwrites_only_its_run_date(
    spark, planted_dir, trained, output_dir
):
    model_dir, _ = trained
    backtest = to_records(
        air_models.air_backtest(spark, planted_dir, model_dir, output_dir, days=12)
    )
    assert len(backtest) == (12 * NUM_STATIONS - 1) * 7 * 2
    total_error = {
        v: sum(row["abs_error"] or 0 for row in backtest if row["model_version"] == v)
        for v in ("v1", "v2")
    }
    assert total_error["v2"] < total_error["v1"]
    predictions_before = to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/air_predictions.parquet")
    )

    latest_df = air_models.air_batch_forecast(spark, planted_dir, model_dir, output_dir)
    as_of = start_of_day(NUM_DAYS - 1).date()
    assert set(to_sorted_tuples(latest_df, "location_id", "as_of")) == {
        (str(station), as_of) for station in range(1, NUM_STATIONS)
    }
    assert to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/incomplete/run={as_of}_{as_of}")
    ) == [("0", as_of, [3])]
    assert (
        to_sorted_tuples(spark.read.parquet(f"{output_dir}/air_predictions.parquet"))
        == predictions_before
    )


def test_rerun_without_complete_stations_leaves_no_stale_predictions(
    spark, inputs, trained, output_dir
):
    forecasts = [
        (
            "a",
            start_of_day(lead),
            start_of_day(0),
            lead,
            5.0,
            0.0,
            9.0,
            0.0,
            start_of_day(1),
        )
        for lead in air_features.LEADS
    ]
    weather_df = air_features.air_daily_weather(
        spark, inputs.add("weather_forecasts", forecasts)
    )
    assert (
        air_models.forecast(weather_df, trained[0], output_dir, as_of=None).count()
        == 14
    )
    assert (
        air_models.forecast(
            weather_df.filter(weather_df.lead_days < 7),
            trained[0],
            output_dir,
            as_of=None,
        ).count()
        == 0
    )


def test_promotion_swaps_aliases_in_all_reports(spark, planted_dir, output_dir):
    rows = to_sorted_tuples(
        air_models.air_model_promotion(spark, planted_dir, output_dir)
    )
    before, after = (
        {row[1:3]: row[3:] for row in rows if row[0] == stage}
        for stage in ("before", "after")
    )
    assert len(rows) == 2 * 2 * 7
    for lead in air_features.LEADS:
        (v1, days, v1_mae, winner), (v2, _, v2_mae, _) = (
            before["champion", lead],
            before["challenger", lead],
        )
        assert (v1, v2, days, winner) == (
            "v1",
            "v2",
            30 * NUM_STATIONS,
            "challenger",
        ) and v2_mae < v1_mae
        assert after["champion", lead] == ("v2", days, v2_mae, "champion")
        assert after["challenger", lead] == ("v1", days, v1_mae, "champion")

    served_models = [
        tuple(row)
        for row in air_reports.list_served_models(spark, output_dir).collect()
    ]
    assert served_models == [("champion", "v2", "v2"), ("challenger", "v1", "v1")]
    shutil.copytree(
        f"{planted_dir}/air_observations.parquet",
        f"{output_dir}/air_observations.parquet",
    )
    for report in (air_reports.air_latest_forecast, air_reports.air_hindcast):
        assert set(
            to_sorted_tuples(report(spark, output_dir), "alias", "model_version")
        ) == {entry[:2] for entry in served_models}
    assert set(
        to_sorted_tuples(
            air_reports.air_champion_challenger(spark, output_dir), "lower_error"
        )
    ) == {("champion",)}


def test_backtest_with_training_rolls_up_once_and_matches_pretrained_models(
    spark, planted_dir, trained, monkeypatch
):
    expected = to_sorted_tuples(
        air_models.air_backtest(spark, planted_dir, trained[0], days=3)
    )
    roll_up_calls = []
    original_roll_up = air_features.roll_up_forecasts
    monkeypatch.setattr(
        air_features,
        "roll_up_forecasts",
        lambda df: roll_up_calls.append(df) or original_roll_up(df),
    )
    actual = to_sorted_tuples(air_models.air_backtest(spark, planted_dir, days=3))
    assert len(roll_up_calls) == 1
    # The fitted trees vary slightly with input partitioning, so compare predictions with a tolerance.
    assert [(*row[:5], row[6]) for row in actual] == [
        (*row[:5], row[6]) for row in expected
    ]
    assert (
        sum(
            abs(row[5] - expected_row[5]) for row, expected_row in zip(actual, expected)
        )
        / len(actual)
        < 0.5
    )


def test_forecast_with_preloaded_models_does_not_require_model_dir(
    spark, planted_dir, trained, tmp_path, output_dir
):
    models = air_models.load_served_models(spark, trained[0])
    weather_df = air_features.daily_features(spark, planted_dir)
    expected = to_sorted_tuples(
        air_models.forecast(weather_df, trained[0], output_dir, as_of=None)
    )
    assert (
        to_sorted_tuples(
            air_models.forecast(
                weather_df, str(tmp_path / "none"), output_dir, None, models=models
            )
        )
        == expected
    )


def test_forecast_and_promotion_raise_without_served_models(
    spark, planted_dir, tmp_path
):
    with pytest.raises(RuntimeError, match="No model is served"):
        air_models.air_batch_forecast(spark, planted_dir, model_dir=str(tmp_path))
    with pytest.raises(ValueError, match="no challenger"):
        air_models.promote_challenger(spark, str(tmp_path))


def test_promotion_swaps_aliases_and_retraining_preserves_them(
    spark, planted_dir, trained, tmp_path
):
    model_dir = str(shutil.copytree(trained[0], tmp_path / "models"))

    def get_served_versions():
        return {
            alias: entry.version
            for alias, entry in air_models.served_models(spark, model_dir).items()
        }

    air_models.promote_challenger(spark, model_dir)
    assert get_served_versions() == {"champion": "v2", "challenger": "v1"}
    air_models.air_train_models(spark, planted_dir, model_dir, feature_sets=["v2"])
    assert get_served_versions() == {"champion": "v3", "challenger": "v1"}


def test_daily_cycle_uses_only_data_available_on_each_run_date(
    spark, planted_dir, inputs, output_dir
):
    shutil.copytree(planted_dir, inputs.dir)
    # A new station's first forecast arrives one day late, in the same batch as its second.
    late_forecasts = [
        (
            "new",
            start_of_day(issue_day + lead),
            start_of_day(issue_day),
            lead,
            5.0,
            0.0,
            9.0,
            0.0,
            start_of_day(NUM_DAYS),
        )
        for issue_day in (NUM_DAYS - 2, NUM_DAYS - 1)
        for lead in air_features.LEADS
    ]
    rows = to_sorted_tuples(
        air_models.air_daily_cycle(
            spark, inputs.add("weather_forecasts", late_forecasts), output_dir, trees=2
        )
    )

    base_stations = set(map(str, range(NUM_STATIONS)))
    for day, stations in [
        (NUM_DAYS - 3, base_stations),
        (NUM_DAYS - 2, base_stations),
        (NUM_DAYS - 1, base_stations - {"0"} | {"new"}),
    ]:
        assert {
            station for station, as_of, *_ in rows if as_of == start_of_day(day).date()
        } == stations
    assert len(rows) == 3 * NUM_STATIONS * 7 * 2
    assert all(
        (measured is None) == (day >= start_of_day(NUM_DAYS).date())
        for *_, day, _, measured in rows
    )
    for day in (NUM_DAYS, NUM_DAYS - 1):
        assert (
            to_sorted_tuples(
                air_models.air_daily_cycle(
                    spark, inputs.dir, output_dir, start_of_day(day).date()
                )
            )
            == rows
        )


def test_feature_sweep_selects_weekend_flag(spark, planted_dir):
    scores = to_sorted_tuples(air_models.air_feature_sweep(spark, planted_dir))
    assert [row[1] for row in scores] == list(air_models.SWEEP_CANDIDATES)
    assert {row[2:4] for row in scores} == {(52 * NUM_STATIONS, 14 * NUM_STATIONS)}
    assert [row[1] for row in scores if row[5]] == ["weather+weekend"]


@pytest.mark.parametrize(
    "errors, chosen",
    [([2, 0.7, 0.69], 1), ([2, 1, 0.5], 2), ([0.6, 0.57, 0.6], 1), ([1, 1], 0)],
)
def test_larger_feature_set_must_reduce_error_by_five_percent(errors, chosen):
    assert air_models.choose_candidate(errors) == chosen


def test_both_models_beat_persistence_baseline_at_every_lead(spark, planted_dir):
    scores = to_sorted_tuples(
        air_models.air_horizon_sweep(spark, planted_dir, trees=8, depth=4)
    )
    assert [row[0] for row in scores] == air_features.LEADS
    for (
        lead,
        train_rows,
        test_rows,
        error_without_lag,
        error_with_lag,
        baseline_error,
    ) in scores:
        days = NUM_DAYS - 1 - lead
        assert (train_rows + test_rows, test_rows) == (
            days * NUM_STATIONS,
            -(-days // 5) * NUM_STATIONS,
        )
        assert max(error_without_lag, error_with_lag) < baseline_error


def test_training_snapshot_raises_if_inputs_change_during_read(
    spark, planted_dir, inputs, monkeypatch
):
    shutil.copytree(planted_dir, inputs.dir)

    def read_labels_with_concurrent_append(spark, data_dir):
        labels_df = air_features.daily_labels(spark, data_dir)
        inputs.add("air_observations", [("0", start_of_day(5), 99.0, start_of_day(99))])
        return labels_df

    monkeypatch.setattr(air_models, "daily_labels", read_labels_with_concurrent_append)
    with pytest.raises(RuntimeError, match="inputs changed"):
        air_models.air_training_set(spark, inputs.dir)


@pytest.mark.parametrize(
    "job",
    [
        air_models.air_train_models,
        air_models.air_feature_sweep,
        air_models.air_horizon_sweep,
        air_models.air_model_promotion,
    ],
)
def test_empty_training_set_returns_no_scores(spark, inputs, job):
    inputs.add(
        "air_observations",
        [("a", start_of_day(day), 5.0, start_of_day(day + 1)) for day in range(2)],
    )
    inputs.add(
        "weather_forecasts",
        [
            (
                "a",
                start_of_day(1),
                start_of_day(0),
                1,
                5.0,
                0.0,
                9.0,
                0.0,
                start_of_day(1),
            )
        ],
    )
    assert to_sorted_tuples(job(spark, inputs.dir)) == []
