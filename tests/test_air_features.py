import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from millrace.plans import (
    air_features,
    air_features_sql,
    air_models,
    air_reports,
    air_reports_sql,
)
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tests.inputs import InputTables, timestamp_at

JOBS = {
    air_features.air_daily_quality: air_features_sql.DAILY_QUALITY,
    air_features.air_daily_weather: air_features_sql.DAILY_WEATHER,
    air_features.air_validation_report: air_features_sql.BOUND_FAILURES,
    air_features.air_observations_upsert: air_features_sql.LATEST_READINGS,
    air_features.air_feature_backfill: air_features_sql.FEATURE_TABLE_SUMMARY,
    air_features.air_feature_daily_run: air_features_sql.DAILY_TABLES,
    air_features.air_point_in_time_join: air_features_sql.FEATURES_AT_READINGS,
    air_features.air_inference_features: air_features_sql.INFERENCE_FEATURES,
    air_features.air_calendar_lags: air_features_sql.CALENDAR_LAGS,
    air_models.air_training_set: air_features_sql.TRAINING_SET,
    air_reports.air_weekend_effect: air_reports_sql.WEEKEND_EFFECT,
    air_reports.air_table_spans: air_reports_sql.TABLE_DATE_RANGES,
    air_reports.air_observed_range: air_reports_sql.LAST_MEASURED_WEEK,
    air_reports.air_observed_summary: air_reports_sql.LAST_WEEK_SUMMARY,
    air_reports.air_issued_weather: air_reports_sql.LATEST_ISSUED_WEATHER,
    air_reports.air_latest_training_rows: air_reports_sql.LATEST_TRAINING_ROWS,
    air_reports.air_holiday_forecast: air_reports_sql.AVAILABLE_FORECAST,
    air_reports.air_compare_days: air_reports_sql.DAY_COMPARISON,
    air_reports.air_last_day_predictions: air_reports_sql.LAST_DAY_PREDICTIONS,
    air_reports.air_prediction_history: air_reports_sql.PREDICTION_HISTORY,
    air_reports.air_hindcast: air_reports_sql.ERROR_PER_VERSION_AND_LEAD,
    air_reports.air_error_pivot: air_reports_sql.RECENT_ERROR_TABLE,
    air_reports.air_champion_challenger: air_reports_sql.CHAMPION_VS_CHALLENGER,
    air_reports.air_regression_scores: air_reports_sql.REGRESSION_METRICS,
}

FIRST_DAY = date(2025, 9, 24)


def hour(day, hours=0):
    return datetime(2025, 9, 24, tzinfo=UTC) + timedelta(days=day, hours=hours)


def make_forecast_row(day, lead=1, temperature=10.0, load_day=None):
    return (
        "a",
        hour(day),
        hour(day - lead),
        lead,
        temperature,
        0.0,
        5.0,
        0.0,
        hour(load_day or day - lead + 1),
    )


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """Two weeks of data spanning a month end, with boundary and out-of-range values, gaps, duplicates and revisions."""
    rng = random.Random(2)
    readings, forecasts, predictions = [], [], []
    for station in ["a", "A", "é "]:
        for day in [
            day
            for day in range(14)
            if rng.random() < 0.9 and (station != "A" or day < 9)
        ]:
            for hours in (0, 12, 12.5, 23):
                for delay in rng.choice([[1], [1], [1, 4], [3]]):
                    value = rng.choice(
                        [
                            None,
                            math.nan,
                            -1.0,
                            501.0,
                            0.0,
                            500.0,
                            *[rng.randrange(4000) / 200] * 14,
                        ]
                    )
                    readings += [
                        (station, hour(day, hours), value, hour(day + delay))
                    ] * rng.choice([1, 1, 3])
                    for lead in [lead for lead in range(9) if rng.random() < 0.7]:
                        weather = (
                            rng.choice(
                                [
                                    None,
                                    60.5,
                                    -60.0,
                                    *[rng.randrange(-900, 900) / 100] * 12,
                                ]
                            ),
                            rng.choice([0.0, 0.0, 0.1, 500.0, math.nan]),
                            rng.randrange(-20, 2000) / 100,
                            rng.choice([0.0, 359.99, 359.99, 180.0, 360.0]),
                        )
                        forecasts.append(
                            (
                                station,
                                hour(day + lead, hours),
                                hour(0),
                                lead,
                                *weather,
                                hour(day + delay),
                            )
                        )
            for version, lead in [
                (version, lead)
                for version in "123"
                for lead in range(1, 8)
                if lead != int(version)
            ]:
                as_of = FIRST_DAY + timedelta(day)
                predictions.append(
                    (
                        station,
                        as_of,
                        as_of + timedelta(lead),
                        lead,
                        rng.randrange(4000) / 200,
                        version,
                    )
                )
    inputs = InputTables(tmp_path_factory.mktemp("odd-air"))
    inputs.add("air_observations", readings)
    inputs.add("weather_forecasts", forecasts)
    return inputs.add("air_predictions", predictions)


@pytest.mark.parametrize("job", JOBS)
def test_sample_matches_sql(spark, sample_dir, job):
    assert_same_rows(job(spark, sample_dir), run_sql(JOBS[job], sample_dir))


@pytest.mark.parametrize("job", JOBS)
def test_edge_case_inputs_match_sql(spark, odd_dir, job):
    assert_same_rows(job(spark, odd_dir), run_sql(JOBS[job], odd_dir))


def test_feature_store_and_raw_inputs_produce_same_daily_rows(
    spark, odd_dir, output_dir
):
    air_features.air_feature_backfill(
        spark, odd_dir, output_dir, last_day=hour(20).date()
    )
    for job in (
        air_models.air_training_set,
        air_features.air_inference_features,
        air_reports.air_observed_summary,
    ):
        assert_same_rows(job(spark, output_dir), run_sql(JOBS[job], odd_dir))


def test_revision_updates_next_day_lag_and_rewrites_only_its_partition(
    spark, inputs, output_dir
):
    readings = [("a", hour(day), 10.0 + day, hour(day + 1)) for day in range(4)]
    inputs.add(
        "air_observations",
        [*readings, ("a", hour(1), 50.0, hour(9)), ("a", hour(2), -5.0, hour(9))],
    )
    inputs.add("weather_forecasts", [make_forecast_row(1)])
    air_features.load_deliveries(
        spark, inputs.dir, output_dir, hour(8).date(), catch_up=True
    )
    files_before = set(Path(output_dir).glob("observations/*/part-*"))

    air_features.load_deliveries(spark, inputs.dir, output_dir, hour(9).date())
    rewritten_files = files_before - set(Path(output_dir).glob("observations/*/part-*"))
    assert [file.parent.name for file in rewritten_files] == [f"day={hour(1).date()}"]
    rejected_df = spark.read.parquet(f"{output_dir}/rejected/observations")
    assert to_sorted_tuples(rejected_df, "pm2_5", "failed_fields") == [
        (-5.0, ["pm2_5"])
    ]

    after_replay_df = air_features.air_feature_daily_run(
        spark, inputs.dir, output_dir, day=hour(2).date()
    )
    assert to_sorted_tuples(after_replay_df, "pm2_5", "pm2_5_lag1") == [
        (None, None),
        (12, 50),
        (13, 12),
        (50, 10),
    ]


def test_backfill_reset_recreates_tables_from_date_range(spark, inputs, output_dir):
    inputs.add(
        "air_observations", [("a", hour(day), 10.0, hour(day + 1)) for day in range(6)]
    )
    inputs.add("weather_forecasts", [make_forecast_row(day + 1) for day in range(6)])
    air_features.air_feature_backfill(spark, inputs.dir, output_dir)
    summary_df = air_features.air_feature_backfill(
        spark, inputs.dir, output_dir, hour(4).date(), days=3, reset=True
    )
    assert to_sorted_tuples(summary_df, "table_name", "row_count", "last_day") == [
        ("daily_air_quality", 2, hour(4).date()),
        ("daily_weather", 3, hour(5).date()),
        ("observations", 3, hour(4).date()),
        ("weather_forecasts", 3, hour(5).date()),
    ]


def test_strict_mode_raises_on_single_invalid_row(spark, inputs, output_dir):
    inputs.add("air_observations", [("a", hour(0), 10.0, hour(1))])
    inputs.add(
        "weather_forecasts",
        [make_forecast_row(1), make_forecast_row(2, temperature=61.0)],
    )
    with pytest.raises(ValueError, match="invalid rows"):
        air_features.air_feature_backfill(spark, inputs.dir, output_dir, strict=True)
    assert not Path(output_dir).exists()
    with pytest.raises(ValueError, match="weather_forecasts has invalid rows"):
        air_features.air_validation_report(spark, inputs.dir, output_dir, strict=True)


@pytest.mark.parametrize("lifetime", [0, 7, 100])
def test_point_in_time_join_matches_brute_force_lookup(spark, lifetime):
    rng = random.Random(lifetime)
    features = [
        (key, timestamp_at(time), rng.choice([None, time]))
        for key in ["a", "b", None]
        for time in range(0, 300, 11)
    ]
    requests = [
        (
            n,
            rng.choice(["a", "b", "c", None]),
            rng.choice([None, *[timestamp_at(n - 20)] * 9]),
        )
        for n in range(450)
    ]
    joined_df = air_features.point_in_time_join(
        spark.createDataFrame(requests, "n int, key string, asked_at timestamp"),
        spark.createDataFrame(features, "key string, made_at timestamp, value int"),
        ["key"],
        "asked_at",
        "made_at",
        timedelta(seconds=lifetime),
    )

    def get_latest_feature(key, time):
        candidates = [
            row[1:]
            for row in features
            if row[0] == key and 0 <= (time - row[1]).total_seconds() <= lifetime
        ]
        return max(candidates, default=(None, None))

    expected = [
        (n, *(get_latest_feature(key, time) if key and time else (None, None)))
        for n, key, time in requests
    ]
    assert to_sorted_tuples(joined_df, "n", "made_at", "value") == expected


def test_latest_forecast_selects_run_by_date_and_applies_filters(spark, inputs):
    run_dates = [date(2026, 9, 20), date(2026, 9, 22)]
    rows = [
        ("a", as_of, as_of + timedelta(lead), lead, 1.0, version)
        for as_of in run_dates
        for lead in (1, 2)
        for version in "23"
    ]
    inputs.add("air_predictions", rows)
    assert set(
        to_sorted_tuples(
            air_reports.air_latest_forecast(spark, inputs.dir, date(2026, 9, 21)),
            "as_of",
        )
    ) == {(run_dates[0],)}
    assert (
        to_sorted_tuples(
            air_reports.air_latest_forecast(spark, inputs.dir, date(2026, 9, 1))
        )
        == []
    )
    assert set(
        to_sorted_tuples(air_reports.air_latest_forecast(spark, inputs.dir), "as_of")
    ) == {(run_dates[1],)}
    filtered_df = air_reports.air_latest_forecast(
        spark, inputs.dir, None, alias="challenger", day=date(2026, 9, 24)
    )
    assert to_sorted_tuples(filtered_df, "as_of", "model_version", "lead_days") == [
        (run_dates[1], "3", 2)
    ]


@pytest.mark.parametrize(
    "job",
    [
        air_reports.air_hindcast,
        air_reports.air_latest_forecast,
        air_reports.air_error_pivot,
    ],
)
def test_reports_are_empty_before_first_forecast(spark, inputs, odd_dir, job):
    report_df = job(spark, inputs.add("air_observations", []))
    assert (
        report_df.dtypes == job(spark, odd_dir).dtypes
        and to_sorted_tuples(report_df) == []
    )


def test_observed_range_swaps_reversed_date_bounds(spark, odd_dir):
    observed_df = air_reports.air_observed_range(
        spark, odd_dir, start=hour(5).date(), end=hour(3).date()
    )
    assert set(to_sorted_tuples(observed_df, "day")) == {
        (hour(day).date(),) for day in (3, 4, 5)
    }


def test_error_pivot_derives_columns_from_stored_model_versions(
    spark, sample_dir, tmp_path
):
    predictions_df = spark.read.parquet(f"{sample_dir}/air_predictions.parquet")
    renamed_df = predictions_df.replace(
        {"1": "v9", "2": "v10", "3": "v11"}, subset="model_version"
    )
    renamed_df.write.parquet(f"{tmp_path}/air_predictions.parquet")
    for table in ("air_observations", "weather_forecasts"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sample_dir}/{table}.parquet")
    errors_df = air_reports.air_error_pivot(spark, str(tmp_path))
    assert errors_df.columns == ["lead_days", "v9", "v10", "v11"]
    assert to_sorted_tuples(errors_df) == to_sorted_tuples(
        air_reports.air_error_pivot(spark, sample_dir)
    )
