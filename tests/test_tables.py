"""Tests for keyed tables, running aggregates, connectors and the CLI."""

import random
import shutil
import uuid
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.__main__ import build_parser, find_jobs, main
from millrace.operators.running import with_running_aggregates
from millrace.plans import leaderboards_sql
from millrace.sources import tables
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tests.inputs import timestamp_at


def test_upsert_keeps_latest_version_and_preserves_untouched_partitions(
    spark, output_dir
):
    def upsert_rows(*rows, touched=None):
        updates = spark.createDataFrame(
            rows, "key string, version int, value string, part int"
        )
        tables.upsert(
            updates,
            output_dir,
            ["key"],
            "part",
            prefer=[F.desc("version")],
            touched=touched,
        )

    upsert_rows(("a", 2, "kept", 1), (None, 1, "old", 1), ("b", 1, "other", -2))
    untouched_files = set(Path(output_dir).glob("part=-2/*"))
    upsert_rows(
        ("a", 1, "stale", 1),
        (None, 1, "tie", 1),
        ("c", 1, "first", 1),
        ("c", 3, "second", 1),
    )
    upsert_rows()
    with pytest.raises(Exception, match="outside the touched partitions"):
        upsert_rows(("d", 1, "stray", -2), touched=[1])
    stored = spark.read.parquet(output_dir)
    assert to_sorted_tuples(stored, "key", "value") == [
        (None, "tie"),
        ("a", "kept"),
        ("b", "other"),
        ("c", "second"),
    ]
    assert set(Path(output_dir).glob("part=-2/*")) == untouched_files


def test_merge_increments_completes_partial_batch_without_double_counting(
    spark, output_dir
):
    increments = spark.createDataFrame(
        [("a", 1, 1), (None, 2, 1), ("b", 5, 2)], "key string, total bigint, part int"
    )
    tables.merge_increments(increments, output_dir, ["key"], "part", batch_id=0)
    tables.merge_increments(
        increments.filter(F.col("part") == 1), output_dir, ["key"], "part", batch_id=1
    )
    tables.merge_increments(increments, output_dir, ["key"], "part", batch_id=1)
    assert to_sorted_tuples(spark.read.parquet(output_dir), "key", "total") == [
        (None, 4),
        ("a", 2),
        ("b", 10),
    ]


def test_upsert_recovers_from_interrupted_partition_replacement(
    spark, output_dir, monkeypatch
):
    def upsert_rows(*rows):
        tables.upsert(
            spark.createDataFrame(rows, "key string, value int, part int"),
            output_dir,
            ["key"],
            "part",
        )

    def drop_partition_and_fail(spark, path, partition):
        if Path(path, "_replacement").exists():
            shutil.rmtree(f"{path}/part=1")
            raise KeyboardInterrupt

    upsert_rows(("a", 1, 1), ("b", 1, 1))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(tables, "_finish_replacement", drop_partition_and_fail)
        upsert_rows(("b", 2, 1))
    upsert_rows(("c", 1, 2))
    assert to_sorted_tuples(spark.read.parquet(output_dir)) == [
        ("a", 1, 1),
        ("b", 2, 1),
        ("c", 1, 2),
    ]


def test_run_table_compacts_runs_and_ignores_duplicate_and_failed_loads(
    spark, output_dir
):
    def open_table():
        return tables.RunTable(
            spark, output_dir, "id long, version int", ["id"], [F.desc("version")]
        )

    def make_rows(first_id, last_id, version):
        return spark.range(first_id, last_id + 1, numPartitions=1).withColumn(
            "version", F.lit(version)
        )

    open_table().merge(make_rows(0, 99, 0), load=0)
    initial_files = set(Path(output_dir).glob("runs/*/part-*"))
    for load_id in range(1, 7):
        open_table().merge(make_rows(load_id, load_id + 1, load_id), load_id)
    open_table().merge(make_rows(0, 9, 99), load=6)
    with pytest.raises(Exception, match="lost"):
        open_table().merge(
            make_rows(
                0, 9, F.when(F.col("id") < 9, 99).otherwise(F.raise_error("lost"))
            ),
            load=7,
        )

    assert (
        initial_files < set(Path(output_dir).glob("runs/*/part-*"))
        and len(open_table().current["runs"]) <= 4
    )
    assert dict(to_sorted_tuples(open_table().read())) == {
        n: min(n, 6) if n <= 7 else 0 for n in range(100)
    }


def test_superseded_runs_are_retained_for_one_load_then_deleted(spark, output_dir):
    table = tables.RunTable(
        spark, output_dir, "id long, version int", ["id"], [F.desc("version")]
    )
    for version in range(12):
        previous_snapshot = table.read()
        table.merge(spark.range(50).withColumn("version", F.lit(version)))
        assert set(to_sorted_tuples(previous_snapshot, "version")) <= {(version - 1,)}
    assert to_sorted_tuples(table.read()) == [(n, 11) for n in range(50)]
    assert spark.read.parquet(f"{output_dir}/runs/*").count() <= 5 * 50


def test_clone_session_inherits_config_without_modifying_parent(spark):
    cloned = tables.clone_session(spark, {"spark.sql.caseSensitive": True})
    assert cloned.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
    assert [
        session.conf.get("spark.sql.caseSensitive") for session in (cloned, spark)
    ] == ["true", "false"]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        tables.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "aggregate, exclusive", [(F.sum, False), (F.max, True), (F.min, True)]
)
def test_blockwise_running_aggregates_match_window_function(
    spark, aggregate, exclusive
):
    rng = random.Random(0)
    keys = rng.choices(["hot", "hot", "a", None], k=400)
    rows = [
        (key, n, rng.choice([None, None, rng.randint(-n, n)]))
        for n, key in enumerate(keys)
    ]
    rows = spark.createDataFrame(rows, "key string, position int, value bigint")
    running_window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -exclusive)
    )
    actual = with_running_aggregates(
        rows,
        {"running": F.col("value")},
        aggregate,
        keys=["key"],
        order=["position"],
        block=F.floor(F.col("position") / 9),
        exclusive=exclusive,
    )
    assert_same_rows(
        actual, rows.withColumn("running", aggregate("value").over(running_window))
    )


@pytest.fixture
def database_url():
    """Return the JDBC URL of an in-memory Derby database embedded in the Spark session's JVM."""
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


def test_cli_runs_job_and_saves_result(spark, sample_dir, output_dir):
    main(["top_players", sample_dir, "--size", "3", "--save-to", output_dir])
    expected = run_sql(
        f"FROM ({leaderboards_sql.TOP_PLAYERS}) WHERE rnk <= 3", sample_dir
    )
    assert_same_rows(spark.read.parquet(output_dir), expected)


@pytest.mark.parametrize(
    "arguments, name, value",
    [
        (
            "air_feature_backfill in --last-day 2025-01-31",
            "last_day",
            date(2025, 1, 31),
        ),
        ("air_feature_backfill in --reset", "reset", True),
        ("air_latest_forecast in --as-of latest", "as_of", None),
        ("air_train_models in --feature-sets v2", "feature_sets", ["v2"]),
        (
            "dashboard_summary in --now 2025-01-31T10:00",
            "now",
            datetime(2025, 1, 31, 10, tzinfo=UTC),
        ),
        ("dashboard_summary in --lookback 90", "lookback", timedelta(seconds=90)),
        ('stream_orders_avro in --schemas {"7":"{}"}', "schemas", {7: "{}"}),
    ],
)
def test_cli_parses_typed_options(arguments, name, value):
    assert getattr(build_parser().parse_args(arguments.split()), name) == value


def test_cli_exposes_only_jobs_returning_dataframe_or_none():
    return_types = {
        name: job.__annotations__["return"] for name, job in find_jobs().items()
    }
    assert {
        name
        for name, return_type in return_types.items()
        if return_type not in (DataFrame, None)
    } == set()
