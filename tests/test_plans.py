"""Tests for the physical plan optimizations that the jobs rely on at scale."""

from contextlib import contextmanager

import pytest

from millrace.plans import air_features, change_capture, leaderboards, user_features
from tests.inputs import timestamp_at
from tests.test_change_capture import make_cdc_record

# Spark settings that make a few thousand rows behave like a table that is too large to broadcast.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.files.minPartitionNum": "8",
}


@contextmanager
def as_if_large(spark):
    for key, value in LARGE_INPUT_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in LARGE_INPUT_CONF:
            spark.conf.unset(key)


@pytest.fixture
def final_plan(capsys):
    def execute_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out

    return execute_and_explain


def test_top_teams_prunes_columns_and_avoids_global_sort(spark, sample_dir, final_plan):
    plan = final_plan(leaderboards.top_teams(spark, sample_dir))
    assert "ReadSchema: struct<team_id:string,team_name:string,score:int>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_cdc_records_are_deduplicated_before_shuffle(spark, sample_dir, final_plan):
    plan = final_plan(change_capture.cdc_capture_lag(spark, sample_dir)).split(
        "== Initial Plan =="
    )[0]
    assert "row_number(), 1, Partial" in plan and "PushedFilters: [In(topic" in plan
    assert plan.count("from_json") == 2


def test_inference_filters_to_one_date_before_aggregation(
    spark, sample_dir, final_plan
):
    plan = final_plan(air_features.air_inference_features(spark, sample_dir)).split(
        "== Initial Plan =="
    )[0]
    (partial_aggregate,) = [
        line for line in plan.splitlines() if "partial_max_by" in line
    ]
    assert "date_sub" in plan.split(partial_aggregate)[1]


def test_visit_context_uses_skew_join_for_hot_user(spark, inputs, final_plan):
    inputs.add("shop_users", [{"user_id": n, "age": n} for n in range(300)])
    inputs.add(
        "shop_visits",
        [(n, n % 300 if n % 2 else 0, timestamp_at(n), None) for n in range(8000)],
    )
    with as_if_large(spark):
        assert "skew=true" in final_plan(
            user_features.visit_context_vectors(spark, inputs.dir)
        )


def test_order_item_audit_uses_skew_joins_for_hot_order_and_product(
    spark, inputs, final_plan
):
    parents = [
        make_cdc_record(n, table, n, 1, "r", {})
        for table in ("orders", "products")
        for n in range(300)
    ]
    join_keys = [n % 300 if n % 2 else 0 for n in range(8000)]
    items = [
        make_cdc_record(
            n, "order_items", n, 1, "r", {"order_id": key, "product_id": key}
        )
        for n, key in enumerate(join_keys)
    ]
    inputs.add("shop_changes", parents + items)
    with as_if_large(spark):
        assert (
            final_plan(change_capture.order_item_audit(spark, inputs.dir)).count(
                "skew=true"
            )
            == 2
        )
