"""Streaming recommender: train and publish LinUCB models, and use them to serve recommendations for incoming visits."""

import json
import threading
import uuid
from contextlib import AbstractContextManager, nullcontext
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.avro import decode_frames, encode_frame
from millrace.plans.linucb import (
    ALPHA,
    TOP_K,
    aggregate_event_sums,
    parse_history,
    build_product_statistics,
    publish_models,
    read_models,
    recommend,
    solve_models,
    filter_valid_events,
)
from millrace.plans.user_features import extract_visit_feedback, with_context
from millrace.sources.schemas import (
    FEEDBACK_EVENTS,
    SHOP_PRODUCTS,
    SHOP_USERS,
    SHOP_VISITS,
    TRAINING_LOG,
    VISIT_REACTIONS,
)
from millrace.sources.tables import new_run_dir, read_if_exists, clone_session
from millrace.streaming import BATCH_BYTES
from millrace.streaming.keyed import (
    POLLING_DELAY_CONF,
    BatchFileQueue,
    process_available_input,
)

# Use few partitions: trainer state is 2 KB per product regardless of event count, and each batch commits them all.
FEW_STATE_PARTITIONS = {"spark.sql.shuffle.partitions": 8}

# Schema id and Avro schema for feedback events.
FEEDBACK_SCHEMA_ID = 3
FEEDBACK_AVRO = json.dumps(
    {
        "type": "record",
        "name": "FeedbackEvent",
        "fields": [
            {"name": "event_id", "type": "string"},
            {"name": "product_id", "type": "string"},
            {"name": "reward", "type": "int"},
            {"name": "context_vector", "type": {"type": "array", "items": "double"}},
            {"name": "timestamp_ms", "type": "long"},
        ],
    }
)


def feedback_publish_avro(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Publish feedback as framed Avro records keyed by product, and return the decoded contents of the topic.

    The schema is non-nullable, so events whose context vector is null or contains a null are written as rejected.
    """
    output_dir = output_dir or new_run_dir(spark, "feedback-avro")
    reader = spark.readStream.schema(FEEDBACK_EVENTS).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    feedback = reader.parquet(
        f"{data_dir}/feedback_events.parquet", recursiveFileLookup=True
    )
    is_encoded = F.col("record_value").isNotNull()
    messages = feedback.withColumn(
        "record_value", encode_frame(FEEDBACK_SCHEMA_ID, FEEDBACK_AVRO)
    ).select(
        F.col("product_id").alias("record_key"),
        "record_value",
        F.when(~is_encoded, F.struct(*feedback.columns)).alias("rejected_event"),
        F.when(is_encoded, "published").otherwise("rejected").alias("outcome"),
    )

    writer = messages.writeStream.format("parquet").partitionBy("outcome")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    writer.start(
        f"{output_dir}/topic", checkpointLocation=f"{output_dir}/checkpoint"
    ).awaitTermination()

    topic = (
        spark.read.schema(messages.schema)
        .parquet(f"{output_dir}/topic")
        .filter(F.col("outcome") == "published")
    )
    decoded = decode_frames(
        topic.select("record_key", "record_value"), {FEEDBACK_SCHEMA_ID: FEEDBACK_AVRO}
    )
    return decoded.filter(F.col("status") == "ok").select(
        "record_key", *feedback.columns
    )


def start_trainer(
    lines: DataFrame,
    feedback: DataFrame,
    output_dir: str,
    interval: str | None,
    store_lock: AbstractContextManager = nullcontext(),
) -> StreamingQuery:
    """Start training on a stream of history lines and a stream of feedback, publishing to the ``models`` store.

    The sums are order-independent, so the two streams are simply unioned. The stateful aggregation counts every event
    exactly once and emits only the products updated by a batch. Each matrix is therefore inverted once per batch, not
    once per event. The models are published while holding ``store_lock``.
    """
    events = (
        parse_history(lines).drop("line_no").unionByName(filter_valid_events(feedback))
    )

    def publish_batch(updated_sums: DataFrame, batch_id: int) -> None:
        with store_lock:
            publish_models(
                solve_models(build_product_statistics(updated_sums)),
                f"{output_dir}/models",
            )

    writer = (
        aggregate_event_sums(events)
        .writeStream.outputMode("update")
        .foreachBatch(publish_batch)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{output_dir}/checkpoints/trainer")


def stream_linucb_trainer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    topic_dir: str | None = None,
) -> DataFrame:
    """Train one model per product from the click history and live feedback, publishing the models that change.

    If ``topic_dir`` is set, feedback is read from it as framed Avro records, as written by `feedback_publish_avro`.
    Records that cannot be decoded are skipped.
    """
    output_dir = output_dir or new_run_dir(spark, "linucb-trainer")
    session = clone_session(spark, FEW_STATE_PARTITIONS)
    options = {"maxBytesPerTrigger": BATCH_BYTES, "recursiveFileLookup": True}
    lines = (
        session.readStream.schema(TRAINING_LOG)
        .options(**options)
        .parquet(f"{data_dir}/training_log.parquet")
    )
    if topic_dir:
        reader = session.readStream.schema("record_value binary, outcome string")
        records = reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(topic_dir)
        decoded = decode_frames(records, {FEEDBACK_SCHEMA_ID: FEEDBACK_AVRO})
        feedback = decoded.filter(F.col("status") == "ok").drop(
            *records.columns, "status", "schema_id"
        )
    else:
        reader = session.readStream.schema(FEEDBACK_EVENTS).options(**options)
        feedback = reader.parquet(f"{data_dir}/feedback_events.parquet")
    start_trainer(lines, feedback, output_dir, interval).awaitTermination()
    return read_models(spark, f"{output_dir}/models")


def stream_live_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    slice_length: timedelta = timedelta(days=1),
) -> DataFrame:
    """Serve recommendations for a stream of visits with the latest models, and feed reactions back to the trainer.

    The trainer is a second query that runs concurrently for the whole job, so it also learns from external feedback
    when no visits arrive. Each batch is served in ``visit_time`` slices, oldest first, and each slice waits for the
    trainer to process the previous slice's feedback. Even within a backlog, a visit is therefore scored with models
    trained on all earlier slices, and never from a partially written model store.

    Reactions come from ``visit_reactions``. If a visit has none there, reactions are known only for the products
    actually shown during the visit. Among the recommended products with a known reaction, the highest-ranked clicked
    product gets reward 1; if none was clicked, the highest-ranked one gets reward 0.

    A visit that reappears in a later batch is treated as a new request. Returns the recommendations, with ``reward``
    set on the one that was sent as feedback.
    """
    output_dir = output_dir or new_run_dir(spark, "live-recommendations")
    session = clone_session(spark, FEW_STATE_PARTITIONS | POLLING_DELAY_CONF)
    feedback_queue = BatchFileQueue(spark, f"{output_dir}/inbox", FEEDBACK_EVENTS)
    store_lock = threading.Lock()
    options = {"maxBytesPerTrigger": BATCH_BYTES, "recursiveFileLookup": True}
    lines = (
        session.readStream.schema(TRAINING_LOG)
        .options(**options)
        .parquet(f"{data_dir}/training_log.parquet")
    )
    feedback = (
        session.readStream.schema(FEEDBACK_EVENTS)
        .options(**options)
        .parquet(f"{data_dir}/feedback_events.parquet")
        .unionByName(feedback_queue.stream(session))
    )
    visits = (
        spark.readStream.schema(SHOP_VISITS)
        .options(**options)
        .parquet(f"{data_dir}/shop_visits.parquet")
    )
    schema = "visit_id bigint, rnk int, product_id bigint, score double"

    def get_reactions(product_id: Column) -> Column:
        explicit = F.struct(
            product_id.alias("product_id"),
            F.array_contains("would_click", product_id).alias("clicked"),
        )
        observed = F.filter(
            "shown", lambda impression: impression.product_id == product_id
        )
        return F.when(F.col("would_click").isNotNull(), F.array(explicit)).otherwise(
            observed
        )

    def serve_slice(requests: DataFrame, partition_path: str) -> DataFrame:
        # The trainer may already have consumed a replayed slice's feedback, so both writes only add missing rows. Each
        # attempt uses a new directory, since an append would also commit files left behind by a failed attempt.
        attempt = f"attempt={uuid.uuid4()}"
        served_dir = f"{output_dir}/recommendations/{partition_path}"
        feedback_dir = f"{output_dir}/feedback/{partition_path}"
        products = spark.read.schema(SHOP_PRODUCTS).parquet(
            f"{data_dir}/shop_products.parquet"
        )
        unserved = requests.join(
            read_if_exists(spark, served_dir, schema), "visit_id", "left_anti"
        )
        with store_lock:
            recommendations = recommend(
                unserved,
                products,
                read_models(spark, f"{output_dir}/models"),
                TOP_K,
                ALPHA,
            )
            recommendations.write.parquet(f"{served_dir}/{attempt}")

        ranking = F.sort_array(F.collect_list(F.struct("rnk", "product_id")))[
            "product_id"
        ]
        visit_rankings = (
            spark.read.schema(schema)
            .parquet(served_dir)
            .groupBy("visit_id")
            .agg(ranking.alias("offered"))
        )
        reactions = F.flatten(F.transform("offered", get_reactions))
        events = extract_visit_feedback(
            requests.join(visit_rankings, "visit_id").withColumn("shown", reactions)
        )
        new_events = events.join(
            read_if_exists(spark, feedback_dir, events.schema), "visit_id", "left_anti"
        )
        new_events.write.parquet(f"{feedback_dir}/{attempt}")
        return spark.read.schema(FEEDBACK_EVENTS).parquet(feedback_dir).drop("attempt")

    def serve_batch(batch: DataFrame, batch_id: int) -> None:
        users = spark.read.schema(SHOP_USERS).parquet(f"{data_dir}/shop_users.parquet")
        requests = (
            with_context(batch, users)
            .join(
                read_if_exists(
                    spark, f"{data_dir}/visit_reactions.parquet", VISIT_REACTIONS
                ),
                "visit_id",
                "left",
            )
            .withColumn(
                "slice",
                F.floor(F.unix_seconds("visit_time") / slice_length.total_seconds()),
            )
        )
        staging_writer = requests.hint("rebalance", "slice").write.partitionBy("slice")
        staging_writer.option("partitionOverwriteMode", "static").parquet(
            f"{output_dir}/staging", mode="overwrite"
        )
        requests = spark.read.schema(requests.schema).parquet(f"{output_dir}/staging")
        for slice_index, (slice_id,) in enumerate(
            sorted(requests.select("slice").distinct().collect())
        ):
            events = serve_slice(
                requests.filter(F.col("slice") == slice_id),
                f"batch_id={batch_id}/slice={slice_id}",
            )
            feedback_queue.put(events, batch_id << 32 | slice_index)
            process_available_input(trainer)

    trainer = start_trainer(
        lines, feedback, output_dir, interval or "0 seconds", store_lock
    )
    try:
        process_available_input(trainer)
        writer = visits.writeStream.foreachBatch(serve_batch)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        writer.start(
            checkpointLocation=f"{output_dir}/checkpoints/recommender"
        ).awaitTermination()
    finally:
        trainer.stop()

    served = read_if_exists(
        spark, f"{output_dir}/recommendations", f"{schema}, batch_id bigint"
    )
    rewards = read_if_exists(
        spark,
        f"{output_dir}/feedback",
        "visit_id bigint, product_id string, reward int, batch_id bigint",
    )
    rewards = rewards.withColumn("product_id", F.col("product_id").cast("bigint"))
    return served.join(rewards, ["batch_id", "visit_id", "product_id"], "left").select(
        "visit_id", "rnk", "product_id", "score", "reward"
    )
