"""Pipeline from raw documents to packed training sequences: language filtering, deduplication, mixing and packing.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. All stages but
the last return a subset of the input rows and preserve every input column, regardless of its name; the mixing stage
adds one column. Texts of any length are processed without truncation, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///data hdfs:///sequences
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import filter_kept_documents
from millrace.llm.exact_dedup import group_equal_texts
from millrace.llm.language import LETTER, fit_language_model, identify_languages
from millrace.llm.mixing import mix_sources
from millrace.llm.near_dedup import jaccard_join
from millrace.llm.packing import pack_in_order
from millrace.sources.tables import new_run_dir

MIN_LANGUAGE_SCORE = 0.5
SLOT = "mixture_slot"
# Half a megabyte of text, or about 50 sequences. Each group of slots adds about half a sequence of padding.
SLOTS_PER_STRETCH = 32


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the ``lang`` labels and drop texts with no letters or no dominant language.

    A document's own label is not an input to its prediction. If no documents are labelled, only texts without letters
    (including null and empty texts) are dropped. Duplicate rows are kept or dropped together, and a document with an
    exact tie between two languages is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER))
    scored_df = identify_languages(
        docs.select(F.struct("*").alias("document"), "text"), model
    )
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Ignores ASCII case and treats null text as empty."""
    return filter_kept_documents(docs, group_equal_texts(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are never clustered."""
    return filter_kept_documents(
        docs, jaccard_join(docs, shingle_words=5, threshold=0.8, count_links=False)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources using temperature-scaled weights, downsampling large sources to their target share.

    Adds ``mixture_slot``, the slot in which each selected document starts, replacing any existing column of that name.
    Documents are never truncated. A null source is treated as a regular source, a null or empty text counts as one
    character, and duplicate rows are placed consecutively.
    """
    nested_df = docs.drop(SLOT).select(F.struct("*").alias("row"), "doc_id", "source")
    mixed_df = mix_sources(nested_df, size=F.length("row.text"), cut_documents=False)
    return mixed_df.filter(F.col("selected")).select("row.*", F.col("slot").alias(SLOT))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 4,096 tokens, numbered in mixture order.

    Returns ``sequence_id``, its first ``mixture_slot``, the token ``ids``, and its chunks' ``doc_ids`` and ``offsets``.
    A null or empty text yields only the end token, and a long text is split into chunks. Duplicate rows and null ids
    get no special handling. Documents without a slot are packed with the first slot. Other columns are dropped.
    """
    slot = F.col(SLOT) if SLOT in docs.columns else F.lit(0)
    return pack_in_order(docs, slot, SLOTS_PER_STRETCH).withColumnRenamed(
        "position", SLOT
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared storage for the next stage to read."""
    run_dir = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into packed sequences of token ids."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new Parquet folder for the sequences")
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus_pipeline")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    run(session, arguments.data_dir).write.parquet(arguments.output_dir)
