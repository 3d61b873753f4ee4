"""Tests for tokenization, token shards, sequence packing and source mixing."""

import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from millrace.llm import mixing, packing, tokens
from tests.comparing import to_records, to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_words,
    get_tokenizer_path,
    with_clashing_columns,
)

SPECIAL_TOKENS = ["<|endoftext|>", " <|endoftext|>", "<|startoftext|>"]
EDGE_CASE_TEXT = st.lists(
    st.sampled_from(
        [
            *"ab Z  \n\n..,'é1!Σ\t\r\u00a0\u0085\u2003\u0301\0😀",
            "'s",
            "the",
            "ing",
            *SPECIAL_TOKENS,
        ]
    ),
    max_size=14,
).map("".join)


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name):
    return tokens.WordEncoder(tokenizer(name).to_str(), end_id=7)


def encode_text(name, text, end_id):
    return np.array(
        [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id],
        "<u4",
    )


def count_sequences(placements, capacity):
    """Assert that (sequence_id, offset, length) rows are contiguous and within capacity; return the sequence count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).by_word
    assert encoder(name).encode([text.encode() for text in texts]) == [
        encode_text(name, t, 7).tobytes() for t in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_latin_word_encoding_matches_reference_tokenizer(name):
    rng = random.Random(1)
    letters = [chr(code) for code in range(0x41, 0x180)]
    words = [
        *letters,
        *("".join(rng.choices(letters, k=rng.randrange(2, 6))) for _ in range(9000)),
    ]
    text = " ".join(words)
    assert encoder(name).encode([text.encode()]) == [
        encode_text(name, text, 7).tobytes()
    ]


def test_cache_overflow_and_full_text_fallback_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_MEMO_BYTES", 100)
    prefix_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k"))
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    phrase_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k"))
    phrase_tokenizer.add_tokens(["five six"])
    for reference, by_word in [
        (tokenizer("byte_bpe_50k"), True),
        (prefix_tokenizer, False),
        (phrase_tokenizer, False),
    ]:
        word_encoder = tokens.WordEncoder(reference.to_str(), end_id=0)
        assert word_encoder.by_word == by_word
        for text in ["one", "one, two.\nThree four five six", "six five, one."]:
            assert np.frombuffer(
                word_encoder.encode([text.encode()])[0], "<u4"
            ).tolist() == [*reference.encode(text).ids, 0]


def test_special_token_strings_encode_to_special_token_ids(spark, inputs):
    inputs.add("documents", [(1, "one <|endoftext|> two")])
    expected = zlib.crc32(np.array([505, 220, 50256, 734, 2], "<u4"))
    assert to_sorted_tuples(tokens.token_shards(spark, inputs.dir)) == [
        (1, 0, 5, expected)
    ]
    assert to_sorted_tuples(packing.packed_sequences(spark, inputs.dir), "length") == [
        (4,)
    ]


def test_consecutive_long_documents_do_not_skew_shards_or_read_partitions(
    spark, output_dir
):
    parallelism = spark.sparkContext.defaultParallelism
    long_docs = [(n, "a long book " * 2000) for n in range(8 * parallelism)]
    short_docs = [(1000 + n, "note") for n in range(400 * parallelism)]
    docs_df = spark.createDataFrame(long_docs + short_docs, "doc_id long, text string")
    tokens.write_token_shards(
        docs_df, output_dir, get_tokenizer_path("byte_bpe_50k"), end_id=2
    )

    written_df = spark.read.parquet(f"{output_dir}/documents").select(
        "shard", "n_tokens"
    )
    read_df = tokens.read_token_shards(spark, output_dir).select(
        F.spark_partition_id(), F.length("ids")
    )
    for df in written_df, read_df:
        task_stats = (
            df.toDF("task", "size")
            .groupBy("task")
            .agg(F.count("*"), F.sum("size"))
            .collect()
        )
        _, counts, sizes = zip(*task_stats)
        assert sum(counts) == len(long_docs) + len(short_docs)
        assert (
            max(counts) < 3 * sum(counts) / parallelism
            and max(sizes) < 3 * sum(sizes) / parallelism
        )


def test_sample_shards_contain_all_documents_in_order(spark, sample_dir, output_dir):
    docs = to_sorted_tuples(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    encoded = [encode_text("byte_bpe_50k", text, 2) for _, text in docs]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc[0], start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(docs, starts, encoded)
    ]
    assert (
        to_sorted_tuples(tokens.token_shards(spark, sample_dir, output_dir)) == expected
    )
    assert sum(
        file.stat().st_size for file in Path(output_dir).glob("*.tokens")
    ) < 1.6 * sum(map(len, encoded))
    with pytest.raises(AnalysisException, match="already exists"):
        tokens.token_shards(spark, sample_dir, output_dir)


@pytest.mark.parametrize(
    "plane_bits, chunk_ids, end_id", [(8, 1001, 2), (1, 4099, 70_000)]
)
def test_shards_round_trip_edge_case_rows_and_support_point_lookups(
    spark, output_dir, plane_bits, chunk_ids, end_id
):
    rows = [
        *EDGE_CASE_ROWS,
        (2**40, " ".join(random_words(random.Random(0), 50_000))),
        (5, "five"),
    ]
    name = "byte_bpe_50k"
    tokens.write_token_shards(
        make_documents_df(spark, rows),
        output_dir,
        get_tokenizer_path(name),
        end_id,
        chunk_ids,
        plane_bits,
    )
    actual = to_sorted_tuples(
        tokens.read_token_shards(spark, output_dir), "start", "doc_id", "ids"
    )

    expected = sort_rows(
        [(doc_id, encode_text(name, text, end_id).tobytes()) for doc_id, text in rows]
    )
    assert sort_rows([row[1:] for row in actual]) == expected
    assert [row[1] for row in actual] == [row[0] for row in expected]
    assert [row[0] for row in actual] == list(
        accumulate([len(row[2]) // 4 for row in actual[:-1]], initial=0)
    )
    single_doc_df = tokens.read_token_shards(spark, output_dir, F.col("doc_id") == 5)
    assert to_sorted_tuples(single_doc_df, "start", "doc_id", "ids") == [actual[-2]]


def test_sample_packing_is_near_optimal(spark, sample_dir):
    expected = []
    for doc_id, text in to_sorted_tuples(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    ):
        ids = encode_text("word_bpe_49k", text, 1)
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    rows = to_sorted_tuples(packing.packed_sequences(spark, sample_dir))
    assert [row[:5] for row in rows] == expected
    min_sequences = math.ceil(sum(row[3] for row in rows) / 4096)
    assert (
        count_sequences([(row[5], row[6], row[3]) for row in rows], 4096)
        <= min_sequences + 1
    )


def test_packed_sequences_round_trip_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, "a " * 15), (2, "a " * 16), (3, "a " * 5000)]
    tokenized_df = tokens.tokenize(
        make_documents_df(spark, rows), get_tokenizer_path("word_bpe_49k"), end_id=1
    )
    sequences_df = packing.assemble_sequences(
        packing.pack_pieces(packing.split_into_pieces(tokenized_df, 16), 16)
    )
    actual = [
        (doc_id, piece_tokens.tolist())
        for _, ids, doc_ids, offsets in to_sorted_tuples(sequences_df)
        for doc_id, piece_tokens in zip(
            doc_ids, np.split(np.frombuffer(ids, "<u4"), offsets[1:]), strict=True
        )
    ]
    encoded = [
        (doc_id, encode_text("word_bpe_49k", text, 1).tolist()) for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids[start : start + 16])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 16)
    ]
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize(
    "lengths, fewest",
    [
        ([34] * 3000, 1500),
        ([1] * 2000 + [99], 21),
        ([70, 60, 55, 45, 40, 30] * 50 + [100], 151),
    ],
    ids=["one hot length", "tiny pieces", "perfect pairs"],
)
def test_packing_reaches_known_optimum(spark, lengths, fewest):
    pieces_df = with_clashing_columns(
        spark.createDataFrame([(length,) for length in lengths], "length int")
    )
    rows = to_sorted_tuples(
        packing.pack_pieces(pieces_df, 100), "sequence_id", "offset", "length", "size"
    )
    assert sorted(row[2:] for row in rows) == [
        (length, "extra") for length in sorted(lengths)
    ]
    assert count_sequences([row[:3] for row in rows], 100) == fewest


def test_gap_assignment_matches_sequential_best_fit(spark):
    rng = random.Random(5)
    gaps, pieces = ([rng.randrange(1, 40) for _ in range(300)] for _ in range(2))
    rows = [(0, n, size, n >= len(gaps)) for n, size in enumerate(gaps + pieces)] + [
        (1, 999, 40, False)
    ]
    schema = "stretch long, id long, size long, is_piece boolean"
    matched_df = packing.match_pieces_to_gaps(spark.createDataFrame(rows, schema), 3, 4)
    assignments = to_sorted_tuples(
        matched_df.filter(F.col("is_piece")).dropna(), "size", "sequence_id"
    )

    free_gaps, expected = sorted(gaps), []
    for piece in sorted(pieces, reverse=True):
        if gap := next((gap for gap in free_gaps if gap >= piece), None):
            free_gaps.remove(gap)
            expected.append((piece, gap))
    assert len({sequence_id for _, sequence_id in assignments}) == len(assignments)
    assert sorted(
        (size, gaps[sequence_id]) for size, sequence_id in assignments
    ) == sorted(expected)


def test_sequences_are_ordered_by_position_and_never_span_position_buckets(spark):
    rng = random.Random(8)
    rows = [
        (n, "a " * rng.randrange(90), None if n == 0 else n // 3) for n in range(900)
    ]
    docs_df = make_documents_df(spark, rows, ", turn long")
    sequences = to_sorted_tuples(
        packing.pack_in_order(docs_df, F.col("turn"), stretch_length=50, capacity=64)
    )

    assert [row[0] for row in sequences] == list(range(len(sequences)))
    assert [row[1] for row in sequences] == sorted(
        min(row[3]) // 3 for row in sequences
    )
    assert all(
        len({doc_id // 150 for doc_id in row[3]}) == 1 and len(row[2]) <= 4 * 64
        for row in sequences
    )
    token_count = sum(len(text) // 2 + 1 for _, text, _ in rows)
    assert (
        sum(len(row[2]) for row in sequences) == 4 * token_count
        and len(sequences) < 1.04 * token_count / 64
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_packing_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="cannot go into"):
        packing.pack_pieces(spark.createDataFrame([(length,)], "length int"), 100)


@pytest.mark.parametrize("job", [tokens.token_shards, packing.packed_sequences])
def test_empty_input_returns_no_rows(spark, inputs, job):
    assert to_sorted_tuples(job(spark, inputs.add("documents", []))) == []


def test_every_mixture_prefix_is_within_one_block_of_target_shares(spark):
    # Sorting by deadline alone would let the high-weight source get several blocks ahead of the many low-weight ones.
    weights = {"heavy": 45, None: 10, **{f"light{n}": 3 for n in range(15)}, "muted": 0}
    sizes = {source: 4 * weight + 20 for source, weight in weights.items()} | {
        None: 20,
        "unnamed": 3,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs_df = make_documents_df(
        spark, [(n, "", source) for n, source in enumerate(sources)], ", source string"
    )
    rows = to_records(
        mixing.mix_sources(docs_df, weights, size=F.lit(1), block_size=1, max_epochs=2)
    )
    mixture = sorted(
        (row for row in rows if row["selected"]), key=lambda row: row["slot"]
    )

    assert sorted(row["doc_id"] for row in rows if row["epoch"] == 0) == list(
        range(len(sources))
    )
    assert [row["slot"] for row in mixture] == list(range(len(mixture)))
    block_counts = Counter()
    for row in mixture:
        shares = {
            source: Fraction(weight, 100)
            for source, weight in weights.items()
            if weight
        }
        released = [
            source
            for source in shares
            if block_counts[source] // shares[source] <= row["slot"]
        ]
        assert row["deadline"] == min(
            math.ceil((block_counts[source] + 1) / shares[source])
            for source in released
        )
        assert (
            row["release"] <= row["slot"] < row["deadline"]
            and row["block"] == block_counts[row["source"]]
        )
        block_counts[row["source"]] += 1
        assert all(
            abs(block_counts[source] - shares[source] * (row["slot"] + 1)) < 1
            for source in shares
        )
    assert (
        block_counts[None] == 2 * sizes[None]
        and block_counts["muted"] == block_counts["unnamed"] == 0
    )


def test_long_tailed_weights_are_scheduled_earliest_deadline_first(spark):
    # The lowest-weight sources get only one or two of about 10,000 slots, and the schedule spans several tasks.
    weights = np.array([10**7 // n**2 + 2000 for n in range(1, 101)])
    total_weight = weights.sum()
    sources = np.repeat(np.arange(len(weights)), 10_000 * weights // total_weight + 2)
    docs_df = make_documents_df(
        spark,
        [(n, "", str(source)) for n, source in enumerate(sources)],
        ", source string",
    )
    weights_by_source = {
        str(source): int(weight) for source, weight in enumerate(weights)
    }
    mixed_df = mixing.mix_sources(
        docs_df, weights_by_source, size=F.lit(1), block_size=1
    ).filter(F.col("selected"))
    mixture = to_sorted_tuples(
        mixed_df, "slot", "source", "block", "release", "deadline"
    )

    assert [row[0] for row in mixture] == list(range(len(mixture)))
    block_counts = np.zeros(len(weights), int)
    for slot, source, block, release, deadline in mixture:
        deadlines = -(-(block_counts + 1) * total_weight // weights)
        assert (
            deadline == deadlines[block_counts * total_weight // weights <= slot].min()
        )
        assert release <= slot < deadline and block == block_counts[int(source)]
        block_counts[int(source)] += 1
        assert np.all(
            np.abs(block_counts * total_weight - weights * (slot + 1)) < total_weight
        )
    assert np.any(block_counts == np.bincount(sources))


@pytest.mark.parametrize(
    ("counts", "block_size"),
    [([1000] * 20 + [10], 1), ([3000 // n for n in range(1, 1001)], 7)],
    ids=["one_small_source", "zipf_sizes_with_partly_filled_blocks"],
)
def test_default_weights_do_not_downsample_small_sources(spark, counts, block_size):
    sources = np.repeat(np.arange(len(counts)), counts)
    docs_df = make_documents_df(
        spark,
        [(n, "x", str(source)) for n, source in enumerate(sources)],
        ", source string",
    )
    mixed_df = mixing.mix_sources(docs_df, block_size=block_size).filter(
        F.col("selected")
    )
    num_selected = np.bincount(
        [int(source) for (source,) in to_sorted_tuples(mixed_df, "source")],
        minlength=len(counts),
    )

    totals = np.array(counts)
    is_small = totals <= totals.mean()
    assert num_selected[is_small].tolist() == totals[is_small].tolist()
    # A common mixture length must exist at which every temperature-scaled source is within one block of its share.
    targets = np.sqrt(totals[~is_small] * totals.mean())
    assert np.max((num_selected[~is_small] - block_size) / targets) < np.min(
        (num_selected[~is_small] + block_size) / targets
    )


def test_default_weights_downsample_only_dominant_source_regardless_of_partitioning(
    spark,
):
    rng = random.Random(6)
    sources = ["hot"] * 3000 + ["a", "b", "c", None] * 250
    rows = [
        (n, "x" * rng.randrange(50, 150), source) for n, source in enumerate(sources)
    ]
    rows += [(9000, "y" * 9000, "a"), *[(*row, "tiny") for row in EDGE_CASE_ROWS[1:4]]]
    docs_df = make_documents_df(spark, rows, ", source string")
    columns = ["source", "start", "doc_id", "piece_size", "slot", "selected", "piece"]
    actual = to_sorted_tuples(mixing.mix_sources(docs_df, block_size=200), *columns)
    assert (
        to_sorted_tuples(
            mixing.mix_sources(docs_df.repartition(5), block_size=200), *columns
        )
        == actual
    )

    pieces_by_source = defaultdict(list)
    selection_rates = {}
    for source, start, _, size, _, selected, extra in actual:
        pieces_by_source[source].append((start, size, selected))
        assert extra == "extra"
    for source, pieces in pieces_by_source.items():
        starts, lengths, selected = zip(*pieces)
        selection_rates[source] = np.mean(selected)
        assert list(starts) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) == sum(
            max(len(text or ""), 1)
            for _, text, doc_source in rows
            if doc_source == source
        )
    assert (
        0.4 < selection_rates["hot"] < 0.55
        and min(selection_rates[source] for source in ["a", "b", "c", None]) > 0.98
    )


def test_mixture_of_multi_block_documents_stays_within_one_block_of_target_shares(
    spark, tmp_path
):
    rng, block_size = random.Random(7), 2**14
    sources = ["hot"] * 90 + ["a", "b", None] * 30
    rows = [
        (n, "x" * rng.choice([900, 5000, 8 * block_size + n]), source)
        for n, source in enumerate(sources)
    ]
    make_documents_df(spark, rows, ", source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pieces = to_records(mixing.source_mixture(spark, str(tmp_path)))

    for doc_id, text, _ in rows:
        starts, sizes = zip(
            *sorted(
                (p["piece_start"], p["piece_size"])
                for p in pieces
                if p["doc_id"] == doc_id
            )
        )
        assert [*starts, len(text)] == list(accumulate(sizes, initial=0))
    weights = {p["source"]: p["weight"] for p in pieces}
    sizes_by_slot = defaultdict(Counter)
    for piece in pieces:
        if piece["selected"]:
            sizes_by_slot[piece["slot"]][piece["source"]] += piece["piece_size"]
    assert (
        sorted(sizes_by_slot) == list(range(len(sizes_by_slot)))
        and len(sizes_by_slot) > 300
    )
    cumulative_sizes = Counter()
    for slot in range(len(sizes_by_slot)):
        cumulative_sizes += sizes_by_slot[slot]
        assert all(
            abs(cumulative_sizes[source] / block_size - weights[source] * (slot + 1))
            < 1
            for source in weights
        )


def test_sources_smaller_than_one_block_get_proportional_weights(spark):
    rows = [(n, "x" * 100 * n, f"tiny{n}") for n in range(1, 5)] + [
        (9, "x" * 3000, "large")
    ]
    mixed_df = mixing.mix_sources(make_documents_df(spark, rows, ", source string"))
    weights = [
        weight
        for _, weight in to_sorted_tuples(
            mixed_df.filter(F.col("selected")), "doc_id", "weight"
        )
    ]
    assert [weight / weights[0] for weight in weights[:4]] == pytest.approx(
        [1, 2, 3, 4]
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_mixture_selects_all_edge_case_rows_at_distinct_offsets(spark, rows):
    docs_df = make_documents_df(
        spark, [(*row, None) for row in rows], ", source string"
    )
    placements = to_sorted_tuples(mixing.mix_sources(docs_df), "start", "selected")
    assert len(set(placements)) == len(rows) and all(
        selected for _, selected in placements
    )
