import hashlib
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import common, exact_dedup, near_dedup, substring_dedup
from millrace.sources.tables import ensure_checkpoint_dir
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, sort_rows, random_words

JOBS = {
    exact_dedup.exact_duplicates: exact_dedup.EXACT_DUPLICATES_SQL,
    near_dedup.near_duplicates: near_dedup.NEAR_DUPLICATES_SQL,
    substring_dedup.trimmed_documents: substring_dedup.TRIMMED_DOCUMENTS_SQL,
}
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = random_words(
            rng, rng.randrange(2)
        )
    return words


def make_near_duplicate_texts(seed):
    """Generate clusters of randomly edited copies (one with a third of all rows), an overlap chain and a very long pair."""
    rng = random.Random(seed)
    boilerplate = random_words(rng, 30)
    texts = []
    for length, cluster_size in [
        (90, 60),
        *[(rng.choice([2, 4, 5, 9, 40, 200]), rng.randrange(1, 7)) for _ in range(25)],
    ]:
        original = random_words(rng, length) + boilerplate * rng.randrange(2)
        texts += [
            apply_random_edits(rng, original, rng.randrange(4) * (length > 5))
            for _ in range(cluster_size)
        ]
    chain = random_words(rng, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    long_text = random_words(rng, 60_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 30),
        ["again"] * 3000,
        ["again"] * 70,
        ["a", "b"] * 40,
    ]
    rng.shuffle(texts)
    joined_texts = [rng.choice([" ", " ", "\n", " \t"]).join(words) for words in texts]
    return [
        (n * 3, text.upper() if n % 17 == 0 else text)
        for n, text in enumerate(joined_texts)
    ] + EDGE_CASE_ROWS


@pytest.mark.parametrize("job", JOBS)
def test_sample_matches_sql(spark, sample_dir, job):
    assert_same_rows(job(spark, sample_dir), run_sql(JOBS[job], sample_dir))


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, inputs, job):
    assert to_sorted_tuples(job(spark, inputs.add("documents", []))) == []


@deterministic_settings
@given(st.lists(st.text("ab \n\0é\x1c\x0b", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    encoded = [text.encode() for text in texts]
    hashes, offsets = common.hash_words(encoded)
    words = [word for text in encoded for word in text.split()]
    assert np.diff(offsets).tolist() == [len(text.split()) for text in encoded]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@pytest.mark.parametrize(
    "collides, max_broadcast", [(False, 2**24), (True, 2**24), (True, 0)]
)
def test_equal_texts_are_grouped_even_when_fingerprints_collide(
    spark, monkeypatch, collides, max_broadcast
):
    monkeypatch.setattr(exact_dedup, "MAX_BROADCAST_BYTES", max_broadcast)
    lines = [f"line {n}.\n" for n in range(4000)]
    texts = [
        "".join(lines),
        "".join(lines).upper(),
        "".join(lines[::-1]),
        "".join(lines) + " ",
        "x" * 700_000,
    ]
    texts += ["x" * 700_001, "Äb", "ÄB", "äb", "K", "\u212a", *["Copy."] * 12]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, "copy.")]
    fingerprint = (
        (lambda chunk: F.length(chunk).cast("long") % 3) if collides else F.xxhash64
    )
    result_df = exact_dedup.group_equal_texts(
        make_documents_df(spark, rows), fingerprint
    )

    groups = defaultdict(list)
    for doc_id, text in sort_rows(rows):
        groups[(text or "").encode().lower()].append(doc_id)
    expected = [
        (doc_id, ids[-1], len(ids), rank == len(ids), hashlib.sha256(text).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids, 1)
    ]
    assert to_sorted_tuples(result_df.drop("text_hash")) == sort_rows(expected)


def test_insertion_changes_only_the_containing_chunk(spark):
    text = "".join(f"sentence {n}." for n in range(2000))
    chunks_df = exact_dedup.split_into_chunks(
        make_documents_df(spark, [(1, text), (2, f"new {text}")])
    )
    rows = to_sorted_tuples(chunks_df, "doc_id", "position", "chunk")
    original, shifted = (
        [chunk for doc_id, _, chunk in rows if doc_id == target_id]
        for target_id in (1, 2)
    )
    assert "".join(original) == text and len(original) > 50
    assert original[1:] == shifted[1:]


def brute_force_near_duplicates(rows, shingle_words, threshold):
    """Return (doc_id, shingle count, link count, component ID, keep flag) for each row by comparing all pairs."""
    word_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, 1))
        }
        - {()}
        for words in word_lists
    ]
    link_counts = Counter()
    components = [{n} for n in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and Fraction(
            overlap, len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ) >= Fraction(threshold):
            link_counts.update([left, right])
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_sets[n]), link_counts[n], min_ids[n], row[0] == min_ids[n])
        for n, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "shingle_words, threshold, group_sets", [(5, "0.8", 512), (2, "0.9", 7)]
)
def test_jaccard_join_matches_brute_force(spark, shingle_words, threshold, group_sets):
    rows = make_near_duplicate_texts(shingle_words)
    result_df = near_dedup.jaccard_join(
        make_documents_df(spark, rows), shingle_words, float(threshold), group_sets
    )

    expected = brute_force_near_duplicates(rows, shingle_words, threshold)
    assert max(n_links for _, _, n_links, _, _ in expected) > 20
    assert to_sorted_tuples(result_df.drop("text_hash")) == sort_rows(expected)


def test_components_are_complete_with_link_counting_disabled(spark):
    # With about one set per group, the ring pass misses many links that the second pass must find.
    rows = make_near_duplicate_texts(5)
    result_df = near_dedup.jaccard_join(
        make_documents_df(spark, rows), 5, 0.8, group_sets=1, count_links=False
    )

    expected = [
        (doc_id, size, *outcome)
        for doc_id, size, _, *outcome in brute_force_near_duplicates(rows, 5, "0.8")
    ]
    assert to_sorted_tuples(result_df.drop("text_hash")) == sort_rows(expected)


def test_largest_component_is_compared_only_with_external_sets(spark):
    ensure_checkpoint_dir(spark)
    member_ids = range(300)
    external_ids = range(300, 315)
    rows = [(1, n, 50, [0]) for n in [*member_ids, *external_ids]] + [
        (2, n, 50, [1]) for n in member_ids
    ]
    memberships_df = spark.createDataFrame(
        rows, "cell long, set_id long, size long, positions array<int>"
    )
    roots_df = spark.createDataFrame(
        [(n, 0) for n in member_ids[1:]], "node long, parent long"
    )
    regrouped_df = near_dedup.regroup_around_largest_components(
        memberships_df, roots_df, group_sets=10
    )

    assignments = regrouped_df.select("set_id", F.inline("cells")).collect()
    assert sorted(
        (assignment.cell, assignment.set_id) for assignment in assignments
    ) == [(1, n) for n in range(315)]
    for assignment in assignments:
        assert (assignment.group < 2) == (assignment.set_id in external_ids)
        assert assignment.other_groups == list(
            range(32 if assignment.set_id in external_ids else 2)
        )


@deterministic_settings
@given(
    st.lists(
        st.frozensets(st.integers(0, 12), min_size=1),
        min_size=1,
        max_size=12,
        unique=True,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(1, 2), Fraction(4, 5), Fraction(17, 20)]),
)
def test_tiles_count_each_link_once_regardless_of_shingle_partitioning(sets, threshold):
    link_counts = Counter()
    for cell in range(3):
        rows = [
            {
                "set_id": n,
                "copies": 1,
                "group": 0,
                "other_group": 0,
                "shingles": shingles,
                "positions": positions,
            }
            for n, shingles in enumerate(np.array(sorted(members)) for members in sets)
            if (
                positions := np.flatnonzero(
                    shingles[: int(len(shingles) * (1 - threshold)) + 1] % 3 == cell
                ).tolist()
            )
        ]
        for set_id, _, n_links in near_dedup.join_tile(rows, threshold) if rows else []:
            link_counts[set_id] += n_links
    pairs = combinations(range(len(sets)), 2)
    linked_pairs = [
        (a, b)
        for a, b in pairs
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    assert link_counts == Counter(member for pair in linked_pairs for member in pair)


def test_long_chain_forms_one_connected_component(spark):
    ensure_checkpoint_dir(spark)
    path = random.Random(0).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (201, 200),
        (202, 202),
    ]
    result_df = near_dedup.connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    )
    assert to_sorted_tuples(result_df) == [
        *[(node, 0) for node in range(1, 100)],
        (201, 200),
    ]


def brute_force_removed_positions(rows, window):
    """Return the set of word positions that substring deduplication should remove from each row."""
    word_lists = [(text or "").encode().split() for _, text in rows]
    doc_ngrams = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in word_lists
    ]
    min_doc_ids = {}
    for (doc_id, _), ngrams in zip(rows, doc_ngrams):
        for ngram in ngrams if doc_id is not None else []:
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    return [
        {
            position
            for start, ngram in enumerate(ngrams)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
            for position in range(start, start + window)
        }
        for (doc_id, _), ngrams in zip(rows, doc_ngrams)
    ]


@pytest.mark.parametrize(
    "window, options",
    [(50, {}), (6, {"shard_words": 1500, "max_broadcast_bytes": 1_000_000})],
    ids=["all automata broadcast", "most shards sent to their tasks"],
)
def test_repeated_span_removal_matches_brute_force(spark, monkeypatch, window, options):
    monkeypatch.setattr(substring_dedup, "PASSAGES_PER_BLOCK", 16)
    passage = random_words(random.Random(1), window)
    boundary_cases = [passage, ["x", *passage, "y"], passage[:-1], [*passage[1:], "z"]]
    rows = make_near_duplicate_texts(window) + [
        (1000 + n, " ".join(words)) for n, words in enumerate(boundary_cases)
    ]
    rows += [
        (None, " ".join(passage)),
        (2000, " ".join(passage)),
        (2000, " ".join(passage)),
    ]
    result_df = substring_dedup.remove_repeated_spans(
        make_documents_df(spark, rows), window, **options
    )

    expected = []
    for (doc_id, text), removed in zip(
        rows, brute_force_removed_positions(rows, window)
    ):
        words = (text or "").encode().split()
        expected.append(
            (
                doc_id,
                [word for n, word in enumerate(words) if n not in removed],
                len(words),
                len(removed),
            )
        )
    actual = [
        (doc_id, text.encode().split(), *counts)
        for doc_id, text, *counts in to_sorted_tuples(result_df.drop("spans"))
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_span_removal_preserves_whitespace_and_merges_overlapping_spans(spark):
    rows = [(1, "a b c"), (2, "c d e"), (3, "\tkeep\nthis  a b\nc d e  and\r\nthat ")]
    result_df = substring_dedup.remove_repeated_spans(
        make_documents_df(spark, rows), window=3, max_broadcast_bytes=0
    )
    assert to_sorted_tuples(result_df)[2] == (
        3,
        "\tkeep\nthis  and\r\nthat ",
        9,
        5,
        [{"start": 2, "end": 7}],
    )


@deterministic_settings
@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=25), min_size=1, max_size=5),
    st.integers(1, 6),
)
def test_automaton_finds_exactly_the_windows_seen_in_earlier_documents(
    word_lists, window
):
    rows = [(n, " ".join(words)) for n, words in enumerate(word_lists)]
    ids = [n for n, _ in rows]
    texts = [text.encode() for _, text in rows]
    zeros = [0] * len(rows)
    automaton = substring_dedup.build_automaton(
        pa.table({"holder_id": ids, "words": texts})
    )
    passages = pa.table(
        {"doc_id": ids, "text_hash": zeros, "first_word": zeros, "text": texts}
    )
    removed = [set() for _ in rows]
    for span in substring_dedup.find_spans(automaton, passages, window).to_pylist():
        removed[span["doc_id"]].update(range(span["start"], span["end"]))
    assert removed == brute_force_removed_positions(rows, window)


def test_sample_link_counts_match_sql(spark, sample_dir):
    linked_df = near_dedup.jaccard_join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), 4, 0.85
    )
    expected = run_sql(near_dedup.LINKED_DOCUMENTS_SQL, sample_dir)
    assert_same_rows(linked_df.select(expected.column_names), expected)
