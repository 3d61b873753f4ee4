import random

import numpy as np
import pytest

import corpus_pipeline
from millrace.llm.mixing import mix_sources
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, sort_rows
from tests.llm.test_classifiers import SYLLABLES, random_text
from tests.llm.test_sequences import encode_text

EXTRA_COLUMNS_DDL = ", lang string, source string"


def expected_token_chunks(rows):
    encoded = [(doc_id, encode_text("word_bpe_49k", text, 1)) for doc_id, text in rows]
    return sort_rows(
        [
            (doc_id, ids[start : start + 4096].tobytes())
            for doc_id, ids in encoded
            for start in range(0, len(ids), 4096)
        ]
    )


def unpack_sequences(sequences_df):
    chunks = []
    for ids, doc_ids, offsets in to_sorted_tuples(
        sequences_df, "ids", "doc_ids", "offsets"
    ):
        assert len(ids) <= 4 * 4096
        chunks += zip(
            doc_ids,
            map(bytes, np.split(np.frombuffer(ids, "<u4"), offsets[1:])),
            strict=True,
        )
    return sort_rows(chunks)


def test_each_stage_filters_expected_rows_and_preserves_columns(spark, tmp_path):
    rng = random.Random(9)
    languages = list(SYLLABLES) * 60
    rows = [
        (n, random_text(rng, lang, 400), lang, "hot" if n > 60 else f"site{n % 4}")
        for n, lang in enumerate(languages)
    ]
    multilingual_text = " ".join(
        random_text(rng, lang, 200 if lang == "greek" else 300) for lang in SYLLABLES
    )
    rows += [(500, multilingual_text, None, "site0"), (501, "12 34", "up", "site0")]
    rows += [
        (502, rows[0][1].upper(), None, "site0"),
        (503, f"{rows[1][1]} cba", None, "site0"),
        rows[2],
    ]
    rows += [
        (None, random_text(rng, "up", 9000), None, None),
        *[(*row, None, None) for row in EDGE_CASE_ROWS[1:4]],
    ]
    docs = make_documents_df(spark, rows, EXTRA_COLUMNS_DDL)

    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage[name] = [doc_id for (doc_id,) in to_sorted_tuples(docs, "doc_id")]
        assert docs.dtypes == input_dtypes + [("mixture_slot", "bigint")] * (
            name == "source_mixing"
        )

    assert ids_by_stage["language_id"] == [None, 0, 1, 2, *range(2, 180), 502, 503]
    assert ids_by_stage["exact_dedup"] == [None, *range(1, 180), 502, 503]
    assert ids_by_stage["near_dedup"] == [None, *range(1, 180), 502]
    dropped_ids = set(ids_by_stage["near_dedup"]) - set(ids_by_stage["source_mixing"])
    mixture_df = mix_sources(
        spark.read.parquet(f"{tmp_path}/near_dedup"), cut_documents=False
    )
    assert dropped_ids == {
        doc_id
        for doc_id, selected in to_sorted_tuples(mixture_df, "doc_id", "selected")
        if not selected
    }
    assert set() < dropped_ids < set(range(61, 180))
    sequences_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert (
        unpack_sequences(sequences_df)
        == expected_token_chunks(to_sorted_tuples(docs, "doc_id", "text"))
        and sequences_df.count() < docs.count()
    )


def test_sample_is_packed_as_token_ids_in_mixture_order(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "new_run_dir", lambda *_: str(tmp_path))
    sequences_df = corpus_pipeline.run(spark, sample_dir)
    mixture_df = spark.read.parquet(f"{tmp_path}/source_mixing")
    assert unpack_sequences(sequences_df) == expected_token_chunks(
        to_sorted_tuples(mixture_df, "doc_id", "text")
    )

    slots = dict(to_sorted_tuples(mixture_df, "doc_id", "mixture_slot"))
    rows = to_sorted_tuples(sequences_df, "sequence_id", "doc_ids", "ids")
    pairs = np.array(
        [
            (sequence_id, slots[doc_id])
            for sequence_id, doc_ids, _ in rows
            for doc_id in doc_ids
        ]
    )
    assert (
        np.all(np.diff(pairs[:, 1] // corpus_pipeline.SLOTS_PER_STRETCH) >= 0)
        and np.corrcoef(pairs.T)[0, 1] > 0.9
    )
    assert sum(len(ids) for *_, ids in rows) > 0.97 * 4 * 4096 * len(rows)


@pytest.mark.parametrize(
    "name, staying",
    [
        ("language_id", [None, -4, -4, -3, -3, 1]),
        ("exact_dedup", [None, -6, -5, -4, -3, -3, 1]),
        ("near_dedup", [None, -7, -6, -5, -4, -3, -3, 1]),
        ("source_mixing", [None, -7, -6, -5, -4, -4, -3, -3, 1]),
        ("packing", None),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, staying):
    rows = [*EDGE_CASE_ROWS, (1, random_text(random.Random(1), "up", 30_000))]
    docs = make_documents_df(
        spark, [(*row, "up", None) for row in rows], EXTRA_COLUMNS_DDL
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    if name == "packing":
        assert unpack_sequences(result_df) == expected_token_chunks(rows)
    else:
        assert to_sorted_tuples(result_df, "doc_id", "slot") == [
            (doc_id, "extra") for doc_id in staying
        ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, [], EXTRA_COLUMNS_DDL).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sequences_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sequences_df.columns == [
        "sequence_id",
        "mixture_slot",
        "ids",
        "doc_ids",
        "offsets",
    ]
    assert to_sorted_tuples(sequences_df) == []
