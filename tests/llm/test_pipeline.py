from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    mutate_text,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def test_pipeline_applies_all_stages(spark, tmp_path, model):
    clean_texts = [generate_text(200, seed) for seed in range(24)]
    # The password and the uppercase text are synthetic test data.
    texts = [
        f"{clean_texts[0]} password=made-up-1",
        *clean_texts[1:],
        mutate_text(clean_texts[1], 2, 0),
        clean_texts[2],
    ]
    texts += [generate_text(200, 99).upper(), None]
    rows = [
        corpus.make_document(
            doc_id, text, source="a" if doc_id < 4 or doc_id >= 24 else "b"
        )
        for doc_id, text in enumerate(texts)
    ]
    actual = collect_rows(
        corpus_pipeline.run(spark, corpus.write_documents(rows, tmp_path))
    )

    copy_counts = Counter(row["doc_id"] for row in actual)
    assert [copy_counts[doc_id] for doc_id in (0, 1, 2, 3, 24, 25, 26, 27)] == [
        3,
        3,
        3,
        3,
        0,
        0,
        0,
        0,
    ]
    assert Counter(copy_counts[doc_id] for doc_id in range(4, 24)) == {1: 12, 0: 8}
    processor = sentencepiece.SentencePieceProcessor(model_proto=model.serialized)
    for row in actual:
        assert (
            row["text"]
            == processor.decode(row["ids"])
            == texts[row["doc_id"]].replace("made-up-1", "[REDACTED]")
        )
        assert (row["n_chars"], row["n_tokens"]) == (len(row["text"]), len(row["ids"]))


@pytest.mark.parametrize(
    "name, rows_left",
    [
        ("quality_rules", 4),
        ("near_duplicates", 14),
        ("secret_scan", 17),
        ("source_mix", 17),
        ("piece_encoding", 17),
    ],
)
def test_stage_handles_nulls_long_texts_duplicates_and_conflicting_columns(
    spark, name, rows_left
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(80, 0)),
        (50, generate_text(80, 0)),
        (50, generate_text(80, 0)),
    ]
    docs_df = make_documents_df(spark, [(*row, None, None) for row in rows])
    docs_df = with_conflicting_columns(
        docs_df, "kept", "component_id", "copies", "size", "secrets"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    actual = collect_rows(result_df)
    assert len(actual) == rows_left
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    assert name == "piece_encoding" or result_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(actual)


def test_encoding_overwrites_existing_output_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ["a"]), "ids", "offsets", "n_tokens"
    )
    actual = collect_rows(
        dict(corpus_pipeline.STAGES)["piece_encoding"](spark, docs_df, "")
    )
    assert [(row["offsets"], row["n_tokens"]) for row in actual] == [([0, 0, 1, 1], 3)]
    assert_conflicting_columns_preserved(actual, "ids", "offsets", "n_tokens")


def test_empty_table(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, corpus.write_documents([], tmp_path))
        .select("ids")
        .collect()
        == []
    )
