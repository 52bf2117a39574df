from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows
from twinsift.llm import queries
from twinsift.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from twinsift.session import create_small_dataframe

WEIGHT_SCHEMA = "source string, weight double"


def reference_budget_allocation(sizes, weights, budget):
    targets = {}
    while unallocated := sizes.keys() - targets.keys():
        unit_budget = (budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = {
            source: 3 * sizes[source]
            for source in unallocated
            if unit_budget * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {
            source: unit_budget * weights[source] for source in unallocated
        }
    return targets


def test_job_meets_capped_targets(spark, documents, corpus_dir):
    word_counts = {
        row["doc_id"]: len((row["text"] or "").encode().split()) for row in documents
    }
    sizes = Counter()
    for row in documents:
        sizes[row["source"]] += word_counts[row["doc_id"]]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_budget_allocation(
        sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)},
        sizes.total(),
    )
    assert targets[None] == 3 * sizes[None]

    actual = collect_by_key(queries.source_mix(spark, corpus_dir), "doc_id")
    assert {doc_id: row["size"] for doc_id, row in actual.items()} == word_counts
    for source, target in targets.items():
        source_rows = [row for row in actual.values() if row["source"] == source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_sampling_matches_hash_order_and_is_monotonic_in_budget(spark):
    docs_df = spark.range(27_000).selectExpr(
        "id AS doc_id", "'' AS text", "if(id % 3 = 0, 'a', 'b') AS source"
    )
    weights_df = create_small_dataframe(spark, [("a", 3.0), ("b", 1.0)], WEIGHT_SCHEMA)
    plan_df = plan_mix(
        docs_df, weights_df, budgets=[0.1, 0.5, 2.0], size=col("doc_id") % 9 + 1
    )
    hash_ordered_df = plan_df.orderBy(
        shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 4), "budget"
    )
    rows_by_source_budget = defaultdict(list)
    copies_by_doc = defaultdict(list)
    for row in collect_rows(hash_ordered_df):
        rows_by_source_budget[row["source"], row["budget"]].append(row)
        copies_by_doc[row["doc_id"]].append(row["copies"])
    assert all(
        len(copies) == 3 and copies == sorted(copies)
        for copies in copies_by_doc.values()
    )
    assert [rows_by_source_budget[source, 2.0][0]["target"] for source in "ab"] == [
        108_000,
        162_000,
    ]
    for rows in rows_by_source_budget.values():
        epochs, remainder = divmod(rows[0]["target"], rows[0]["source_size"])
        for row in rows:
            assert row["copies"] == epochs + (2 * remainder >= row["size"])
            remainder -= row["size"]


def test_handles_nulls_duplicates_missing_weights_and_conflicting_columns(spark):
    rows = [
        (None, "a b", None, None),
        (None, "a b", None, None),
        (1, None, "en", "empty"),
        (2, "w " * 8, "en", "out"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "copies")
    weights_df = create_small_dataframe(
        spark,
        [(None, 1.0), (None, None), ("empty", 9.0), ("absent", 9.0)],
        WEIGHT_SCHEMA,
    )
    plan_rows = collect_rows(plan_mix(docs_df, weights_df))
    actual = Counter((row["source"], row["target"], row["copies"]) for row in plan_rows)
    assert actual == {(None, 12, 3): 2, ("empty", 0, 0): 1, ("out", 0, 0): 1}
    assert_conflicting_columns_preserved(plan_rows, "copies")
    assert (
        collect_rows(mix_sources(docs_df, weights_df)) == collect_rows(docs_df)[:1] * 6
    )


def test_empty_table(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        plan_mix(docs_df, assign_cyclic_weights(docs_df, [1]))
        .select("copies")
        .collect()
        == []
    )
