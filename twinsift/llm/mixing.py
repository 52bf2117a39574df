"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each source is repeated for as many full epochs as its target allows. The remainder is filled by sampling
documents whose hash is below a threshold. A size histogram over the leading hash bits locates the bucket
containing that threshold, and only this bucket is refined with further bits. Hashes do not depend on the
budget, so the mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from twinsift.llm.frames import left_join_as_struct, columns_except, unique_column_name
from twinsift.operators.ordering import with_row_number
from twinsift.workspace import store, store_with_count

HASH_BITS, BITS_PER_LEVEL = 60, 10
# The pool column wraps the source in a struct to make it a null-safe join key.
QUOTA_KEYS = ["pool", "budget"]


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    ranked = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "rank"
    )
    weight_idx = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in cycle])[weight_idx].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row once per ``budget``, with its ``size``, ``copies`` and per-source ``source_size`` and ``target``.

    A budget is the size of the mix as a fraction of the corpus. It is allocated by ``weights`` (``source``,
    ``weight``), with each source capped at ``max_epochs`` times its size and the excess redistributed. A
    source's sampled size is within half a document of its target. ``size`` defaults to :func:`word_count`.

    Null is treated as a regular source, sources without a positive weight are not sampled, and a null size
    is 0. Rows with equal ``doc_id`` and ``text``, including nulls, share a hash and are sampled together.
    Existing columns with the output names are replaced, and empty input gives empty output.
    """
    if not budgets or min(budgets) < 0 or max_epochs <= 0:
        raise ValueError(
            "Give at least one budget, none below 0, and a positive max_epochs."
        )
    size = greatest((word_count() if size is None else size).cast("bigint"), lit(0))
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - HASH_BITS
    )
    doc_sizes = store(
        docs.select(
            struct("source").alias("pool"),
            size.alias("size"),
            sample_hash.alias("draw"),
        ),
        "sizes",
    )

    quotas = _compute_quotas(doc_sizes, weights, sorted(set(budgets)), max_epochs)
    plan = store(
        quotas.join(
            _sampling_thresholds(doc_sizes.filter("size > 0"), quotas),
            QUOTA_KEYS,
            "left",
        ),
        "plan",
    )

    struct_name = unique_column_name(docs, "plan")
    joined = left_join_as_struct(docs, plan, {"pool": struct("source")}, struct_name)
    source_plan = col(struct_name)
    new_columns = {
        "budget": source_plan["budget"],
        "size": size,
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "copies": source_plan["epochs"]
        + (sample_hash < coalesce(source_plan["threshold"], lit(0))).cast("int"),
    }
    return joined.select(
        *columns_except(docs, list(new_columns)),
        *[column.alias(name) for name, column in new_columns.items()]
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row unchanged, repeated as many times as :func:`plan_mix` specifies when sizing by word count."""
    wrapped = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    plan = plan_mix(wrapped, weights, [budget], max_epochs, seed=seed)
    return plan.select(inline(array_repeat("row", col("copies"))))


def _compute_quotas(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: float,
) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``epochs`` and the remainder to sample (``rest``) per source and budget."""
    weight = greatest(
        F.max(nanvl(col("weight").cast("double"), lit(0.0))), lit(0.0)
    ).alias("weight")
    source_weights = weights.groupBy(struct("source").alias("pool")).agg(weight)
    source_sizes = doc_sizes.groupBy("pool").agg(F.sum("size").alias("source_size"))
    sources = source_sizes.join(source_weights, "pool", "left").fillna({"weight": 0.0})
    sources = store(
        sources.withColumn("cap", col("source_size") * float(max_epochs)), "sources"
    )

    targets = [
        struct(
            lit(float(budget)).alias("budget"),
            _allocate_budget(sources, budget).alias("target"),
        )
        for budget in budgets
    ]
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    quotas = sources.select("pool", "source_size", inline(array(*targets))).withColumn(
        "epochs", epochs
    )
    return quotas.withColumn("rest", expr("target - epochs * source_size"))


def _allocate_budget(sources: DataFrame, budget: float) -> Column:
    """Allocate the budget by weight, redistributing the excess from capped sources until no more reach their cap."""
    is_capped = lit(False)
    n_capped = None
    allocation = None
    while True:
        totals = sources.agg(
            count_if(is_capped).alias("capped"),
            (
                F.sum("source_size") * float(budget)
                - F.sum(when(is_capped, col("cap")).otherwise(0))
            ).alias("left"),
            F.sum(when(~is_capped, col("weight"))).alias("weight"),
        ).first()
        if not totals.weight:
            return when(is_capped, col("cap")).otherwise(0.0)
        if n_capped is not None and totals.capped <= n_capped:
            return least(allocation, col("cap"))
        allocation = col("weight") * totals.left / totals.weight
        is_capped = allocation >= col("cap")
        n_capped = totals.capped


def _sampling_thresholds(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the hash ``threshold`` for each quota that brings the sampled size closest to its remainder."""
    # A boundary is the bucket containing a threshold, with the remainder still unfilled at its lower edge.
    boundaries = quotas.filter("rest > 0").select(
        *QUOTA_KEYS, "rest", lit(0).alias("parent")
    )
    thresholds = []
    preceding_buckets = (
        Window.partitionBy(*QUOTA_KEYS)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for shift in range(HASH_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        bucket = shiftright("draw", shift)
        histogram = doc_sizes.groupBy("pool", bucket.alias("bucket")).agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        boundary_buckets = store(
            histogram.withColumn("parent", shiftright("bucket", BITS_PER_LEVEL))
            .join(boundaries, ["pool", "parent"])
            .withColumn(
                "rest",
                col("rest") - coalesce(F.sum("size").over(preceding_buckets), lit(0)),
            )
            .filter("rest > 0 AND rest <= size"),
            "boundaries",
        )
        threshold_sql = "lowest + int(2 * rest >= size) AS threshold"
        thresholds.append(
            boundary_buckets.filter("lowest = highest").selectExpr(
                *QUOTA_KEYS, threshold_sql
            )
        )

        boundaries = boundary_buckets.filter("lowest < highest").selectExpr(
            *QUOTA_KEYS, "rest", "bucket AS parent"
        )
        boundary_docs = doc_sizes.withColumn("parent", bucket).join(
            boundaries, ["pool", "parent"], "left_semi"
        )
        doc_sizes, n_remaining = store_with_count(boundary_docs, "sizes")
        if not n_remaining:
            break
    return reduce(DataFrame.unionByName, thresholds)
