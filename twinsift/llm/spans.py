"""Remove byte spans from documents."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    when,
)

from twinsift.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    left_join_as_struct,
    document_key,
    unique_column_name,
    text_bytes,
    with_computed_columns,
)

REMOVAL_SCHEMA = (
    "text string, kept_bytes binary, n_bytes bigint, n_removed bigint, "
    "removed_spans array<struct<start: int, end: int>>"
)


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    min_length: int = 1,
    chosen: Column | None = None,
    figures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge ``spans`` (document key, ``start``, ``end``) and remove those of at least ``min_length`` bytes.

    ``removed_spans`` lists the merged spans that were removed and ``n_bytes`` is the original size. ``kept_bytes``
    holds the exact remaining bytes; ``text`` also drops any partial characters left at span boundaries.
    If the ``chosen`` condition is given, only matching spans are removed. ``figures`` maps extra output columns
    to aggregates over all of a document's spans, defaulting to 0 for documents without spans.
    """
    struct_col, figures = unique_column_name(docs, "spans"), figures or {}
    aggregates = {
        "spans": _collect_spans(lit(True) if chosen is None else chosen),
        **figures,
    }
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    joined = left_join_as_struct(docs, spans_by_doc, document_key(), struct_col)
    cleaned = with_computed_columns(
        joined,
        partial(_remove_byte_spans, min_length=min_length),
        REMOVAL_SCHEMA,
        text_bytes(),
        f"{struct_col}.spans",
    )
    return cleaned.withColumns(
        {name: coalesce(col(struct_col)[name], lit(0)) for name in figures}
    ).drop(struct_col)


def count_covered_bytes(chosen: Column) -> Column:
    """Return an aggregate that counts the bytes in the union of the spans matching ``chosen``."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc[0], span[1])
        return array(max_end, acc[1] + max_end - greatest(acc[0], span[0]))

    return F.aggregate(sort_array(_collect_spans(chosen)), lit([0, 0]), add_span)[
        1
    ].cast("bigint")


def merge_spans(spans: list) -> list[list[int]]:
    """Merge overlapping or adjacent ``(start, end)`` spans and return them in sorted order."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _collect_spans(chosen: Column) -> Column:
    return collect_set(when(chosen, array("start", "end")))


def _remove_byte_spans(data: bytes, spans: list | None, min_length: int) -> tuple:
    removed_spans = [
        (start, end)
        for start, end in merge_spans(spans or [])
        if end - start >= min_length
    ]
    boundaries = [
        0,
        *[boundary for span in removed_spans for boundary in span],
        len(data),
    ]
    chunks = [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
    kept_bytes = b"".join(chunks)
    return (
        "".join(chunk.decode(errors="ignore") for chunk in chunks),
        kept_bytes,
        len(data),
        len(data) - len(kept_bytes),
        removed_spans,
    )
