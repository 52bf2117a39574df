"""Equi-join matchers that pair records on exact values, normalized values or phonetic codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    transform,
)

from twinsift.functions.phonetic import PHONETIC_CODES
from twinsift.functions.scores import PAIR_COLUMNS
from twinsift.functions.text import (
    to_comparable_text,
    keep_latin_letters,
    keep_alphanumeric,
)
from twinsift.operators.cleaning import normalize_match_columns
from twinsift.operators.joins.skew import with_group_aggregates
from twinsift.operators.pairs import pair_by_keys
from twinsift.workspace import materialize


def exact_pairs(
    records: DataFrame, columns: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Return the pairs that match on all ``columns``, ignoring case and leading or trailing whitespace."""
    return pair_by_keys(
        normalize_match_columns(records, columns), [*scope, *columns]
    ).select(*scope, *PAIR_COLUMNS)


def with_exact_duplicate_groups(
    records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add each duplicate group's ``kept_id`` (its smallest id) and ``group_size``. Scales linearly, unlike listing pairs."""
    return with_group_aggregates(
        records,
        columns,
        F.min("record_id").alias("kept_id"),
        count("*").alias("group_size"),
    )


def normalized_pairs(
    records: DataFrame, columns: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Return the pairs that match ignoring accents, punctuation and spacing. ``is_exact`` is true if those match too."""
    values = [to_comparable_text(column) for column in columns]
    join_keys = array(*[keep_alphanumeric(value) for value in values])
    keyed_df = materialize(
        records.select(
            *scope, "record_id", join_keys.alias("keys"), array(*values).alias("values")
        )
    )
    is_exact = expr("a.values = b.values AS is_exact")
    return pair_by_keys(
        keyed_df.filter(~array_contains("keys", "")),
        [*scope, "keys"],
        derived=[is_exact],
    ).drop("keys")


def phonetic_pairs(
    records: DataFrame,
    columns: Sequence[str],
    algorithms: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return, per ``algorithm``, the pairs whose phonetic codes all match, with a ``<column>_code`` for each column."""
    unknown = [algorithm for algorithm in algorithms if algorithm not in PHONETIC_CODES]
    if unknown:
        raise ValueError(
            f"Unknown phonetic algorithms {unknown}; use one of {list(PHONETIC_CODES)}."
        )
    letters = array(
        *[keep_latin_letters(to_comparable_text(column)) for column in columns]
    )
    encodings = [
        struct(
            lit(name).alias("algorithm"),
            transform("letters", PHONETIC_CODES[name]).alias("codes"),
        )
        for name in algorithms
    ]
    encoded_df = records.withColumn("letters", letters).select(
        *scope, "record_id", inline(array(*encodings))
    )
    pairs_df = pair_by_keys(
        materialize(encoded_df).filter(~array_contains("codes", "")),
        [*scope, "algorithm", "codes"],
    )
    code_columns = [
        col("codes")[i].alias(f"{column}_code") for i, column in enumerate(columns)
    ]
    return pairs_df.select(*scope, *PAIR_COLUMNS, "algorithm", *code_columns)
