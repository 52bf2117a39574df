"""Salted lookup joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from twinsift.workspace import materialize

ROWS_PER_SALT = 250_000


class Salter:
    """Detects hot keys in ``df`` and assigns each a number of salts proportional to its row count."""

    def __init__(self, df: DataFrame, keys: Sequence[str], rows_per_salt: int):
        self._key = xxhash64(*keys)
        self._salts = coalesce("_salts", lit(1))
        num_salts = ceil(count("*") / rows_per_salt).cast("int").alias("_salts")
        # Materialize so that the planner knows the table's size and can broadcast it if it is small.
        self._hot = materialize(
            df.groupBy(self._key.alias("_key")).agg(num_salts).filter("_salts > 1"),
            "hot",
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts. The salt is a hash of the row, so task retries are deterministic."""
        return self._with_salt(df, pmod(F.hash("_row"), self._salts))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return self._with_salt(df, explode(sequence(lit(0), self._salts - 1)))

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        keyed_df = df.select(struct("*").alias("_row"), self._key.alias("_key"))
        return keyed_df.join(self._hot, "_key", "left").select(
            "_row.*", salt.alias("_salt")
        )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to spread their rows across tasks.

    Use this when ``lookup_df`` is aggregated by ``keys``: that side has no separate shuffle before
    the join, so adaptive query execution cannot split a skewed partition. ``df`` is read twice.
    """
    salter = Salter(df, keys, rows_per_salt)
    return (
        salter.deal(df)
        .join(salter.copy(lookup_df), [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task."""
    return salted_lookup(df, df.groupBy(*keys).agg(*aggregates), keys)
