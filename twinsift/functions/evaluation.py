"""Helpers that control how Spark resolves and evaluates column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct


def named(name: str) -> Column:
    """Return a column by its literal name. ``col`` would parse a dot, as in "Vendor No.", as struct field access."""
    return col("`" + name.replace("`", "``") + "`")


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Predicate pushdown inlines the expressions that a filter references, which repeats expensive work such as
    parsing or edit distance for every reference. Wrapping them in a generator blocks the pushdown.
    """
    struct_col = struct(*[column.alias(name) for name, column in columns.items()])
    exploded_df = df.withColumn("_once", struct_col).withColumn(
        "_once", explode(array("_once"))
    )
    return exploded_df.withColumns({name: col("_once")[name] for name in columns}).drop(
        "_once"
    )
