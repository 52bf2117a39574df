"""Strict JSON handling. By default, Spark's parser accepts single quotes and ignores trailing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    regexp_replace,
    to_json,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Captures everything up to the next NaN outside a string literal.
BARE_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'


def is_json_object(text: Column) -> Column:
    """Check whether an already stripped string is exactly one JSON object. Returns false for null.

    The string is parsed inside an array, followed by its own hash as a sentinel. The sentinel is the second
    and last element only if the string is a single complete value.
    """
    sentinel = xxhash64(text).cast("string")
    elements = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return (
        text.isNotNull()
        & text.startswith("{")
        & F.slice(elements, 2, 2).eqNullSafe(array(sentinel))
    )


def replace_bare_nan_with_null(text: Column) -> Column:
    """Replace unquoted NaN, which some writers emit for missing values, with null. String literals are unchanged."""
    return regexp_replace(text, BARE_NAN_PATTERN, "$1null")


def to_json_object(value: Column | str, **options: str) -> Column:
    """Serialize a struct as a JSON object. A null struct becomes ``{}``."""
    return coalesce(to_json(value, options), lit("{}"))
