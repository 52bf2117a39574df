"""Column expressions for text normalization."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collate,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType

# The code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
WHITESPACE_PATTERN = f"[{WHITE_SPACE}]"
NON_WHITESPACE_PATTERN = f"[^{WHITE_SPACE}]"
_PRIVATE_USE_START = 0xE000

# Placeholders for missing values in exported data, after stripping and lowercasing.
MISSING_TOKENS = ("", "nan", "none")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def lower(text: Column) -> Column:
    """Lowercase using Unicode rules. Without a collation, Spark uses the executor's locale."""
    return F.lower(collate(text, "UNICODE")).cast("string")


def strip_and_lower(text: Column | str) -> Column:
    """Strip surrounding whitespace and lowercase."""
    return lower(strip(text))


def to_comparable_text(value: Column | str) -> Column:
    """Cast a value to a stripped, lowercase string for matching. Null becomes an empty string."""
    column = col(value) if isinstance(value, str) else value
    return coalesce(strip_and_lower(column.cast("string")), lit(""))


def strip_to_null(text: Column | str) -> Column:
    """Strip surrounding whitespace, preserving case. Blank strings become null."""
    return nullif(strip(text), lit(""))


def normalize_text(
    text: Column | str, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Strip and lowercase a string, replacing missing-value placeholders with null."""
    normalized = strip_and_lower(text)
    return when(~normalized.isin(*missing_tokens), normalized)


def distinct_words(text: Column | str) -> Column:
    """Return the distinct whitespace-separated words, preserving punctuation."""
    return array_distinct(
        regexp_extract_all(text, lit(f"{NON_WHITESPACE_PATTERN}+"), 0)
    )


def distinct_words_sql(text: str) -> str:
    """Return the SQL equivalent of :func:`distinct_words`."""
    return rf"array_distinct(regexp_extract_all({text}, r'\P{{IsWhite_Space}}+', 0))"


def character_codes_sql(text: str, alphabet: str, modulus: int = 1) -> str:
    """Return SQL that maps each character to an integer code.

    Characters in ``alphabet`` get a code congruent to their first index in it, modulo ``modulus``.
    """
    unique_chars = "".join(dict.fromkeys(alphabet))
    base_code_point = _PRIVATE_USE_START + -_PRIVATE_USE_START % modulus
    replacements = "".join(
        chr(base_code_point + alphabet.index(char)) for char in unique_chars
    )
    return f"transform(split(translate({text}, '{unique_chars}', '{replacements}'), ''), c -> ascii(c))"


def first_word(text: Column | str) -> Column:
    """Return the first word, or an empty string if there is none."""
    return regexp_extract(text, f"{NON_WHITESPACE_PATTERN}+", 0)


def names_where(names: Sequence[str], conditions: Sequence[Column]) -> Column:
    """Return an array of the names whose condition is true. Unlike ``array_compact``, this supports codegen."""
    return array_remove(
        array(
            *[
                when(condition, name).otherwise("")
                for name, condition in zip(names, conditions)
            ]
        ),
        "",
    )


@arrow_udf(StringType())
def decompose(text: pa.Array) -> pa.Array:
    """Apply Unicode canonical decomposition (NFD), for which Spark has no built-in function."""
    return pc.utf8_normalize(text, "NFD")


def keep_alphanumeric(text: Column | str) -> Column:
    """Remove accents and keep only letters and decimal digits, in any script."""
    return regexp_replace(decompose(text), r"[^\p{L}\p{Nd}]+", "")


def keep_latin_letters(text: Column | str) -> Column:
    """Remove accents and keep only the letters a to z. Expects lowercase input."""
    return regexp_replace(decompose(text), "[^a-z]+", "")
