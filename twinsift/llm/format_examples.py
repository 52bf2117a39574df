"""Labelled examples of common credential formats and of non-secret strings that resemble them.

Every value is randomly generated from the published layout of its format. None is a real credential.
"""

import random
import string
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from twinsift.session import create_small_dataframe

LABELLED_SCHEMA = "kind string, is_secret boolean, value string"
ALPHANUMERIC = string.ascii_letters + string.digits
URL_SAFE = ALPHANUMERIC + "-_"
# Letters are repeated to approximate English letter frequencies.
PROSE_LETTERS = "aaaabccddeeeeeefghhhiiiijkllmnnnnoooopqrrrsssttttuuvwxyz"


def build_format_examples(
    spark: SparkSession, n_per_kind: int = 300, seed: int = 0
) -> DataFrame:
    """Return the rows from :func:`generate_examples` as a DataFrame with ``LABELLED_SCHEMA``."""
    return create_small_dataframe(
        spark, generate_examples(n_per_kind, seed), LABELLED_SCHEMA
    )


def generate_examples(n_per_kind: int, seed: int) -> list[tuple[str, bool, str]]:
    """Generate ``n_per_kind`` rows of ``(kind, is_secret, value)`` for each kind."""
    rng = random.Random(seed)

    def sample_chars(alphabet: str, min_length: int, max_length: int = 0) -> str:
        return "".join(
            rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
        )

    def sample_words(separators: str, apply_case: Callable[[str], str] = str) -> str:
        parts = [sample_chars(PROSE_LETTERS, 2, 9) for _ in range(rng.randint(3, 8))]
        if rng.random() < 0.4:
            parts.insert(rng.randint(1, len(parts)), sample_chars(string.digits, 1, 8))
        return apply_case(parts[0]) + "".join(
            (separators and sample_chars(separators, 1)) + apply_case(part)
            for part in parts[1:]
        )

    def capitalize_or_upper(word: str) -> str:
        return word.upper() if rng.random() < 0.15 else word.capitalize()

    secret_formats = {
        "access_key_id": lambda: rng.choice(["AKIA", "ASIA"])
        + sample_chars(string.ascii_uppercase + "234567", 16),
        "repository_token": lambda: f"gh{sample_chars('pousr', 1)}_{sample_chars(ALPHANUMERIC, 36)}",
        "chat_token": lambda: f"xox{sample_chars('bp', 1)}-{sample_chars(string.digits, 10, 13)}-{sample_chars(ALPHANUMERIC, 24)}",
        "payment_key": lambda: f"sk_live_{sample_chars(ALPHANUMERIC, 24, 34)}",
        "service_key": lambda: f"AIza{sample_chars(URL_SAFE, 35)}",
        "web_token": lambda: f"eyJ{sample_chars(URL_SAFE, 17, 33)}.eyJ{sample_chars(URL_SAFE, 20, 60)}.{sample_chars(URL_SAFE, 43)}",
        "random_key": lambda: sample_chars(
            ALPHANUMERIC + rng.choice(["", "+/", "-_"]), 32, 64
        ),
    }
    non_secret_formats = {
        "word": lambda: rng.choice([str, str.capitalize])(
            sample_chars(PROSE_LETTERS, 16, 40)
        ),
        "capitals": lambda: sample_chars(PROSE_LETTERS, 16, 40).upper(),
        "number": lambda: sample_chars(string.digits * 2 + ".-/", 16, 32),
        "path": lambda: sample_words("/._-", rng.choice([str, str.capitalize])),
        "constant": lambda: sample_words("_-", str.upper),
        "camel_case": lambda: sample_chars(PROSE_LETTERS, 0, 4)
        + sample_words("", capitalize_or_upper),
        "uuid": lambda: str(uuid.UUID(int=rng.getrandbits(128), version=4)),
    }
    return [
        (kind, kind in secret_formats, generate())
        for kind, generate in (secret_formats | non_secret_formats).items()
        for _ in range(n_per_kind)
    ]
