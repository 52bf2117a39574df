"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from twinsift.session import create_small_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba ce di fo gu ha jé ki lo mu na pe qui ro su ta vö wi xo zu".split()
COMMON_WORDS = "the the the of of and to in a is".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "place version key start end data spans row plan pool draw profile found node label digest count first "
    "conversation message weights _spans _key dotted.name"
).split()


def generate_text(num_words, seed):
    rng = random.Random(seed)
    rare_words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return " ".join(
        rng.choice(COMMON_WORDS) if rng.random() < 0.3 else word for word in rare_words
    )


def mutate_text(text, num_changes, seed):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.getrandbits(24)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "two words",
    " leading  and   trailing ",
    "no break space\x1cand\x85more É é",
    "nul\x00byte ▁mark <s> </s> <unk> 🫠 � ｆｕｌｌ",
    "line\nline\n\n \n \nline\r\nlast",
    "a" * 40_000,
    "echo " * 3000,
    "漢字かな" * 700,
    generate_text(30_000, "long"),
]


def make_document(doc_id, text, lang="en", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_documents_df(spark, texts):
    """Build a documents DataFrame from texts (assigned IDs from 0) or ``(doc_id, text, ...)`` tuples."""
    rows = [
        make_document(*(text if isinstance(text, tuple) else (doc_id, text)))
        for doc_id, text in enumerate(texts)
    ]
    return create_small_dataframe(
        spark, [tuple(row.values()) for row in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df, *output_cols):
    """Add columns that collide with the operators' internal names, plus uppercase versions of ``output_cols``."""
    return df.select(
        "*",
        *[
            lit("mine").alias(name)
            for name in [*CONFLICTING_COLUMNS, *map(str.upper, output_cols)]
        ],
    )


def assert_conflicting_columns_preserved(rows, *output_cols):
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    assert all(
        name in row and name.upper() not in row for row in rows for name in output_cols
    )


def write_documents(rows, output_dir):
    fields = dict(
        zip(
            make_document(0, ""),
            [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()],
        )
    )
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(fields)), output_dir / "documents.parquet"
    )
    return str(output_dir)
