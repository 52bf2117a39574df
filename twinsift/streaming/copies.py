"""Skew-tolerant stream deduplication.

On a stream, ``dropDuplicates`` and keyed state have no partial aggregation: every duplicate is shuffled to the task
that owns its key. Deduplicating each Arrow batch map-side first cuts a hot key's rows to one in thousands.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate a stream across micro-batches on ``keys``, which defaults to all columns."""
    return deduplicate_best_effort(df, keys).dropDuplicates(list(keys or df.columns))


def deduplicate_best_effort(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on ``keys`` within each Arrow batch, without state or a shuffle. Null keys compare equal."""
    keys = list(keys or df.columns)
    key_aliases = [f"key{index}" for index in range(len(keys))]

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                [*batch.select(keys).columns, np.arange(len(batch))],
                [*key_aliases, "place"],
            )
            first_indices = indexed.group_by(key_aliases, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)
