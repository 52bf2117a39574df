"""Shared strategy for order-dependent graph algorithms: split the graph, then solve its components in parallel.

A parallel pass resolves every independent decision, which removes a hub and its links in one step.
The remaining links form independent connected components. Each is solved within a single task, so a chain
of dependent decisions needs no further passes. Components too large for one task get more parallel passes.
"""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinsift.operators.clustering.components import component_labels
from twinsift.session import get_parallelism
from twinsift.workspace import materialize, materialize_with_count

LINKS_PER_GROUP = 100_000
ROWS_PER_BATCH = 10_000


def shrink_components(
    links: DataFrame,
    run_pass: Callable[[DataFrame], DataFrame],
    links_per_group: int = LINKS_PER_GROUP,
) -> DataFrame:
    """Repeat ``run_pass``, which returns the unresolved links, until no component exceeds ``links_per_group``.

    Returns the unresolved links with their component's ``label`` and the number of ``passes`` applied to it.
    Each pass reads its input several times, so ``links`` should be materialized.
    """
    small_component_dfs, num_passes = [], 0
    while True:
        # Labelling costs as much as several passes, so double the number of passes between labellings.
        for num_passes in range(num_passes + 1, 2 * num_passes + 2):
            links = materialize(run_pass(links), "links")
        labels = component_labels(links).withColumnRenamed("record_id", "record1_id")
        labelled = links.join(labels, "record1_id").withColumn(
            "passes", lit(num_passes)
        )
        sizes = labelled.groupBy("label").count()
        oversized, num_oversized = materialize_with_count(
            sizes.where(col("count") > links_per_group), "large"
        )
        small_component_dfs.append(labelled.join(oversized, "label", "left_anti"))
        if not num_oversized:
            return reduce(DataFrame.unionByName, small_component_dfs)
        links = labelled.join(oversized, "label", "left_semi").select(*links.columns)


def solve_components(
    links: DataFrame,
    order_by: Sequence[Column | str],
    solver: Callable[[Iterator], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply ``solver`` to each component from :func:`shrink_components`, with its links sorted by ``order_by``."""
    columns = links.columns
    arrow_schema = to_arrow_schema(schema)

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        Link = namedtuple("Link", columns)
        rows = (
            row for batch in batches for row in map(Link, *batch.to_pydict().values())
        )
        results = (
            row
            for _, component in groupby(rows, lambda row: row.label)
            for row in solver(component)
        )
        for result_batch in batched(results, ROWS_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*result_batch))), schema=arrow_schema
            )

    by_component = links.repartition(
        get_parallelism(links.sparkSession), "label"
    ).sortWithinPartitions("label", *order_by)
    return by_component.mapInArrow(solve_partition, schema)
