"""Generate candidate pairs of similar value tuples using equi-joins, with no false negatives.

The lowest-cardinality field, such as the city, is the *anchor*. A matching pair falls into one of two cases:

* Its anchors are similar (*near*). The other fields may differ a lot, so it is joined on a composite key: the
  host anchor value of its block, plus a key from another field if the measure supports that much similarity loss.
* Its anchors are dissimilar (*far*), which uses most of the loss budget allowed by the threshold. Some other field
  must then be almost equal, and a key from that field is selective enough by itself.

Key generation replicates a tuple dozens of times in each of its blocks. For large tables, keys are only generated
for oversized blocks, and the tuples in all other blocks are paired directly.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, xxhash64

from twinsift.functions.similarity import Comparison, SimilarityMeasure
from twinsift.operators.joins import near_values
from twinsift.operators.joins.blocks import ROWS_PER_SLICE, SIDE, pair_rows
from twinsift.operators.joins.key_join import (
    JoinLanes,
    is_large_search,
    meet_in_portions,
    partition_predicates,
)
from twinsift.operators.joins.scoring import MARGIN
from twinsift.session import run_concurrently, get_parallelism
from twinsift.workspace import store_with_count

# Above this loss, most anchor values count as similar to each other.
MAX_ANCHOR_LOSS = 0.5
# A field below this share of the weight generates as many keys as any other, but barely improves their selectivity.
LIGHT_SHARE = 1 / 6
# Shuffling and sorting a tuple's keys costs more than prefiltering it against this many other tuples.
MAX_PARTNERS_WITHOUT_KEYS = 2048
# Target number of rows shuffled per join, after replicating tuples to their blocks.
ROUTED_ROWS_PER_JOIN = 16_000_000


@dataclass(frozen=True)
class KeyPlan:
    """Join key plan in which every matching pair is within at least one per-field loss limit in ``near`` or ``far``.

    Anchors are near up to ``anchor_loss``. If ``near`` is empty, the remaining loss budget is so large that near
    pairs are joined on the anchor alone. If ``far_anchor`` is set, matches with far anchors are equal in that field.
    """

    measure: SimilarityMeasure
    anchor: str | None
    anchor_loss: float
    near: Mapping[str, float]
    far: Mapping[str, float]
    far_anchor: str | None = None

    @classmethod
    def of(
        cls,
        comparison: Comparison,
        measure: SimilarityMeasure,
        cardinality: Mapping[str, int],
    ) -> Self | None:
        """Build a plan from each field's cardinality; return None if the measure or threshold allows no useful key."""
        if measure.keys is None:
            return None
        all_weights = dict(zip(comparison.fields, comparison.weights))
        weights = {
            field: all_weights[field]
            for field in sorted(all_weights, key=cardinality.get, reverse=True)
            if all_weights[field] > 0
        }
        floors = dict(zip(comparison.fields, comparison.floors))
        budget = max(comparison.allowed_loss, 0)
        # Pairing the values of a high-cardinality anchor costs as much as a full search on one field's threshold.
        unanchored = _allocate_loss_budget(weights, floors, budget)
        similar_cardinalities = 2 * min(map(cardinality.get, weights)) > max(
            map(cardinality.get, weights)
        )
        one_field_suffices = (
            floors and max(floors.values()) < 1 and len(unanchored) == 1
        )
        if len(weights) == 1 or (
            similar_cardinalities
            and one_field_suffices
            and measure.has_keys(*unanchored.values())
        ):
            plan = cls(measure, None, 0.0, {}, unanchored)
        else:
            anchor, anchor_weight = weights.popitem()
            # Allow just enough anchor loss to make the keys for far pairs selective.
            required_loss = (
                budget
                - min(measure.keys.rare_loss, 1 - comparison.cut)
                * sum(weights.values())
            ) / anchor_weight
            loss = _round_up(
                1 - floors[anchor] if floors else min(required_loss, MAX_ANCHOR_LOSS)
            )
            major_weights = {
                field: weight
                for field, weight in weights.items()
                if weight >= LIGHT_SHARE * sum(weights.values())
            }
            if (
                not floors
                and required_loss > MAX_ANCHOR_LOSS
                and major_weights
                and measure.has_keys(budget / sum(major_weights.values()))
            ):
                # The anchor's weight is too low for that, so use the largest loss that the join keys support.
                weights, loss = major_weights, measure.keys.max_loss
            far_budget = budget - anchor_weight * (1 if floors else loss)
            near = _allocate_loss_budget(weights, floors, budget)
            far = _allocate_loss_budget(weights, floors, far_budget)
            exact_fields = (
                field
                for field in weights
                if floors.get(field, 0) >= 1 and weights[field] > far_budget + MARGIN
            )
            far_anchor = next(exact_fields, None) if any(far.values()) else None
            plan = cls(
                measure,
                anchor,
                loss,
                near if measure.has_keys(*near.values()) else {},
                far,
                far_anchor,
            )
        return plan if measure.has_keys(*plan.far.values()) else None

    def joins(
        self,
        tuples: DataFrame,
        num_tuples: int,
        payload_cols: Sequence[str],
        scope: Sequence[str],
    ) -> list[DataFrame]:
        """Build joins of the stored ``tuples``, aliased ``a`` and ``b``, that together cover every matching pair.

        Key joins carry only ``payload_cols``, while whole-block joins keep all columns.
        """
        is_large = is_large_search(num_tuples)
        block_keys = [*scope, *near_values.NEAR_BLOCK_KEYS]

        def build_lanes(
            df: DataFrame, group_cols: Sequence[str], losses: Mapping[str, float]
        ) -> list[JoinLanes]:
            text_structs = defaultdict(list)
            for field, loss in losses.items():
                lane = xxhash64(lit(field), *group_cols).alias("_lane")
                text_structs[loss, field if is_large else None].append(
                    struct(lane, col(field).alias("_text"))
                )
            return [
                JoinLanes(df.select("*", inline(array(*structs))), loss)
                for (loss, _), structs in text_structs.items()
            ]

        lanes, block_joins = (
            [] if self.far_anchor else build_lanes(tuples, scope, self.far)
        ), []
        for anchor, loss, losses in (
            (self.anchor, self.anchor_loss, self.near),
            (self.far_anchor, 0.0, self.far),
        ):
            if not anchor:
                continue
            exploded = near_values.explode_field_values(tuples, [anchor])
            value_counts = near_values.count_values(exploded, scope)
            routes = near_values.route_values_to_blocks(
                value_counts, self.measure, {anchor: 1 - loss}, scope
            )
            route_rows = partial(near_values.follow_routes, exploded, scope=scope)
            if losses and not is_large:
                lanes += build_lanes(route_rows(routes), block_keys, losses)
                continue
            if losses:
                routes = near_values.with_partner_counts(routes, scope)
                is_oversized = col("_partners") > MAX_PARTNERS_WITHOUT_KEYS
                # The join puts all tuples with the same anchor in one partition, so repartition before exploding keys.
                oversized = route_rows(routes.filter(is_oversized)).repartition(
                    get_parallelism(tuples.sparkSession), "_entry"
                )
                required_cols = dict.fromkeys(
                    [*block_keys, SIDE, "_entry", *payload_cols, *losses]
                )
                oversized, num_rows = store_with_count(
                    oversized.select(*required_cols), "crowd"
                )
                lanes += (
                    build_lanes(
                        oversized.fillna(0, ["_entry", *payload_cols]),
                        block_keys,
                        losses,
                    )
                    if num_rows
                    else []
                )
                routes = routes.filter(~is_oversized)
            route_batches = _batch_routes(routes) if is_large else [routes]
            block_joins += [
                partial(
                    pair_rows, route_rows(batch), block_keys, "_entry", ROWS_PER_SLICE
                )
                for batch in route_batches
            ]
        lane_groups = [[lane] for lane in lanes] if is_large else [lanes]
        key_joins = [
            partial(
                meet_in_portions, group, self.measure.keys, payload_cols, num_tuples
            )
            for group in lane_groups
            if group
        ]
        results = run_concurrently(tuples.sparkSession, *block_joins, *key_joins)
        return sum(results[len(block_joins) :], results[: len(block_joins)])


def _batch_routes(routes: DataFrame) -> list[DataFrame]:
    """Split routes into batches of about ``ROUTED_ROWS_PER_JOIN`` routed rows, keeping each block in one batch."""
    num_rows = routes.agg(F.sum("_rows")).first()[0] or 0
    return [
        routes.filter(pred)
        for pred in partition_predicates("_host", num_rows, ROUTED_ROWS_PER_JOIN)
    ]


def _allocate_loss_budget(
    weights: Mapping[str, float], floors: Mapping[str, float], budget: float
) -> dict[str, float]:
    """Return per-field loss limits; a pair that loses at most ``budget`` across these fields meets at least one."""
    if budget < -MARGIN:
        return {}
    if not floors:
        return dict.fromkeys(weights, _round_up(budget / sum(weights.values())))
    loss_limits = {}
    # Exact-match fields go last: their only key is the value itself, and placeholder values create hot keys.
    for field in sorted(weights, key=lambda field: floors[field] >= 1):
        loss_limits[field] = _round_up(1 - floors[field])
        if sum(map(weights.get, loss_limits)) > budget + MARGIN:
            return loss_limits
    return dict.fromkeys(weights, 1.0)


def _round_up(loss: float) -> float:
    """Round up to six decimals, ignoring floating-point noise that the join keys' margin already covers."""
    return max(math.ceil(round(loss * 1e6, 4)), 0) / 1e6
