"""DataFrame operators: aggregates, ranking, latest rows, unions, pairs, sketches."""

from tallyline.operators.aggregate import count_by, sum_by
from tallyline.operators.joins import complete, latest_per_key
from tallyline.operators.pairs import explode_pairs
from tallyline.operators.ranking import top_k, top_k_per_group, with_position
from tallyline.operators.sketches import approx_distinct, frequent_items
from tallyline.operators.union import union_tagged

__all__ = [
    "approx_distinct",
    "complete",
    "count_by",
    "explode_pairs",
    "frequent_items",
    "latest_per_key",
    "sum_by",
    "top_k",
    "top_k_per_group",
    "union_tagged",
    "with_position",
]
