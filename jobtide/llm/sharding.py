"""Document sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored by hashing the document key with the child's name and scaling
by its subtree weight, and the lowest score is selected. Scores are independent of siblings, so
when weights change, documents move only into or out of the affected subtrees. See Weil et al.,
"CRUSH: Controlled, scalable, decentralized placement of replicated data" (SC 2006).
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.documents import unique_column_name, flatten_struct
from jobtide.operators.scans import with_running_aggregates, sum_before


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree that receives documents in proportion to its weight."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_balanced_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order."""
    rack_ids = [shard_id // shards_per_rack for shard_id in range(num_shards)]
    return [
        Shard(f"region-{rack_id // racks_per_region}", f"rack-{rack_id}", shard_id)
        for shard_id, rack_id in enumerate(rack_ids)
    ]


def add_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the tree with a new shard in its own region, so rows move only to the new shard.

    Adding it to an existing rack would raise that rack's weight and also move rows to its siblings.
    """
    shard_id = max(shard.number for shard in tree) + 1
    return [*tree, Shard(f"annex-{shard_id}", "rack-0", shard_id, weight)]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Null keys are hashed like any other value."""
    if not tree or len({shard.number for shard in tree}) < len(tree):
        raise ValueError("a tree needs shards, each with a number of its own")
    if not all(0 < shard.weight < math.inf for shard in tree):
        raise ValueError("shard weights must be positive and finite")

    selected_node, parents = F.lit(0), [()]
    for depth in (1, 2, 3):
        subtree_weights = defaultdict(list)
        for shard in tree:
            subtree_weights[(shard.region, shard.rack, shard.number)[:depth]].append(
                shard.weight
            )
        children = defaultdict(list)
        for index, path in enumerate(subtree_weights):
            children[path[:-1]].append(index)
        selected_node = _weighted_rendezvous_hash(
            key,
            candidates=F.lit([children[parent] for parent in parents])[selected_node],
            names=F.lit(["/".join(map(str, path)) for path in subtree_weights]),
            weights=F.lit([math.fsum(weights) for weights in subtree_weights.values()]),
        )
        parents = list(subtree_weights)
    return F.lit([shard_id for _, _, shard_id in parents])[selected_node]


def assign_shards(
    docs: DataFrame, tree: Sequence[Shard], key: str = "doc_id", block_bits: int = 12
) -> DataFrame:
    """Add each row's ``shard``, determined by ``key`` and the tree, and its ``slot`` in that shard.

    Slots are consecutive from 0 and ordered by a hash of the row's content. Each shard is numbered
    in ``2 ** block_bits`` blocks, so neither a shard nor a hot key is confined to a single task.
    Rows with the same key, including null, share a shard; duplicate rows get distinct slots.
    Texts may be null or of any length. Other columns are preserved, and empty input returns no rows.
    """
    row = F.struct("*")
    assigned = docs.select(
        row.alias("row"),
        shard_for_key(F.col(key), tree).alias("shard"),
        F.xxhash64(row.cast("string")).alias("lot"),
    )
    block = F.shiftright("lot", 64 - block_bits)
    numbered = with_running_aggregates(
        assigned, ["shard"], "lot", block, slot=sum_before(F.lit(1))
    )
    placement_col = unique_column_name(docs, "place")
    return flatten_struct(
        numbered.select("row.*", F.struct("shard", "slot").alias(placement_col)),
        placement_col,
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with files sorted by slot."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _weighted_rendezvous_hash(
    key: Column, candidates: Column, names: Column, weights: Column
) -> Column:
    """Return the candidate with the lowest exponentially distributed hash score.

    Each candidate is selected with probability proportional to its weight.
    """

    def score_node(node: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, names[node]), 11) + 1) / 2.0**53
        return F.struct(
            (-F.log(uniform) / weights[node]).alias("lot"), node.alias("node")
        )

    return F.array_min(F.transform(candidates, score_node))["node"]
