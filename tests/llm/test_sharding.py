"""Tests for weighted-tree shard assignment and slot numbering within each shard."""

from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobtide.llm.sharding import (
    Shard,
    assign_shards,
    build_balanced_tree,
    shard_for_key,
    add_shard,
    write_shards,
)
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    edge_case_rows,
    make_docs_df,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

NUM_KEYS = 60_000


def count_shard_reassignments(
    spark, old_tree: list[Shard], new_tree: list[Shard]
) -> Counter:
    shard_cols = [
        shard_for_key(F.col("id"), tree).alias(f"in{i}")
        for i, tree in enumerate((old_tree, new_tree))
    ]
    counts = (
        spark.range(NUM_KEYS)
        .select(*shard_cols)
        .groupBy("in0", "in1")
        .count()
        .collect()
    )
    return Counter({(old, new): count for old, new, count in counts if old != new})


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        replace(shard, weight=1 + shard.number % 3)
        for shard in build_balanced_tree(11, 3, 2)
    ]
    assigned_df = spark.range(NUM_KEYS).select(
        shard_for_key(F.col("id"), tree).alias("shard")
    )
    total_weight = sum(shard.weight for shard in tree)
    expected = {shard.number: NUM_KEYS * shard.weight / total_weight for shard in tree}
    assert dict(assigned_df.groupBy("shard").count().collect()) == pytest.approx(
        expected, rel=0.07
    )


@pytest.mark.parametrize("shards", [1, 6, 16])
def test_adding_shard_reassigns_only_its_share_of_keys(spark, shards):
    reassignments = count_shard_reassignments(
        spark, build_balanced_tree(shards), add_shard(build_balanced_tree(shards))
    )
    assert {new for _, new in reassignments} == {shards}
    assert reassignments.total() == pytest.approx(NUM_KEYS / (shards + 1), rel=0.06)


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    tree = build_balanced_tree(16)
    reassignments = count_shard_reassignments(
        spark, tree, [replace(tree[0], weight=3), *reversed(tree[1:])]
    )
    for old, new in reassignments:
        assert new == 0 if old < 4 else new < 4 if old < 8 else new < 8
    assert reassignments


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = edge_case_rows() + [(n if n % 3 else 7, str(n)) for n in range(600)]
    docs_df = with_clashing_columns(make_docs_df(spark, rows)).withColumn(
        "slot", F.lit("old")
    )
    assigned_df = assign_shards(docs_df, build_balanced_tree(4), block_bits=3)
    assigned_rows = collect_sorted_rows(assigned_df, "shard", "slot", "doc_id", "text")
    slots_by_shard = defaultdict(list)
    for shard, slot, *_ in assigned_rows:
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert Counter(row[2:] for row in assigned_rows) == Counter(rows)
    assert len({(row[2], row[0]) for row in assigned_rows}) == len(
        {row[0] for row in rows}
    )
    reassigned_df = assign_shards(docs_df.repartition(5), build_balanced_tree(4))
    assert (
        collect_sorted_rows(reassigned_df, "shard", "slot", "doc_id", "text")
        == assigned_rows
    )
    assert_clashing_columns_preserved(assigned_df)


def test_shards_are_written_in_slot_order(spark, folder):
    write_shards(
        assign_shards(spark.range(500), build_balanced_tree(2), key="id"),
        f"{folder}/out",
    )
    for shard_dir in Path(folder, "out").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) != []


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            assign_shards(make_docs_df(spark, []), build_balanced_tree(2))
        )
        == []
    )


@pytest.mark.parametrize(
    "tree", [[], build_balanced_tree(2) * 2, [Shard("a", "b", 0, weight=0)]]
)
def test_invalid_tree_raises(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), tree)
