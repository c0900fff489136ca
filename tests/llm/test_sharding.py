import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystream.llm.sharding import (
    ADDED_COLUMNS,
    SlotMap,
    SlotMapStore,
    assign_shards,
    write_shards,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, documents
from tests.support import get_physical_plan, collect_rows

RNG = random.Random(1)
ROWS = [
    *((doc_id, "é" * int(RNG.paretovariate(2) * 200)) for doc_id in range(3000)),
    (3000, None),
    (3001, ""),
    (3002, "x" * 150_000),
    (3003, "twice"),
    (3003, "twice"),
    (None, "nameless"),
]


def test_shards_are_balanced_by_bytes_with_contiguous_positions(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, ROWS).selectExpr("*", "'old' AS Shard"), str(tmp_path), 8
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        *ADDED_COLUMNS,
    ]
    assert get_physical_plan(sharded_df).count(" Exchange ") == 1
    rows = sharded_df.collect()
    assert rows == sorted(rows, key=lambda row: (row.shard, row.position))
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(ROWS)
    shard_sizes = []
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.position for row in shard_rows) == list(
            range(len(shard_rows))
        )
        shard_sizes.append(
            sum(len((row.text or "").encode()) + 1 for row in shard_rows)
        )
    assert max(shard_sizes) < 1.003 * min(shard_sizes)


def test_slot_map_is_versioned_and_adding_a_shard_minimizes_data_movement(
    spark, tmp_path
):
    docs_df = documents(spark, ROWS[:3000])
    map_dir = str(tmp_path)
    initial, rerun, resharded = (
        {row.doc_id: row for row in assign_shards(df, map_dir, num_shards).collect()}
        for df, num_shards in ((docs_df, 8), (docs_df.repartition(5), 8), (docs_df, 9))
    )
    assert initial == rerun
    assert (initial[0].map_version, resharded[0].map_version) == (1, 2)
    assert all(
        initial[doc_id].virtual_slot == resharded[doc_id].virtual_slot
        for doc_id in initial
    )
    moved_chars = sum(
        len(row.text)
        for doc_id, row in initial.items()
        if row.shard != resharded[doc_id].shard
    )
    assert moved_chars < 1.05 / 9 * sum(len(row.text) for row in initial.values())
    old_map = SlotMapStore(spark, map_dir).read(1)
    assert all(
        old_map.owners[row.virtual_slot] == row.shard for row in initial.values()
    )
    with pytest.raises(FileExistsError):
        SlotMapStore(spark, map_dir).add(old_map)


def test_hot_key_rows_are_numbered_across_multiple_tasks(
    skewed_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallystream.llm.sharding._TASK_BYTES", 1000)
    docs_df = skewed_spark.range(6000, numPartitions=20).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'abc' AS text"
    )
    sharded_df = assign_shards(docs_df, str(tmp_path), 2)
    rows = sharded_df.select(
        "doc_id", "shard", "position", F.spark_partition_id().alias("task")
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in docs_df.collect()
    )
    for shard in range(2):
        positions = [row.position for row in rows if row.shard == shard]
        assert positions == list(range(len(positions)))
        assert len(positions) == pytest.approx(3000, abs=3)
    assert len({row.shard for row in rows if row.doc_id == 0}) == 1
    assert max(Counter(row.task for row in rows).values()) < 400


def test_null_keys_are_distributed_evenly_across_shards(spark, tmp_path):
    docs_df = documents(spark, [(None, f"text {i:04d}") for i in range(800)])
    assert sorted(
        collect_rows(assign_shards(docs_df, str(tmp_path), 8).groupBy("shard").count())
    ) == [(shard, 100) for shard in range(8)]


def test_rebalancing_to_fewer_shards_isolates_oversized_slot_and_balances_the_rest():
    slot_sizes = [10**6, *range(1, 256)]
    rebalanced_map = SlotMap.round_robin(8, 256).rebalanced(slot_sizes, 5)
    *other_sizes, largest_size = sorted(np.bincount(rebalanced_map.owners, slot_sizes))
    assert len(other_sizes) == 4
    assert largest_size == 10**6
    assert sum(other_sizes) == sum(slot_sizes[1:])
    assert max(other_sizes) - min(other_sizes) < 256


def test_written_shards_are_sorted_by_position(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, ROWS[:200]), str(tmp_path / "maps"), 2, slots=6),
        str(tmp_path / "out"),
    )
    for shard in range(2):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*/*.parquet"))
        positions = [
            row.position
            for file in files
            for row in spark.read.parquet(str(file)).collect()
        ]
        assert positions == list(range(len(positions))) != []


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert collect_rows(assign_shards(documents(spark, []), str(tmp_path), 8)) == []
