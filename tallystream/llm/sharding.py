"""Byte-balanced sharding over a fixed set of virtual slots, using only built-in Spark functions on rows.

A record's key permanently determines its slot. A small versioned map assigns each slot to a shard. Rebalancing or
changing the shard count only updates that map, so only whole slots move. Only per-slot totals are collected to the
driver, and ``MAX_SLOTS`` bounds the size of both these totals and the map.

No task has to sort a whole slot. Rows are counted per subslot (``part``), and a subslot skewed by a hot key is
divided into splits (``piece``). Running totals give each split its starting position and assign the splits, in order,
to equally sized tasks.
"""

import json
import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.frames import quoted_col, text_or_empty, row_as_struct
from tallystream.operators.lookup import lookup_join
from tallystream.operators.reuse import materialize
from tallystream.session import MIN_SLICE_ROWS
from tallystream.sources.folders import Folder

DEFAULT_SLOTS = 4096
MAX_SLOTS = 2**20
ADDED_COLUMNS = ("shard", "position", "virtual_slot", "map_version")

_SUBSLOT_BITS = 4
_SUBSLOT_KEYS = ["virtual_slot", "part"]
_SPLIT_KEYS = [*_SUBSLOT_KEYS, "piece"]
# Hash variance alone never gives a large subslot this multiple of the mean row count.
_SKEW_FACTOR = 4
_TASK_BYTES = 64 * 2**20


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map: slot ``s`` belongs to shard ``owners[s]``."""

    version: int
    shards: int
    owners: list[int]

    @classmethod
    def round_robin(cls, num_shards: int, slots: int = DEFAULT_SLOTS) -> "SlotMap":
        """Create version 0, assigning slots round-robin regardless of size."""
        _validate_shard_counts(num_shards, slots)
        return cls(0, num_shards, [slot % num_shards for slot in range(slots)])

    def rebalanced(
        self, slot_bytes: Sequence[int], num_shards: int, tolerance: float = 0.001
    ) -> "SlotMap":
        """Return the next version, rebalanced across ``num_shards`` shards, or this one if nothing changes.

        Slots move from the most to the least loaded shard until the two differ by at most ``tolerance`` times the
        mean, or no move reduces the imbalance. Slots of removed shards are first reassigned to the remaining ones.
        """
        _validate_shard_counts(num_shards, len(self.owners))
        owners = [
            owner if owner < num_shards else slot % num_shards
            for slot, owner in enumerate(self.owners)
        ]
        slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(num_shards)]
        for size, slot in sorted(
            (size, slot) for slot, size in enumerate(slot_bytes) if size
        ):
            slots_by_shard[owners[slot]].append((size, slot))
        loads = [sum(size for size, _ in slots) for slots in slots_by_shard]
        mean = sum(loads) / num_shards

        source_shards = list(range(num_shards))
        while source_shards:
            source = max(source_shards, key=loads.__getitem__)
            target = loads.index(min(loads))
            imbalance = loads[source] - loads[target]
            if imbalance <= tolerance * mean:
                break
            bytes_to_move = min(loads[source] - mean, mean - loads[target])
            best_fit = max(
                bisect_left(slots_by_shard[source], (bytes_to_move, MAX_SLOTS)) - 1, 0
            )
            if slots_by_shard[source][best_fit][0] >= imbalance:
                source_shards.remove(source)
                continue
            size, slot = slots_by_shard[source].pop(best_fit)
            insort(slots_by_shard[target], (size, slot))
            owners[slot] = target
            loads[source] -= size
            loads[target] += size
        return (
            self
            if (num_shards, owners) == (self.shards, self.owners)
            else SlotMap(self.version + 1, num_shards, owners)
        )


class SlotMapStore:
    """A folder of slot maps with one file per version. Versions are written atomically and can't be overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def latest(self) -> SlotMap | None:
        """Return the latest version, or None if the store is empty."""
        versions = [int(name.removesuffix(".json")) for name in self._folder.names()]
        return self.read(max(versions)) if versions else None

    def read(self, version: int) -> SlotMap:
        """Read the slot map at ``version``."""
        return SlotMap(**json.loads(self._folder.read_file(f"{version:06d}.json")))

    def add(self, slot_map: SlotMap) -> SlotMap:
        """Store and return a new version."""
        self._folder.add_file(
            f"{slot_map.version:06d}.json", json.dumps(asdict(slot_map))
        )
        return slot_map


def stored_bytes(text: str = "text") -> Column:
    """Return a text's size in a shard: its UTF-8 byte length (0 for null) plus one separator byte."""
    return F.octet_length(text_or_empty(text)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    map_folder: str,
    num_shards: int,
    *,
    key: str = "doc_id",
    size: Column | None = None,
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``shard``, a contiguous ``position`` within the shard, ``virtual_slot`` and ``map_version`` to every row.

    The latest map in ``map_folder`` is rebalanced for these rows and, if it changed, saved as a new version.
    ``slots`` applies only to a new folder. ``size`` defaults to ``stored_bytes()``. The input is read twice and
    shuffled once, which leaves it sorted by shard and position. Skewed subslots cost one extra read.

    All rows with the same key share a slot, and each gets its own position. In a skewed subslot, positions depend on
    the input partitioning. Rows with a null key are hashed by content. A null size counts as 0, and long texts are
    never split. Input columns with the same names as the added ones are replaced. Empty input produces empty output.
    """
    spark = docs.sparkSession
    store = SlotMapStore(spark, map_folder)
    current_map = store.latest() or store.add(SlotMap.round_robin(num_shards, slots))
    num_slots = len(current_map.owners)
    slotted = _assign_slots(
        docs, quoted_col(key), stored_bytes() if size is None else size, num_slots
    )
    split_sizes = materialize(_compute_split_sizes(slotted), "slot-parts")

    slot_bytes = [0] * num_slots
    total_rows = 0
    max_subslot_rows = 0
    slot_stats = split_sizes.groupBy("virtual_slot").agg(
        F.sum("bytes"), F.sum("rows"), F.max("rows")
    )
    for slot, num_bytes, num_rows, largest_subslot in slot_stats.collect():
        slot_bytes[slot], total_rows, max_subslot_rows = (
            num_bytes,
            total_rows + num_rows,
            max(max_subslot_rows, largest_subslot),
        )
    slot_map = current_map.rebalanced(slot_bytes, num_shards)
    if slot_map is not current_map:
        store.add(slot_map)

    num_subslots = num_slots << _SUBSLOT_BITS
    rows_per_split = max(
        MIN_SLICE_ROWS.of(spark), _SKEW_FACTOR * total_rows // num_subslots
    )
    if max_subslot_rows > rows_per_split:
        slotted, split_sizes = _split_skewed_subslots(
            slotted, split_sizes, rows_per_split
        )
    num_tasks = min(
        max(
            math.ceil(sum(slot_bytes) / _TASK_BYTES),
            spark.sparkContext.defaultParallelism,
        ),
        num_subslots,
    )
    layout = materialize(
        _plan_shard_layout(split_sizes, slot_map, num_tasks), "slot-layout"
    )

    split_row_number = F.row_number().over(
        Window.partitionBy("task", "shard", "first_position").orderBy("hash", "size")
    )
    return (
        lookup_join(slotted, layout, _SPLIT_KEYS, "inner")
        .repartitionById(num_tasks, "task")
        .select(
            "row.*",
            "shard",
            (F.col("first_position") + split_row_number - 1).alias("position"),
            "virtual_slot",
            F.lit(slot_map.version).alias("map_version"),
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new folder, partitioned as ``shard=N/virtual_slot=M`` in position order."""
    ordered = sharded.sortWithinPartitions("shard", "virtual_slot", "position")
    ordered.write.partitionBy("shard", "virtual_slot").parquet(path)


def _assign_slots(docs: DataFrame, key: Column, size: Column, slots: int) -> DataFrame:
    """Return each ``row`` with its ``hash``, ``size`` and split keys. Subslots follow hash order."""
    row = row_as_struct(docs, without=ADDED_COLUMNS)
    row_hash = F.when(key.isNotNull(), F.xxhash64(key)).otherwise(
        F.xxhash64(F.to_json(row, {"timeZone": "UTC"}))
    )
    return docs.select(
        row.alias("row"), row_hash.alias("hash"), F.zeroifnull(size).alias("size")
    ).select(
        "*",
        F.pmod("hash", F.lit(slots)).cast("int").alias("virtual_slot"),
        F.shiftright("hash", 64 - _SUBSLOT_BITS).cast("int").alias("part"),
        F.lit(0).alias("piece"),
    )


def _compute_split_sizes(slotted: DataFrame) -> DataFrame:
    return slotted.groupBy(*_SPLIT_KEYS).agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes")
    )


def _split_skewed_subslots(
    slotted: DataFrame, subslots: DataFrame, rows_per_split: int
) -> tuple[DataFrame, DataFrame]:
    """Split subslots larger than ``rows_per_split`` by input partition, and return the updated rows and split sizes.

    The skewed rows are materialized with their split ids, since counting and numbering must see the same splits.
    """
    is_skewed = F.col("rows") > rows_per_split
    skewed = subslots.filter(is_skewed).select(
        *_SUBSLOT_KEYS,
        F.ceil(F.col("rows") / rows_per_split).cast("int").alias("pieces"),
    )
    skewed_rows = lookup_join(
        slotted.withColumn("piece", F.spark_partition_id()),
        skewed,
        _SUBSLOT_KEYS,
        "inner",
    )
    split_rows = materialize(
        skewed_rows.withColumn("piece", F.expr("piece % pieces")).drop("pieces"),
        "crowded-rows",
    )
    other_rows = lookup_join(slotted, skewed, _SUBSLOT_KEYS, "anti")
    return other_rows.unionByName(split_rows), subslots.filter(~is_skewed).unionByName(
        _compute_split_sizes(split_rows)
    )


def _plan_shard_layout(
    split_sizes: DataFrame, slot_map: SlotMap, num_tasks: int
) -> DataFrame:
    """Return each split's ``shard``, its ``first_position`` in that shard and the ``task`` that sorts it.

    There are at most 24 splits per slot regardless of input size, so a single-partition window is safe.
    """
    shard = F.from_json(F.lit(json.dumps(slot_map.owners)), "array<int>")[
        F.col("virtual_slot")
    ]
    ordered_window = Window.orderBy("shard", *_SPLIT_KEYS)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cost = F.sum(F.col("bytes") + F.col("rows"))
    return split_sizes.withColumn("shard", shard).select(
        *_SPLIT_KEYS,
        "shard",
        F.zeroifnull(F.sum("rows").over(preceding_window.partitionBy("shard"))).alias(
            "first_position"
        ),
        F.floor(
            F.zeroifnull(cost.over(preceding_window))
            / cost.over(full_window)
            * num_tasks
        )
        .cast("int")
        .alias("task"),
    )


def _validate_shard_counts(num_shards: int, slots: int) -> None:
    if not 1 <= num_shards <= slots <= MAX_SLOTS:
        raise ValueError(
            f"need 1 <= shards <= slots <= {MAX_SLOTS}, got {num_shards} shards and {slots} slots"
        )
