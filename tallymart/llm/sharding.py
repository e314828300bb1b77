"""Sharding by fixed virtual slots.

A record's slot never changes. A small, versioned map assigns slots to shards, so rebalancing or
adding a shard updates the map and moves only the reassigned slots.
"""

import json
import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallymart.llm.corpus import or_empty
from tallymart.llm.staging import COMPRESSION, stage
from tallymart.session import get_shuffle_partitions
from tallymart.storage import files
from tallymart.storage.tables import write_folder

SECTIONS_PER_PARTITION = 4


@dataclass(frozen=True)
class ShardMap:
    """Versioned mapping from virtual slots to shards.

    Records are hashed to slots by text, so duplicates are co-located. `scattered` lists the hot
    keys: hashes of texts whose duplicates total more bytes than an average shard. There are fewer
    of these than shards, and they are salted with the document id.
    """

    version: int
    shards: int
    owners: list[int]
    scattered: list[int]

    def slot(self) -> Column:
        """Return the virtual slot for each row produced by `measure`."""
        content_hash = col("content")
        key = when(content_hash.isin(self.scattered), col("draw")).otherwise(
            content_hash
        )
        return pmod(key, len(self.owners)).cast("int")

    def shard(self, slot: Column) -> Column:
        """Return the shard that owns a slot."""
        return from_json(lit(json.dumps(self.owners)), "array<int>")[slot]

    def slot_bytes(self, sizes: DataFrame) -> list[int]:
        """Sum the record sizes from `measure` by slot. Each task shuffles one sum per slot."""
        bytes_by_slot = dict(sizes.groupBy(self.slot()).agg(F.sum("size")).collect())
        return [bytes_by_slot.get(slot, 0) for slot in range(len(self.owners))]

    def rebalance(
        self,
        slot_bytes: Sequence[int],
        num_shards: int | None = None,
        tolerance: float = 0.001,
    ) -> "ShardMap":
        """Return the next version of the map, optionally with a different number of shards.

        Slots move from the largest shards to the smallest until sizes differ by at most `tolerance`
        times the mean, or no move improves the balance. All other slots keep their assignment.
        """
        num_shards = num_shards or self.shards
        slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(num_shards)]
        loads = [0] * num_shards
        assignments = sorted(
            enumerate(self.owners), key=lambda item: item[1] >= num_shards
        )
        for slot, owner in assignments:
            owner = owner if owner < num_shards else loads.index(min(loads))
            insort(slots_by_shard[owner], (slot_bytes[slot], slot))
            loads[owner] += slot_bytes[slot]
        while move := _find_rebalance_move(
            slots_by_shard, loads, tolerance * sum(loads) / num_shards
        ):
            source, index, target = move
            size, slot = slots_by_shard[source].pop(index)
            insort(slots_by_shard[target], (size, slot))
            loads[source], loads[target] = loads[source] - size, loads[target] + size
        owner_by_slot = {
            slot: shard
            for shard, slots in enumerate(slots_by_shard)
            for _, slot in slots
        }
        owners = [owner_by_slot[slot] for slot in range(len(owner_by_slot))]
        return replace(self, version=self.version + 1, shards=num_shards, owners=owners)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this version. Saved versions are immutable."""
        files.create_text(
            spark, f"{folder}/maps/{self.version}.json", json.dumps(asdict(self))
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "ShardMap | None":
        """Load a saved version (the latest by default), or return None if it does not exist."""
        if version is None:
            version = max(files.numbers_in(spark, f"{folder}/maps", ".json"), default=0)
        text = files.read_text(spark, f"{folder}/maps/{version}.json")
        return cls(**json.loads(text)) if text else None


def _find_rebalance_move(
    slots_by_shard: list[list[tuple[int, int]]], loads: list[int], max_gap: float
) -> tuple[int, int, int] | None:
    """Return the next move as (source shard, index in its slots, target shard), or None.

    The target is the smallest shard. The source is the largest shard with a slot that would narrow
    the gap between them, and the slot closest in size to half that gap is chosen.
    """
    target = loads.index(min(loads))
    for source in sorted(range(len(loads)), key=loads.__getitem__, reverse=True):
        gap, slots = loads[source] - loads[target], slots_by_shard[source]
        if gap <= max_gap:
            break
        middle = bisect_left(slots, (gap / 2,))
        candidates = [
            i
            for i in (middle - 1, middle)
            if 0 <= i < len(slots) and 0 < slots[i][0] < gap
        ]
        if candidates:
            return (
                source,
                min((abs(2 * slots[i][0] - gap), i) for i in candidates)[1],
                target,
            )
    return None


def record_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 for null), plus one for the record delimiter."""
    return octet_length(or_empty()).cast("long") + 1


def measure(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the shard planning columns: `size`, `content` (text hash), `draw` (id-salted hash)."""
    content_hash = xxhash64(or_empty()).alias("content")
    salted_hash = xxhash64(content_hash, "doc_id").alias("draw")
    return docs.select(
        record_size().alias("size"), content_hash, salted_hash, *extra_cols
    )


def plan_shards(
    sizes: DataFrame, num_shards: int = 16, num_slots: int = 8192
) -> ShardMap:
    """Build the initial map from `measure` output. Allow a few hundred slots per future shard."""
    if not 0 < num_shards <= num_slots:
        raise ValueError("shards must lie between 1 and slots")
    content_sizes = sizes.groupBy("content").agg(F.sum("size").alias("bytes"))
    oversized = content_sizes.where(
        col("bytes") * num_shards > sizes.agg(F.sum("size")).scalar()
    )
    hot_keys = sorted(row.content for row in oversized.collect())
    round_robin = ShardMap(
        0, num_shards, [slot % num_shards for slot in range(num_slots)], hot_keys
    )
    return round_robin.rebalance(round_robin.slot_bytes(sizes))


def assign_shards(docs: DataFrame, sizes: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Add `virtual_slot`, `shard` and a contiguous, 0-based `position` within the shard.

    `sizes` must be `measure(docs)`. Rows within a shard are in a deterministic pseudo-random order,
    with duplicate rows adjacent. Each shard is split into sections that are numbered in parallel,
    so no task sorts an entire shard or group of duplicate texts.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_sections = math.ceil(SECTIONS_PER_PARTITION * num_partitions / shard_map.shards)
    added_cols = ("virtual_slot", "shard", "position")
    placement_cols = {
        "virtual_slot": shard_map.slot(),
        "shard": shard_map.shard(shard_map.slot()),
        "section": shiftright(shiftright("draw", 32) * num_sections, 32),
    }
    assigned = measure(docs, struct("*").alias("row")).withColumns(placement_cols)
    shard_window = Window.partitionBy("shard").orderBy("section")
    offsets = stage(
        sizes.withColumns(placement_cols)
        .groupBy("shard", "section")
        .count()
        .select(
            "shard",
            "section",
            (F.sum("count").over(shard_window) - col("count")).alias("offset"),
        )
    )
    section_window = Window.partitionBy("shard", "section").orderBy(
        "draw", "row.doc_id"
    )
    input_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return (
        assigned.withColumn("rank", row_number().over(section_window))
        .join(offsets, ["shard", "section"])
        .withColumn("position", col("offset") + col("rank") - 1)
        .select(*input_cols, *added_cols)
    )


def write_shards(
    docs: DataFrame, folder: str, num_shards: int = 16, num_slots: int = 8192
) -> DataFrame:
    """Write size-balanced shards and their map, then read them back as `assign_shards` rows.

    If `folder` already has a map, it is rebalanced for these documents and `num_shards`. Each
    version's files are written to `version=<n>/shard=<k>`, and its map is saved last. Null texts
    count as one byte. A single record, or a set of duplicate rows, is never split across shards.
    """
    spark = docs.sparkSession
    sizes = stage(measure(docs))
    existing_map = ShardMap.load(spark, folder)
    if existing_map:
        shard_map = existing_map.rebalance(existing_map.slot_bytes(sizes), num_shards)
    else:
        shard_map = plan_shards(sizes, num_shards, num_slots)
    sharded = assign_shards(docs, sizes, shard_map)
    version_dir = f"version={shard_map.version}"
    path = write_folder(
        sharded, folder, version_dir, partitionBy="shard", compression=COMPRESSION
    )
    shard_map.save(spark, folder)
    return spark.read.schema(sharded.schema).parquet(path)
