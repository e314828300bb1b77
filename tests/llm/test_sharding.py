from collections import defaultdict

from tallymart.llm.sharding import (
    ShardMap,
    assign_shards,
    measure,
    plan_shards,
    write_shards,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    prose,
)
from tests.support import rows_of, settings, sorted_rows


def compute_shard_sizes(shard_map: ShardMap, slot_sizes: list[int]) -> list[int]:
    pairs = list(zip(shard_map.owners, slot_sizes))
    return [
        sum(size for owner, size in pairs if owner == n)
        for n in range(shard_map.shards)
    ]


def test_skewed_input_yields_balanced_shards_with_contiguous_positions(
    spark, rng, tmp_path
):
    hot_text = prose(rng, 30)
    rare_text = prose(rng, 30)
    texts = (
        [prose(rng, rng.randint(1, 60)) for _ in range(2_000)]
        + [hot_text] * 1_000
        + [rare_text] * 5
    )
    rows = [*enumerate([*texts, prose(rng, 3_000)]), *EDGE_CASE_ROWS]
    sharded_df = write_shards(documents(spark, rows), str(tmp_path))
    assert sorted_rows(sharded_df.select("doc_id", "text")) == sorted_rows(rows)
    assert_columns_pass_through(sharded_df)

    positions_by_shard = defaultdict(list)
    sizes = defaultdict(int)
    shards_by_text = defaultdict(set)
    for shard, position, text in rows_of(
        sharded_df.select("shard", "position", "text")
    ):
        positions_by_shard[shard].append(position)
        sizes[shard] += len((text or "").encode()) + 1
        shards_by_text[text].add(shard)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )
    assert len(shards_by_text[rare_text]) == 1 and len(shards_by_text[hot_text]) == 16


def test_shard_assignment_is_independent_of_partitioning(spark, rng):
    docs_df = documents(spark, [(n, prose(rng, 5)) for n in range(300)])
    shard_map = plan_shards(measure(docs_df), 4)
    expected = sorted_rows(assign_shards(docs_df, measure(docs_df), shard_map))
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert (
            sorted_rows(
                assign_shards(docs_df.repartition(5), measure(docs_df), shard_map)
            )
            == expected
        )


def test_rebalance_moves_slots_only_to_added_or_from_removed_shards(rng):
    slot_sizes = [rng.randint(500, 1_500) for _ in range(4_096)]
    initial = ShardMap(0, 16, [slot % 16 for slot in range(4_096)], []).rebalance(
        slot_sizes
    )
    scaled_up = initial.rebalance(slot_sizes, 17, tolerance=0.01)
    scaled_down = initial.rebalance(slot_sizes, 15, 0.01)
    assert {
        new for old, new in zip(initial.owners, scaled_up.owners) if old != new
    } == {16}
    assert {
        old for old, new in zip(initial.owners, scaled_down.owners) if old != new
    } == {15}
    for shard_map in (initial, scaled_up, scaled_down):
        assert max(compute_shard_sizes(shard_map, slot_sizes)) < 1.011 * min(
            compute_shard_sizes(shard_map, slot_sizes)
        )
    assert initial.rebalance(slot_sizes).owners == initial.owners


def test_rerun_updates_shard_map_and_retains_previous_version(spark, rng, tmp_path):
    docs_df = documents(spark, [(n, prose(rng, 9)) for n in range(200)])
    output_dir = str(tmp_path)
    before_df, after_df = (
        write_shards(docs_df, output_dir, num_shards) for num_shards in (2, 3)
    )
    slots = [
        sorted_rows(df.select("doc_id", "virtual_slot")) for df in (before_df, after_df)
    ]
    assert slots[0] == slots[1]
    assert [
        ShardMap.load(spark, output_dir, version).shards for version in (1, None)
    ] == [2, 3]
    assert sorted_rows(after_df.select("shard").distinct()) == [(0,), (1,), (2,)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert rows_of(write_shards(documents(spark, []), str(tmp_path))) == []
