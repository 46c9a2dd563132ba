from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from focuslake.llm.sharding import ShardSet
from focuslake.llm.transfers import equal_capacities, plan_transfers
from tests.llm.corpus import ODD_TEXTS, make_documents


def make_shard_set(spark, output_dir, *texts_per_file, clashing="") -> ShardSet:
    output_dir.mkdir()
    for file_index, texts in enumerate(texts_per_file):
        special_char_path = output_dir / f"{file_index} %[x].parquet"
        pq.write_table(
            make_documents(spark, texts, clashing).toArrow(), special_char_path
        )
    return ShardSet.from_files(spark, str(output_dir))


def assert_same_rows_in_contiguous_slots(before: ShardSet, after: ShardSet):
    rows = after.rows().collect()
    slots_by_shard = defaultdict(list)
    assert Counter(row.doc for row in rows) == Counter(
        row.doc for row in before.rows().collect()
    )
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(
    st.lists(st.integers(0, 50), max_size=7),
    st.integers(1, 7),
    st.lists(st.sampled_from("xyz"), min_size=7, max_size=7),
)
def test_transfer_plan_minimizes_bytes_moved_and_cross_zone_traffic(
    sizes, num_shards, zones
):
    capacities = equal_capacities(sum(sizes), num_shards)
    plan = plan_transfers(dict(enumerate(sizes)), capacities, dict(enumerate(zones)))
    assert [
        sum(n for src, _, n in plan if src == shard) for shard in range(len(sizes))
    ] == sizes
    assert [
        sum(n for _, dst, n in plan if dst == shard) for shard in range(num_shards)
    ] == capacities
    for locations in (range(7), zones):
        surplus = Counter()
        for shard, size in [
            *enumerate(sizes),
            *enumerate(-capacity for capacity in capacities),
        ]:
            surplus[locations[shard]] += size
        assert (
            sum(n for src, dst, n in plan if locations[src] != locations[dst])
            == (+surplus).total()
        )


def test_transfer_plan_scales_to_many_shards_and_rejects_insufficient_capacity():
    sizes = {shard: 1000 + shard % 7 for shard in range(20_000)}
    assert (
        len(plan_transfers(sizes, equal_capacities(sum(sizes.values()), 30_000)))
        <= 50_000
    )
    with pytest.raises(ValueError):
        plan_transfers({0: 10}, [4, 5])


def test_reshard_rewrites_only_split_files(spark, tmp_path):
    large_file, small_file = (
        [(n, "ab") for n in ids] for ids in (range(900), range(1000, 1300))
    )
    before = make_shard_set(spark, tmp_path / "old", small_file, large_file)
    after = before.reshard([4000, 4000, 4000], str(tmp_path / "new"))
    assert (before.sizes(), after.sizes()) == (
        {0: 9000, 1: 3000},
        {0: 4000, 1: 4000, 2: 4000},
    )
    assert set(before.files) & set(after.files) == {before.files[1]}
    assert_same_rows_in_contiguous_slots(before, after)
    old_shards, new_shards = (
        {row.doc.doc_id: row.shard for row in s.rows().collect()}
        for s in (before, after)
    )
    assert sum(old_shards[doc_id] != new_shards[doc_id] for doc_id in old_shards) == 500

    with pytest.raises(FileExistsError):
        before.reshard([12_000], str(tmp_path / "new"))
    reloaded = ShardSet.load(spark, str(tmp_path / "new"))
    assert reloaded.reshard([4000] * 3, str(tmp_path / "same")).files == after.files
    assert reloaded.reshard([5000, 7000], str(tmp_path / "fewer")).sizes() == {
        0: 5000,
        1: 7000,
    }


def test_preserves_edge_case_duplicate_and_long_rows_with_colliding_columns(
    spark, tmp_path
):
    texts = [*ODD_TEXTS, *[(None, "again" * 200)] * 100]
    before = make_shard_set(
        spark, tmp_path / "old", texts, clashing="shard slot doc path _metadata"
    )
    capacities = equal_capacities(sum(before.sizes().values()), 24)
    after = before.reshard(capacities, str(tmp_path / "new"))
    assert_same_rows_in_contiguous_slots(before, after)
    assert sorted(after.sizes().values())[-2] <= capacities[-1] + 1008


def test_empty_table(spark, tmp_path):
    after = make_shard_set(spark, tmp_path / "old", []).reshard(
        [0, 0], str(tmp_path / "new")
    )
    assert after.rows().collect() == []
