import heapq
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tablekeeper.llm.queries import document_shards
from tablekeeper.llm.sharding import assign_shards, distribute_groups, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    table,
    with_clashing_columns,
)


@given(
    st.lists(st.integers(0, 300), min_size=1, max_size=6),
    st.integers(1, 40),
    st.integers(0, 80),
)
def test_bulk_assignment_matches_sequential_assignment(loads, group_size, group_count):
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    reference_heap = list(heap)
    expected_counts = Counter(
        heapq.heapreplace(
            reference_heap, (reference_heap[0][0] + group_size, reference_heap[0][1])
        )[1]
        for _ in range(group_count)
    )
    assert distribute_groups(
        heap, group_size, group_count
    ) == expected_counts and sorted(heap) == sorted(reference_heap)


def test_assignment_matches_greedy_reference_with_skewed_groups_and_sizes(
    spark, as_if_large
):
    rng = random.Random(0)
    rows = [(row_id, rng.randint(1, 60), rng.randint(1, 90)) for row_id in range(100)]
    rows += [(row_id, 0, 3) for row_id in range(100, 200)] + [
        (row_id, row_id, 7) for row_id in range(200, 300)
    ]
    group_sizes = Counter()
    loads = [0] * 7
    next_slots = Counter()
    expected = []
    for _, group, size in rows:
        group_sizes[group] += size
    assignments = []
    for size in sorted(group_sizes.values(), reverse=True):
        assignments.append((size, loads.index(min(loads))))
        loads[assignments[-1][1]] += size
    sorted_groups = sorted(group_sizes, key=lambda group: (group_sizes[group], group))
    shard_by_group = {
        group: shard for group, (_, shard) in zip(sorted_groups, sorted(assignments))
    }
    for row_id, group, _ in sorted(rows, key=lambda row: (row[1], row[0])):
        expected.append(
            (row_id, shard_by_group[group], next_slots[shard_by_group[group]])
        )
        next_slots[shard_by_group[group]] += 1
    df = table(
        spark,
        rows,
        pa.schema({"id": pa.int64(), "team": pa.int64(), "bytes": pa.int64()}),
    )
    result_df = assign_shards(df, 7, col("bytes"), col("team"), col("id"))
    assert_same_rows(result_df.select("id", "shard", "slot"), expected)


def test_null_group_keys_share_a_shard_and_null_sizes_count_as_zero(spark):
    df = spark.createDataFrame(
        [(1, None, 5), (2, None, None), (3, 1, None)], "id int, team int, slot int"
    )
    result_df = assign_shards(df, 3, col("slot"), col("team"), col("id"))
    assert_same_rows(result_df, [(1, None, 0, 0), (2, None, 0, 1), (3, 1, 1, 0)])


def test_written_shards_contain_all_edge_case_rows_in_slot_order(spark, tmp_path):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    write_shards(docs_df, 4, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).drop("shard", "slot"), docs_df
    )
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) != []


def test_sample_document_shards_are_balanced(spark, data):
    texts = dict(read_sample_rows(data / "sf0.01", "documents", "doc_id", "text"))
    result_rows = document_shards(spark, str(data / "sf0.01")).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in result_rows], expected)
    loads = Counter()
    shards_by_text = defaultdict(set)
    for row in result_rows:
        loads[row.shard] += row.size
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert sorted(loads) == list(range(40)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
