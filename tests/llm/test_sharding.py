import heapq
import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from driftboard.llm import plans
from driftboard.llm.differencing import largest_differencing
from driftboard.llm.sharding import assign_shards, write_shards
from tests.comparison import collect_records, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, table


def compute_final_loads(sizes, loads):
    loads = list(loads)
    for size, partition in zip(sizes, largest_differencing(sizes, loads), strict=True):
        loads[partition] += size
    return loads


def validate_and_get_shard_sizes(rows):
    """Assert slots are contiguous and equal texts share a shard; return sorted shard byte sizes."""
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    for text, shard, slot in rows:
        slots_by_shard[shard].append(slot)
        shards_by_text[text or ""].add(shard)
        shard_sizes[shard] += len((text or "").encode()) + 8
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return sorted(shard_sizes.values())


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 10_000), min_size=1, max_size=30))
def test_two_way_imbalance_equals_karmarkar_karp_residue(sizes):
    heap = sorted(-size for size in sizes)
    while len(heap) > 1:
        heapq.heappush(heap, heapq.heappop(heap) - heapq.heappop(heap))
    a, b = compute_final_loads(sizes, [0, 0])
    assert abs(a - b) == -heap[0]


def test_three_way_partition_matches_known_result_and_offsets_initial_loads():
    assert sorted(compute_final_loads([8, 7, 6, 5, 4], [0, 0, 0])) == [8, 11, 11]
    assert compute_final_loads([5, 5, 4, 6], [10, 0, 0]) == [10, 10, 10]


def test_multiple_blocks_balance_skewed_group_regardless_of_input_order(spark):
    rng = Random(1)
    rows = [(n, generate_text(n, rng.randint(1, 300))) for n in range(3000)]
    rows += [(3000 + n, generate_text(-2, 30)) for n in range(1500)]

    def collect_assignments(rows):
        sharded_df = assign_shards(table(spark, rows), 8, block_groups_per_shard=40)
        return collect_rows(sharded_df.select("doc_id", "text", "shard", "slot"))

    assignments = collect_assignments(rows)
    shard_sizes = validate_and_get_shard_sizes(row[1:] for row in assignments)
    assert len(shard_sizes) == 8 and shard_sizes[-1] - shard_sizes[0] < 100
    assert collect_assignments(rows[::-1]) == assignments


def test_edge_case_rows_get_slots_and_oversized_document_gets_own_shard(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (1, corpus.LONG_TEXT, None)]
    sharded_df = assign_shards(corpus.with_conflicting_columns(table(spark, rows)), 3)
    assert Counter(
        collect_rows(sharded_df.select("doc_id", "text", "source"))
    ) == Counter(rows)
    shard_sizes = validate_and_get_shard_sizes(
        collect_rows(sharded_df.select("text", "shard", "slot"))
    )
    assert shard_sizes[-1] == len(corpus.LONG_TEXT) + 8
    assert corpus.get_preserved_columns(sharded_df) == set(
        corpus.CONFLICTING_COLUMNS
    ) - {"shard", "slot"}


def test_skewed_duplicate_rows_are_assigned_slots_across_multiple_tasks(spark):
    rows = [*EDGE_CASE_DOCUMENTS, *[(None, "again and again", "web")] * 30_000]
    docs = corpus.with_conflicting_columns(
        table(corpus.session_without_coalescing(spark), rows)
    )
    sharded_df = assign_shards(docs, 3)
    assignments = collect_rows(
        sharded_df.select(
            "doc_id", "text", "source", "shard", "slot", F.spark_partition_id()
        )
    )
    assert Counter(row[:3] for row in assignments) == Counter(rows)
    validate_and_get_shard_sizes(
        (text, shard, slot) for _, text, _, shard, slot, _ in assignments
    )
    assert max(Counter(row[-1] for row in assignments).values()) < len(rows) / 2
    assert corpus.get_preserved_columns(sharded_df) == set(
        corpus.CONFLICTING_COLUMNS
    ) - {"shard", "slot"}


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = spark.range(600).selectExpr(
        "int(id % 2) AS shard", "299 - id DIV 2 AS slot"
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(300))


def test_report_balances_all_shards(spark, sample_dir):
    texts = dict(corpus.read_table_rows(sample_dir, "documents", "doc_id", "text"))
    report = collect_records(plans.balanced_shards(spark, sample_dir))
    assert [(row.doc_id, row.size, row.text_crc32) for row in report] == sorted(
        (id_, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for id_, text in texts.items()
    )
    assert {row.shard for row in report} == set(range(24))
    shard_sizes = validate_and_get_shard_sizes(
        (texts[row.doc_id], row.shard, row.slot) for row in report
    )
    assert shard_sizes[-1] < 1.001 * shard_sizes[0]
