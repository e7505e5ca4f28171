from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import octet_length, xxhash64

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import sorted_rows
from zonetide.llm import sharding
from zonetide.llm.sharding import ROW_OVERHEAD_BYTES, assign_shards, write_shards

ROWS = [(i, random_text(i, i % 40, "bb")) for i in range(400)]


def reference_shard_assignment(docs, max_bytes: int) -> dict[int, str]:
    def split_bucket(prefix: str, rows: list) -> dict[int, str]:
        if len(rows) < 2 or sum(size for _, _, size in rows) <= max_bytes:
            return {doc_id: f"s{prefix}" for doc_id, _, _ in rows}
        children = [[row for row in rows if row[1][len(prefix)] == bit] for bit in "01"]
        return split_bucket(f"{prefix}0", children[0]) | split_bucket(
            f"{prefix}1", children[1]
        )

    hashed_rows = docs.select(
        "doc_id", xxhash64("doc_id", "text"), octet_length("text")
    ).collect()
    return split_bucket(
        "",
        [
            (row[0], f"{row[1] % 2**64:064b}", row[2] + ROW_OVERHEAD_BYTES)
            for row in hashed_rows
        ],
    )


@pytest.mark.parametrize(
    "max_bytes, max_broadcast_buckets",
    [(10**9, 1000), (4000, 1000), (4000, 0), (200, 1000)],
)
def test_splits_only_oversized_buckets(spark, max_bytes, max_broadcast_buckets):
    docs = documents(spark, [*ROWS, (400, random_text(0, 100_000))])
    sharded_df = assign_shards(docs, max_bytes, max_broadcast_buckets)
    rows = sharded_df.select("doc_id", "shard", "depth").collect()
    expected = reference_shard_assignment(docs, max_bytes)
    assert sorted(rows) == sorted(
        (doc_id, shard, len(shard) - 1) for doc_id, shard in expected.items()
    )


def test_adding_rows_only_moves_documents_to_descendant_shards(spark):
    before, after = (
        dict(
            assign_shards(documents(spark, rows), 4000)
            .select("doc_id", "shard")
            .collect()
        )
        for rows in (ROWS[:340], ROWS)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert set(before.values()) & set(after.values())


def test_duplicate_rows_overflow_into_shards_within_size_limit(spark):
    rows = [*ROWS[:50], *[(1, "copy " * 20)] * 300, *[(None, None)] * 500, (None, "")]
    docs = with_clashing_columns(documents(spark, rows))
    sharded_df = assign_shards(docs, 1000)
    shard_bytes = Counter()
    for row in (sharded_rows := sharded_df.collect()):
        shard_bytes[row.shard] += len((row.text or "").encode()) + ROW_OVERHEAD_BYTES
    assert max(shard_bytes.values()) <= 1000
    assert max(row.depth for row in sharded_rows) < sharding.HASH_BITS / 2
    assert sorted_rows((row.doc_id, row.text) for row in sharded_rows) == sorted_rows(
        rows
    )
    assert_columns_preserved(sharded_df, replaced=["Shard"])


def test_writes_one_file_per_shard_and_refuses_to_overwrite(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, ROWS), 20_000)
    output_dir = str(tmp_path / "shards")
    assert sorted_rows(write_shards(sharded_df, output_dir)) == sorted_rows(sharded_df)
    partition_dirs = sorted(
        path.parent.name for path in Path(output_dir).rglob("*.parquet")
    )
    assert partition_dirs == sorted(
        {f"shard={row.shard}" for row in sharded_df.collect()}
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, output_dir)


def test_empty_table(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(documents(spark, [])), str(tmp_path / "none")
        ).collect()
        == []
    )
