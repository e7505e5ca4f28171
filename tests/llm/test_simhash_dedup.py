import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set
from xxhash import xxh64

from tests.llm.corpus import (
    assert_columns_preserved,
    brute_force_components,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import LARGE_DATA_CONF, sorted_rows, override_conf
from zonetide.llm import bk_tree
from zonetide.llm.simhash_dedup import (
    partition_into_trees,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
    simhash,
)

UINT64_MASK = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64(" ".join(words[i : i + 3]).encode(), seed=42).intdigest() for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def within_two_bits(left: int, right: int) -> bool:
    return ((left ^ right) & UINT64_MASK).bit_count() <= 2


def clustered_fingerprints() -> list[int]:
    """Return random fingerprints with many near-duplicates and a dense cluster sharing 54 bits."""
    rng = random.Random(0)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(1, 3))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return list({*values, *(values[0] ^ rng.getrandbits(10) for _ in range(200))})


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "a B",
        "a b c d",
        "É é\xa0x\x1cy\vz\f.",
        "a a a a a b",
        random_text(1, 40_000),
    ],
    ids=len,
)
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_matches_brute_force(radius):
    queries = np.array([0, UINT64_MASK, *clustered_fingerprints()], np.uint64)
    indexed = queries[:400]
    batches = bk_tree.search(indexed, *bk_tree.build_tree(indexed), queries, radius)
    actual = sorted(pair for batch in batches for pair in zip(*batch))
    assert actual == list(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius))
    )


@pytest.mark.parametrize(
    "tree_size, max_broadcast_nodes", [(4096, 10**6), (16, 10**6), (16, 0)]
)
def test_sharding_preserves_connected_components(spark, tree_size, max_broadcast_nodes):
    values = np.array(clustered_fingerprints(), np.uint64).view(np.int64).tolist()
    nodes_df = spark.createDataFrame([(value,) for value in values], "node long")
    with override_conf(spark, LARGE_DATA_CONF):
        edges = link_fingerprints(nodes_df, 2, tree_size, max_broadcast_nodes).collect()
    edges = set(map(frozenset, edges))
    _, components = brute_force_components(
        values, lambda *pair: frozenset(pair) in edges
    )
    assert components == brute_force_components(values, within_two_bits)[1]


@pytest.mark.parametrize("max_distance, most_trees", [(1, 6), (2, 12)])
def test_skewed_fingerprints_split_into_small_shards_without_losing_edges(
    spark, max_distance, most_trees
):
    samples = np.random.default_rng(0).integers(2**64, size=2000, dtype=np.uint64)
    values = np.unique(samples & np.uint64(0xAAAA_AAAA << 32))
    signed = values.view(np.int64).tolist()
    nodes_df = spark.createDataFrame([(value,) for value in signed], "node long")
    partitioned_df = partition_into_trees(nodes_df, max_distance, tree_size=8)
    assert partitioned_df.agg(F.max("tree")).first()[0] < most_trees
    shards = dict(partitioned_df.groupBy("node").agg(collect_set("shard")).collect())
    edges = np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    )
    assert len(edges) > 100
    assert all(
        set(shards[signed[left]]) & set(shards[signed[right]]) for left, right in edges
    )


def test_groups_match_brute_force(spark):
    texts = [
        None,
        "",
        *(random_text(seed, 30) for seed in range(20)),
        random_text(3, 30).upper(),
    ]
    texts += [
        f"{random_text(seed, 600)} {random_text(tail, tail)}"
        for seed in (50, 51)
        for tail in range(12)
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    _, groups = brute_force_components(fingerprints, within_two_bits)
    assert len(set(groups)) < len(set(fingerprints))
    rows = group_near_duplicates(documents(spark, enumerate(texts))).collect()
    unsigned_rows = sorted((row[0], row[1] & UINT64_MASK, row[2]) for row in rows)
    assert unsigned_rows == list(zip(range(len(texts)), fingerprints, groups))


def test_handles_null_ids_and_duplicate_rows(spark):
    rows = [
        (None, "a b c"),
        (5, "A B C"),
        (5, "A B C"),
        (5, "other words"),
        (9, "a  b c"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, (None, "no id"), (None, "no id", "aa")])
    )
    groups_df = group_near_duplicates(docs_df).select("doc_id", "component_id")
    assert sorted_rows(groups_df) == sorted_rows(
        [*[(5, 5)] * 3, (None, 5), (9, 5), *[(None, None)] * 2]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = [(5, "A B C"), (5, "other words"), (None, "no id")]
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == expected
    assert deduplicated_df.columns == docs_df.columns
    assert_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
