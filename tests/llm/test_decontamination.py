import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import sorted_rows
from zonetide.llm.decontamination import drop_contaminated, find_leaks
from zonetide.llm.window_index import HammingIndex, WindowBitCounts

BENCHMARK_SCHEMA = "item_id long, text string"

# Synthetic benchmark items of varying length, keyed by word count.
BENCHMARK_ITEMS = {
    n_words: random_text(n_words, n_words, "bb")
    for n_words in (5, 6, 14, 23, 37, 59, 120, 400)
}


def leaks_by_document(leaks_df) -> dict:
    return {
        row.doc_id: [tuple(leak) for leak in row.leaks] for row in leaks_df.collect()
    }


@pytest.mark.parametrize("size", [1, 12, 255, 300])
def test_sliding_window_fingerprints_match_brute_force(size):
    hashes = np.random.default_rng(size).integers(2**64, size=900, dtype=np.uint64)
    hashes[100:500] = hashes[0]
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    bit_counts = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(
        axis=2
    )
    expected = [
        sum(1 << bit for bit in np.flatnonzero(2 * row > size).tolist())
        for row in bit_counts
    ]
    assert WindowBitCounts(hashes, size).fingerprints(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    entries = rng.integers(2**64, size=100, dtype=np.uint64)
    bit_flips = np.packbits(rng.random((5000, 64)) < rng.uniform(0, 0.2, (5000, 1)))
    probes = entries.repeat(50) ^ bit_flips.view(np.uint64)
    matches = {
        pair
        for batch in HammingIndex(entries, radius).search(probes)
        for pair in zip(*batch)
    }
    assert matches == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ entries) <= radius))
    )


@pytest.mark.parametrize("max_index_words", [10_000, 250])
def test_finds_leaked_passages_at_any_offset(spark, max_index_words):
    rows = [
        (n, f"{random_text(n, 9)}\n{item.upper()}!! {random_text(1, 9)}")
        for n, item in BENCHMARK_ITEMS.items()
    ]
    expected = {n: [(n, 1.0, 9, 9 + n)] for n in BENCHMARK_ITEMS}
    rows += [
        (
            1000,
            f"{random_text(2, 8180)} {BENCHMARK_ITEMS[37]} {random_text(3, 90_000)} {BENCHMARK_ITEMS[14]}",
        )
    ]
    expected[1000] = [(14, 1.0, 98_217, 98_231), (37, 1.0, 8180, 8217)]
    words = BENCHMARK_ITEMS[59].split()
    clean_texts = [
        " ".join(words[:30]),
        " ".join(words[30:]),
        " ".join(words[::-1]),
        random_text(7, 900, "bb"),
    ]
    rows += enumerate(clean_texts, 2000)
    expected |= {doc_id: [] for doc_id in range(2000, 2004)}
    benchmark = spark.createDataFrame(list(BENCHMARK_ITEMS.items()), BENCHMARK_SCHEMA)
    result_df = find_leaks(
        documents(spark, rows), benchmark, max_index_words=max_index_words
    )
    assert leaks_by_document(result_df) == expected


def test_edited_passages_get_exact_weighted_jaccard_similarity(spark):
    def count_shingles(words: list[str]) -> Counter:
        return Counter(zip(*(words[offset:] for offset in range(5))))

    def weighted_jaccard(item: list[str], passage: list[str]) -> float:
        bags = count_shingles(item) & count_shingles(passage), count_shingles(
            item
        ) | count_shingles(passage)
        intersection_weight, union_weight = (
            sum(
                n * math.log1p(len(items) / max(doc_freq[shingle], 1))
                for shingle, n in bag.items()
            )
            for bag in bags
        )
        return intersection_weight / union_weight

    items = [
        f"{random_text(0, 20)} {random_text(seed, 80, 'cc')}".split()
        for seed in range(40)
    ]
    doc_freq = Counter(shingle for item in items for shingle in count_shingles(item))
    edited_items = [
        [*item[: 2 * n], "edit", *item[2 * n + 1 :]] for n, item in enumerate(items)
    ]
    rows = [
        (n, f"before {' '.join(words)} after") for n, words in enumerate(edited_items)
    ]
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    actual = leaks_by_document(
        find_leaks(documents(spark, rows), benchmark).filter("contaminated")
    )
    assert len(actual) >= 36
    for n, leaks in actual.items():
        assert leaks == [
            (n, pytest.approx(weighted_jaccard(items[n], edited_items[n])), 1, 101)
        ]


@pytest.mark.parametrize("max_index_words", [10_000, 7])
def test_handles_null_short_and_duplicate_inputs(spark, max_index_words):
    items = [
        (1, None),
        (2, "?"),
        (3, "Yes."),
        (None, BENCHMARK_ITEMS[14]),
        (None, BENCHMARK_ITEMS[14]),
    ]
    benchmark = with_clashing_columns(spark.createDataFrame(items, BENCHMARK_SCHEMA))
    rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (4, "oh yes it is so"),
        *[(None, BENCHMARK_ITEMS[14])] * 2,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result_df = find_leaks(docs, benchmark, max_index_words=max_index_words)
    expected = [(1, []), (2, []), (3, [3]), (4, []), (None, [None]), (None, [None])]
    assert sorted_rows(result_df.select("doc_id", "leaks.item_id")) == expected
    assert_columns_preserved(result_df, replaced=["leaks"])
    assert sorted_rows(drop_contaminated(docs, benchmark)) == sorted_rows(
        docs.filter("doc_id != 3")
    )


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, BENCHMARK_ITEMS[14])], BENCHMARK_SCHEMA)
    assert find_leaks(documents(spark, []), benchmark).collect() == []
    result_df = find_leaks(
        documents(spark, [(1, BENCHMARK_ITEMS[14])]), benchmark.limit(0)
    )
    assert leaks_by_document(result_df) == {1: []}
