"""Benchmark decontamination: detect passages of benchmark items in documents.

A window of roughly an item's length slides over each document one word at a time. Windows whose
SimHash is within a small Hamming distance of the item's are candidates. A candidate is a leak if
the exact weighted Jaccard similarity between its word shingles and the item's meets the threshold.

Window sizes grow in steps of about 25%, so a few passes cover items of many lengths. Each item
uses the largest window size that fits and is indexed under all its windows of that size. A
verbatim copy therefore always has a window at distance 0, and that window's offset in the item
gives the start of the item-length passage to verify.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from statistics import mode

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    flatten,
    lit,
    log1p,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from zonetide.llm.frames import (
    with_text_metrics,
    column,
    unique_column_name,
    sanitize_text,
)
from zonetide.llm.skew import skew_aware_lookup
from zonetide.llm.texts import hash_shingles, hash_words
from zonetide.llm.window_index import HammingIndex, WindowBitCounts
from zonetide.operators.joins import union_tables
from zonetide.runtime.scratch import stage

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 7

# An index uses about 100 bytes per item word, plus 1.3 MB per window size.
MAX_INDEX_WORDS = 500_000

# Fingerprints are built from word bigrams, which are less sensitive to edits than full shingles.
_PAIR_SIZE = 2
_WINDOW_BATCH_SIZE = 8192

# Scans the named text column against a broadcast index and adds a `leaks` column.
ScanFn = Callable[[DataFrame, str, Broadcast], DataFrame]


def _window_size(num_bigrams: int) -> int:
    size = 1
    while (next_size := size + max(size // 4, 1)) <= num_bigrams:
        size = next_size
    return size


def _words(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, padding short non-empty texts to one shingle."""
    words, counts = hash_words(texts)
    padding = np.where(counts > 0, np.maximum(shingle_words - counts, 0), 0)
    words = np.insert(words, np.repeat(np.cumsum(counts), padding), 1)
    return words, np.r_[0, np.cumsum(counts + padding)]


class _ItemIndex:
    """Index of window fingerprints and shingle weights for one shard of benchmark items."""

    def __init__(
        self, items: pa.Table, unseen_weight: float, shingle_words: int, radius: int
    ):
        self._unseen_weight = unseen_weight
        self._shingle_words = shingle_words
        self._ids = items["id"].to_pylist()
        self._words = [row.values.to_numpy().view(np.uint64) for row in items["words"]]
        self._weights = [row.values.to_numpy() for row in items["weights"]]
        entries_by_size = defaultdict(list)
        for item_idx, words in enumerate(self._words):
            bigrams = hash_shingles(words, _PAIR_SIZE)
            size = _window_size(len(bigrams))
            fingerprints = WindowBitCounts(bigrams, size).fingerprints(size)
            entries_by_size[size].append(
                (
                    fingerprints,
                    np.full(len(fingerprints), item_idx),
                    np.arange(len(fingerprints)),
                )
            )
        self._sizes = {}
        for size, entries in entries_by_size.items():
            fingerprints, item_indices, positions = map(np.concatenate, zip(*entries))
            self._sizes[size] = (
                HammingIndex(fingerprints, radius),
                item_indices,
                positions,
            )

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, start word) for passages with a near-matching window."""
        max_size = max(self._sizes, default=1)
        step = max(_WINDOW_BATCH_SIZE, max_size)
        for batch_start in range(0, len(words) - 1, step):
            bit_counts = WindowBitCounts(
                hash_shingles(words[batch_start:][: step + max_size], _PAIR_SIZE),
                max_size,
            )
            candidates = set()
            for size, (index, item_indices, positions) in self._sizes.items():
                for windows, entries in index.search(
                    bit_counts.fingerprints(size)[:step]
                ):
                    starts = windows + batch_start
                    text_indices = np.searchsorted(offsets, starts, "right") - 1
                    rows = np.c_[
                        text_indices,
                        item_indices[entries],
                        starts - positions[entries] - offsets[text_indices],
                    ]
                    candidates.update(
                        map(
                            tuple,
                            rows[starts + size < offsets[text_indices + 1]].tolist(),
                        )
                    )
            yield from sorted(candidates)

    def _shingles(self, words: np.ndarray) -> list[int]:
        return hash_shingles(words, self._shingle_words).tolist()

    def _aligned(
        self, item_idx: int, text_words: np.ndarray, start: int
    ) -> tuple[int, int]:
        """Return the item-length span near `start` that aligns the most shingles with the item."""
        size = len(self._words[item_idx])
        search_start = max(start, 0)
        item_positions = {
            shingle: pos
            for pos, shingle in enumerate(self._shingles(self._words[item_idx]))
        }
        nearby = self._shingles(text_words[search_start : start + size])
        text_positions = {
            shingle: pos
            for pos, shingle in enumerate(nearby, search_start)
            if shingle in item_positions
        }
        start = mode(
            [pos - item_positions[shingle] for shingle, pos in text_positions.items()]
            or [start]
        )
        return max(start, 0), min(start + size, len(text_words))

    def _similarity(self, item_idx: int, passage: np.ndarray) -> float:
        shingles = self._shingles(self._words[item_idx])
        weights = dict(zip(shingles, self._weights[item_idx].tolist()))
        item_counts = Counter(shingles)
        passage_counts = Counter(self._shingles(passage))
        intersection, union = (
            sum(
                weights.get(shingle, self._unseen_weight) * count
                for shingle, count in counts.items()
            )
            for counts in (item_counts & passage_counts, item_counts | passage_counts)
        )
        return intersection / union

    def leaks(self, texts: pa.Array, min_similarity: float) -> list[list[tuple]]:
        """For each text, return the most similar passage for every item it matches."""
        words, offsets = _words(texts, self._shingle_words)
        best_matches = [{} for _ in range(len(texts))]
        for text_idx, item_idx, start in self._candidates(words, offsets):
            best_similarity = best_matches[text_idx].get(item_idx, (None, 0.0))[1]
            if best_similarity == 1:
                continue
            text_words = words[offsets[text_idx] : offsets[text_idx + 1]]
            start, end = self._aligned(item_idx, text_words, start)
            similarity = self._similarity(item_idx, text_words[start:end])
            if similarity >= min_similarity and similarity > best_similarity:
                best_matches[text_idx][item_idx] = (
                    self._ids[item_idx],
                    similarity,
                    start,
                    end,
                )
        return [list(matches.values()) for matches in best_matches]


def _with_idf_weights(
    items: DataFrame, shingle_words: int
) -> tuple[DataFrame, int, float]:
    """Return (items with `words` and shingle `weights`, total word count, unseen-shingle weight).

    Weights are inverse document frequencies across all items, which down-weights boilerplate that
    many items share, such as instructions.
    """

    def hash_texts(texts: pa.Array) -> dict[str, list]:
        words, offsets = _words(texts, shingle_words)
        words = np.split(words, offsets[1:-1])
        return {
            "words": [item_words.view(np.int64) for item_words in words],
            "shingles": [
                hash_shingles(item_words, shingle_words).view(np.int64)
                for item_words in words
            ],
        }

    items = with_text_metrics(
        items.distinct(), "text", hash_texts, "words array<long>, shingles array<long>"
    )
    items = items.filter(array_size("words") > 0).drop("text")
    items = stage(items.withColumn("item", monotonically_increasing_id()))
    num_items, num_words = items.agg(F.count("*"), F.sum(array_size("words"))).first()
    occurrences = items.select("item", posexplode("shingles").alias("place", "key"))
    idf = occurrences.groupBy("key").agg(
        log1p(num_items / count_distinct("item")).alias("value"),
        F.count("*").alias("weight"),
    )
    ordered_weights = sort_array(collect_list(struct("place", "rarity")))["rarity"]
    weighted = skew_aware_lookup(occurrences, col("key"), stage(idf), "rarity").groupBy(
        "item"
    )
    weighted = items.drop("shingles").join(
        weighted.agg(ordered_weights.alias("weights")), "item"
    )
    return stage(weighted), num_words or 0, math.log1p(num_items)


def _build_leak_lookup(
    texts: DataFrame, indexes: Iterable[_ItemIndex], scan: ScanFn
) -> DataFrame:
    """Build a lookup from each contaminated `text`'s MD5 to its leaks, with one scan per index."""
    shard_results = []
    for index in indexes:
        broadcast_index = texts.sparkSession.sparkContext.broadcast(index)
        contaminated = scan(texts, "text", broadcast_index).filter(
            array_size("leaks") > 0
        )
        shard_results.append(
            stage(contaminated.groupBy(md5("text").alias("key"), "leaks").count())
        )
        broadcast_index.destroy()
    leaks = flatten(collect_list("leaks")).alias("value")
    return stage(
        union_tables(shard_results)
        .groupBy("key")
        .agg(leaks, F.max("count").alias("weight"))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_index_words: int = MAX_INDEX_WORDS,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add the benchmark `leaks` found in each row's full text and a `contaminated` flag.

    Each leak holds an `item_id` plus the `similarity` and span (`start_word`, `end_word`) of the
    best-matching passage; ties favour earlier passages. Matching ignores case, punctuation and
    whitespace. Verbatim passages are always detected. Edited passages are detected if at least one
    window is within a Hamming distance of `radius`.

    An item shorter than one shingle only matches a text consisting of exactly those words. Texts
    and items that are null or have no words match nothing. Duplicate items count once, and
    duplicate rows get identical results. Empty input gives empty output, an empty benchmark flags
    no rows, and existing columns with the output names are overwritten.

    Items are broadcast in shards of about `max_index_words` words, and the first shard needs no
    shuffle. Each additional shard rescans the texts and stages only the leaks it finds, which are
    then attached to their rows in a single join. The documents themselves are never copied.
    """
    if shingle_words < _PAIR_SIZE:
        raise ValueError(f"shingle_words must be at least {_PAIR_SIZE}")
    items = benchmark.select(
        column(item_id_col).alias("id"), sanitize_text(item_text_col).alias("text")
    )
    fields = f"item_id {items.dtypes[0][1]}, similarity double, start_word long, end_word long"
    leak_type = f"array<struct<{fields}>>"
    items, num_words, unseen_weight = _with_idf_weights(items, shingle_words)
    num_shards = max(math.ceil(num_words / max_index_words), 1)

    def build_index(shard: int) -> _ItemIndex:
        shard_items = items.filter(pmod(xxhash64("item"), lit(num_shards)) == shard)
        return _ItemIndex(shard_items.toArrow(), unseen_weight, shingle_words, radius)

    def scan(df: DataFrame, col_name: str, index: Broadcast) -> DataFrame:
        def detect_leaks(texts: pa.Array) -> dict[str, list]:
            return {"leaks": index.value.leaks(texts, min_similarity)}

        return with_text_metrics(df, col_name, detect_leaks, f"leaks {leak_type}")

    scanned = scan(
        docs, text_col, docs.sparkSession.sparkContext.broadcast(build_index(0))
    )
    leaks = col("leaks")
    extra_leaks_col = unique_column_name("further", scanned)
    if num_shards > 1:
        text = sanitize_text(text_col)
        remaining_indexes = map(build_index, range(1, num_shards))
        leak_lookup = _build_leak_lookup(
            docs.select(text.alias("text")), remaining_indexes, scan
        )
        scanned = skew_aware_lookup(scanned, md5(text), leak_lookup, extra_leaks_col)
        leaks = coalesce(concat(leaks, extra_leaks_col), leaks)
    output_cols = {"leaks": sort_array(leaks), "contaminated": array_size(leaks) > 0}
    return scanned.withColumns(output_cols).drop(extra_leaks_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **kwargs
) -> DataFrame:
    """Return the rows with no leaks, unchanged. Keyword arguments are passed to `find_leaks`."""
    wrapped = docs.select(struct("*").alias("row"), column(text_col).alias("text"))
    return (
        find_leaks(wrapped, benchmark, **kwargs)
        .filter("NOT contaminated")
        .select("row.*")
    )
