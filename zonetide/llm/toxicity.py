"""Toxicity classification based on compression distance.

Two Zstandard dictionaries are trained, one on toxic text and one on ordinary text. Each two-word
window is compressed with both, and its *gain* is the number of bytes the toxic dictionary saves
over the ordinary one. A text is classified as toxic if more of its windows reach a calibrated gain
threshold than expected for its length, so a single passage can be enough to flag a long text.

Toxic texts consist mostly of ordinary words. The built-in dictionary trainer selects frequent
content, so its two dictionaries would differ mainly by noise. Instead, each dictionary here holds
the words and stems that are distinctive of its class, followed by the words common to both.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    expm1,
    left,
    length,
    lit,
    log,
    log1p,
    posexplode,
    when,
)

from zonetide.llm.frames import with_text_metrics, bounded_sample, column, sanitize_text
from zonetide.llm.texts import (
    WORD_CHARACTER,
    build_char_class_mask,
    to_code_points,
    normalize_text,
    iter_segment_batches,
    iter_text_slices,
)
from zonetide.runtime.scratch import stage
from zonetide.runtime.shipping import ship_package

WINDOW_WORDS = 2
MAX_GAIN = 8
_MAX_CACHED_WINDOWS = 1 << 18

NUM_COMMON_WORDS = 16_384
NUM_TYPICAL_FRAGMENTS = 4096
_MAX_WORD_CHARS = 40
_STEM_CHARS = range(4, 11)

# A fragment is typical of a class if it is over `_MIN_LIFT` times as frequent there as in the other
# class, and its log-likelihood ratio against equal frequencies reaches the evidence threshold.
# Stems far outnumber words, so they need a higher threshold.
_MIN_LIFT = 16
_MIN_WORD_EVIDENCE = 8.0
_MIN_STEM_EVIDENCE = 10.0

_WORD = regex.compile(f"{WORD_CHARACTER}+")

# Word boundary markers, so that prefixes and whole words match better than mid-word substrings.
_OPEN, _CLOSE = "<<", ">>"

# Zstandard does not search for matches in the last 16 bytes of an input, and stores short inputs
# uncompressed unless it can save several bytes. This padding works around both.
_WINDOW_PADDING = " " * 32


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the two Zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes


@dataclass(frozen=True)
class Calibration:
    """Gain threshold for flagging a window, flag rate in ordinary text, and logistic weights."""

    min_gain: int
    ordinary_rate: float
    weights: tuple[float, float, float]

    def score(self, windows: Column) -> Column:
        """Return the toxicity probability for a `windows` column from `compute_window_gains`."""
        intercept, flagged_coef, expected_coef = self.weights
        flagged = windows[self.min_gain]
        expected = windows[0] * self.ordinary_rate
        logit = (
            intercept + flagged_coef * log1p(flagged) + expected_coef * log1p(expected)
        )
        return when(windows[0] > 0, 1 / (1 + exp(-logit))).otherwise(0.0)


def _extract_word_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each distinct word per text segment, with the neighbors of its last occurrence."""
    for batch in batches:
        labels = batch["toxic"]
        for texts in iter_text_slices(batch["text"]):
            for text_indices, segments in iter_segment_batches(texts):
                rows = []
                for text_idx, segment in zip(text_indices.tolist(), segments):
                    words = _WORD.findall(normalize_text(segment))
                    contexts = map(" ".join, zip(["", *words], [*words[1:], ""]))
                    rows += [
                        (text_idx, *pair) for pair in dict(zip(words, contexts)).items()
                    ]
                if rows:
                    text_indices, *arrays = map(pa.array, zip(*rows))
                    yield pa.record_batch(
                        [labels.take(text_indices), *arrays], ["toxic", "word", "use"]
                    )
            labels = labels[len(texts) :]


def train_dictionaries(examples: DataFrame) -> CompressionDictionaries:
    """Train both dictionaries from rows with a `text` and a boolean `toxic` column.

    Each word is counted once per distinct context, so duplicates of a text don't make all of its
    words look typical. At most `NUM_COMMON_WORDS + 2 * NUM_TYPICAL_FRAGMENTS` fragments are
    collected to the driver.
    """
    ship_package(examples.sparkSession)
    contexts = examples.mapInArrow(
        _extract_word_contexts, "toxic boolean, word string, use string"
    )
    contexts = contexts.where(length("word") <= _MAX_WORD_CHARS).withColumn(
        "use", F.hash("use")
    )
    word_counts = stage(
        contexts.distinct()
        .groupBy("word")
        .agg(
            count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("ordinary")
        )
    )
    sums = word_counts.agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
    ).first()
    totals = {label: (total or 0) + 1 for label, total in sums.asDict().items()}
    frequency = col("toxic") + col("ordinary")
    lifts = {
        label: col(label) / frequency * (sum(totals.values()) / totals[label])
        for label in totals
    }
    evidence = sum(coalesce(col(label) * log(lifts[label]), lit(0)) for label in totals)
    word = col("word")
    marked_word = concat(lit(_OPEN), word, lit(_CLOSE))
    stems = (
        when(length(word) >= n, left(marked_word, lit(len(_OPEN) + n)))
        for n in _STEM_CHARS
    )
    is_whole_word = col("text").endswith(_CLOSE)
    min_evidence = when(is_whole_word, _MIN_WORD_EVIDENCE).otherwise(_MIN_STEM_EVIDENCE)
    significant_fragments = stage(
        word_counts.withColumn(
            "text", explode(array_compact(array(marked_word, *stems)))
        )
        .groupBy("text")
        .agg(*(F.sum(label).alias(label) for label in totals))
        .where(evidence >= min_evidence)
    )

    def collect_most_frequent(fragments: DataFrame, limit: int) -> tuple[str, ...]:
        # Put the most frequent last, since the end of a dictionary is the cheapest to reference.
        rows = fragments.orderBy(frequency.desc(), "text").limit(limit).collect()
        return tuple(row.text for row in reversed(rows))

    ordinary, toxic = (
        collect_most_frequent(
            significant_fragments.where(lifts[label] > _MIN_LIFT * lifts[other]),
            NUM_TYPICAL_FRAGMENTS,
        )
        for label, other in (("ordinary", "toxic"), ("toxic", "ordinary"))
    )
    frequent = collect_most_frequent(
        word_counts.withColumn("text", marked_word), NUM_COMMON_WORDS
    )
    typical = ordinary + toxic
    common = [text for text in frequent if not text.startswith(typical)]
    return CompressionDictionaries(
        *(
            "".join([*fragments, *common, _WINDOW_PADDING]).encode()
            for fragments in (ordinary, toxic)
        )
    )


@lru_cache(2)
def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        window_log=22,
        hash_log=19,
        chain_log=19,
        search_log=5,
        min_match=6,
        target_length=32,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _extract_windows(texts: Sequence[str]) -> tuple[list[bytes], np.ndarray]:
    """Return the word windows of all texts, encoded for compression, and their text indices."""
    code_points, lengths = to_code_points([normalize_text(text) for text in texts])
    keep_mask = build_char_class_mask(WORD_CHARACTER).take(code_points)
    word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
    text_indices = np.searchsorted(np.cumsum(lengths), word_ends, "right")
    word_positions = np.arange(1, len(text_indices) + 1) - np.searchsorted(
        text_indices, text_indices
    )
    is_window_end = (word_positions % WINDOW_WORDS == 0) | (
        np.diff(text_indices, append=len(texts)) > 0
    )
    # Follow the last word of each window with a newline, and all other words with a space.
    code_points = code_points.copy()
    code_points[word_ends], keep_mask[word_ends] = (
        np.where(is_window_end, ord("\n"), ord(" ")),
        True,
    )
    delimited = code_points[keep_mask].tobytes().decode("utf-32-le")
    marked = delimited.replace(" ", _CLOSE + _OPEN).replace(
        "\n", f"{_CLOSE}{_WINDOW_PADDING}\n{_OPEN}"
    )
    return (_OPEN + marked).encode().split(b"\n")[:-1], text_indices[is_window_end]


def _compressed_sizes(windows: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    return np.fromiter(
        map(len, map(_build_compressor(dictionary).compress, windows)), np.int64
    )


def compute_window_gains(
    docs: DataFrame, dictionaries: CompressionDictionaries, text_col: str = "text"
) -> DataFrame:
    """Add a `windows` array: the total window count, then the counts with gain >= 1, 2, ... bytes."""
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def count_windows_by_gain(texts: pa.Array) -> dict[str, list]:
        counts = np.zeros((len(texts), MAX_GAIN + 1), np.int64)
        gain_cache = {}
        for text_indices, segments in iter_segment_batches(texts):
            windows, segment_indices = _extract_windows(segments)
            if len(gain_cache) > _MAX_CACHED_WINDOWS:
                gain_cache.clear()
            uncached = list(set(windows).difference(gain_cache))
            gains = _compressed_sizes(uncached, broadcast_dicts.value.ordinary)
            gains -= _compressed_sizes(uncached, broadcast_dicts.value.toxic)
            gain_cache.update(zip(uncached, gains.clip(0, MAX_GAIN).tolist()))
            np.add.at(
                counts,
                (
                    text_indices[segment_indices],
                    np.fromiter(map(gain_cache.get, windows), int),
                ),
                1,
            )
        return {"windows": counts[:, ::-1].cumsum(axis=1)[:, ::-1].tolist()}

    return with_text_metrics(
        docs, text_col, count_windows_by_gain, "windows array<long>"
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return (weights, loss). A small L2 penalty keeps them finite."""
    l2_penalty = 0.05

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + l2_penalty * weights
        )
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        weights = min(
            (weights - step / 2**halvings for halvings in range(10)), key=compute_loss
        )
    return weights, compute_loss(weights)


def calibrate(labelled: DataFrame) -> Calibration:
    """Fit the gain threshold and weights that best predict `toxic` from `windows`, using all rows.

    Each row is weighted by its `count` of texts. Only a log-binned histogram is collected to the
    driver. For empty input, the returned calibration scores every text as 0.
    """

    def round_to_log_bin(count: Column) -> Column:
        return expm1(F.round(log1p(count) * 8) / 8)

    histogram = (
        labelled.select("*", posexplode("windows").alias("gain", "suspect"))
        .where("gain > 0")
        .withColumns(
            {
                "suspect": round_to_log_bin(col("suspect")),
                "all": round_to_log_bin(col("windows")[0]),
            }
        )
        .groupBy("gain", "suspect", "all", "toxic")
        .agg(F.sum("count").alias("rows"))
        .toPandas()
        .sort_values(["gain", "suspect", "all", "toxic"])
    )
    best_calibration = Calibration(1, 0.0, (-math.inf, 0.0, 0.0))
    best_loss = math.inf
    for gain, bins in histogram.groupby("gain"):
        flagged, windows, toxic, row_counts = (
            bins.drop(columns="gain").to_numpy(float).T
        )
        ordinary_counts = row_counts * (1 - toxic)
        ordinary_rate = ordinary_counts @ flagged / max(ordinary_counts @ windows, 1)
        features = np.c_[
            np.ones(len(row_counts)),
            np.log1p(flagged),
            np.log1p(windows * ordinary_rate),
        ]
        weights, loss = _fit_logistic(features, toxic, row_counts)
        if loss < best_loss:
            best_calibration = Calibration(
                int(gain), float(ordinary_rate), tuple(weights.tolist())
            )
            best_loss = loss
    return best_calibration


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """Return each row's id, a `score` from 0 to 1, and `predicted` (1 if the score is >= 0.5).

    The dictionaries are trained on the texts of at most `sample_per_class` labelled ids per class,
    and the calibration is fitted on all labelled texts. Given that model, a row's score depends
    only on its full text.

    Labels other than 0 or 1 and labels with a null id are ignored; an id with both labels is
    treated as toxic. Null texts and texts with no words score 0, as does every text if there are no
    labels. Duplicate rows get identical results, empty input returns no rows, and other columns are
    ignored. Texts are read twice, and only the sampled ones are shuffled.
    """
    texts = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    id_labels = labels.select(
        column(id_col).alias("id"), column(label_col).try_cast("int").alias("y")
    )
    id_labels = (
        id_labels.where("y IN (0, 1)")
        .groupBy("id")
        .agg((F.max("y") == 1).alias("toxic"))
    )
    id_labels = stage(id_labels.join(texts.select("id").distinct(), "id", "semi"))
    class_sizes = dict(id_labels.groupBy("toxic").count().collect())
    ordinary_ids, toxic_ids = (
        bounded_sample(
            id_labels.where(id_labels.toxic == is_toxic),
            sample_per_class,
            class_sizes.get(is_toxic, 0),
            "id",
        )
        for is_toxic in (False, True)
    )
    sample = (
        texts.join(broadcast(ordinary_ids.union(toxic_ids)), "id")
        .select("toxic", "text")
        .distinct()
    )

    window_gains = stage(
        compute_window_gains(texts, train_dictionaries(sample)).drop("text")
    )
    calibration = calibrate(
        window_gains.groupBy("id", "windows").count().join(id_labels, "id")
    )
    score = calibration.score(col("windows"))
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return window_gains.select(col("id").alias(id_col), score.alias("score"), predicted)
