"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts in one pass, and each task emits only one count
per language and hash bucket. The log-probability matrix is broadcast, and scoring multiplies each
batch's sparse count matrix by it.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from zonetide.llm.frames import with_text_metrics, column, sanitize_text
from zonetide.llm.texts import (
    build_char_class_mask,
    to_code_points,
    iter_segment_batches,
    iter_text_slices,
)
from zonetide.runtime.shipping import ship_package

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS

# The model uses 512 KiB per language, so this caps the broadcast at 128 MiB.
MAX_LANGUAGES = 256


def ngram_counts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse text-by-bucket count matrix as (rows, columns, counts), sorted by row.

    N-grams are extracted from each lowercased word, padded with a space on both sides. Digits and
    punctuation act only as word separators.
    """
    code_points, lengths = to_code_points([text.lower() for text in texts])
    is_letter = build_char_class_mask(r"[\p{L}\p{M}]").take(code_points)
    symbols = code_points * is_letter + np.uint32(1)
    row_bits = np.repeat(np.arange(len(texts), dtype=np.uint32) << BUCKET_BITS, lengths)
    hashes, flat_indices = np.zeros(len(code_points) + 1, np.uint32), []
    for size in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ symbols[size - 1 :]) * np.uint32(
            0x9E3779B1
        )
        letter_masks = [
            is_letter[offset : offset + len(hashes)] for offset in range(size)
        ]
        in_word = (
            letter_masks[0] | letter_masks[-1]
            if size < 3
            else np.logical_and.reduce(letter_masks[1:-1])
        )
        flat_indices.append(
            (row_bits[: len(hashes)] | (hashes >> (32 - BUCKET_BITS))).compress(in_word)
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return flat_indices >> BUCKET_BITS, flat_indices & (NUM_BUCKETS - 1), counts


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: sorted languages with their log priors and bucket log-probabilities."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            # Each character is counted once per n-gram size, so scale down to avoid overconfidence.
            log_joint = (
                self._log_likelihoods(texts)[has_letters] / MAX_NGRAM_LENGTH
                + self.log_priors
            )
            predictions[has_letters] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return {"lang_pred": predictions, "score": scores}

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        totals = np.zeros((len(texts), len(self.languages)))
        for text_indices, segments in iter_segment_batches(texts):
            rows, buckets, counts = ngram_counts(segments)
            offsets = np.searchsorted(
                rows, np.arange(len(segments) + 1, dtype=rows.dtype)
            )
            non_empty = offsets[:-1] < offsets[1:]
            for total, weights in zip(totals.T, self.log_probabilities):
                sums = np.add.reduceat(
                    weights.take(buckets) * counts, offsets[:-1][non_empty]
                )
                np.add.at(total, text_indices[non_empty], sums)
        return totals


def _count_buckets(labelled: DataFrame, languages: Sequence[str]) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(NUM_BUCKETS, np.int64))
        for batch in batches:
            for language in batch["lang"].unique():
                total = totals[languages.index(language.as_py())]
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    for _, segments in iter_segment_batches(texts):
                        _, buckets, counts = ngram_counts(segments)
                        np.add.at(total, buckets, counts)
        for lang_idx, total in totals.items():
            seen_buckets = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "cell": lang_idx * NUM_BUCKETS + seen_buckets,
                    "n": total[seen_buckets],
                }
            )

    ship_package(labelled.sparkSession)
    sparse_counts = (
        labelled.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    matrix = np.zeros((len(languages), NUM_BUCKETS))
    matrix.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    return matrix


def fit_language_model(
    docs: DataFrame,
    smoothing: float = 0.1,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model on the full text of every row with a non-null language label.

    Duplicate rows are each counted. If no rows are labelled, the model has no languages. Raises
    ValueError if there are more than `MAX_LANGUAGES` distinct labels.
    """
    labelled = docs.select(
        column(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).filter("lang IS NOT NULL")
    docs_per_lang = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(docs_per_lang) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")
    counts = _count_buckets(labelled, tuple(docs_per_lang))
    # Buckets never seen in training carry no information, so they get weight 0 in every language.
    is_seen = counts.any(axis=0)
    smoothed = counts[:, is_seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, is_seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    doc_counts = np.array(list(docs_per_lang.values()), float)
    return LanguageModel(
        tuple(docs_per_lang), np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its probability `score` to each row, based only on its full text.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model
    has no languages. Ties are broken alphabetically. Duplicate rows get identical results, empty
    input gives empty output, and existing columns with the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return with_text_metrics(
        docs, text_col, lambda texts: broadcast_model.value.predict(texts), schema
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows classified as one of `languages` with at least `min_score`, unchanged.

    `languages` defaults to all languages in the model. Rows classified as `und` are always dropped.
    """
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    wrapped = docs.select(struct("*").alias("row"), column(text_col).alias("text"))
    is_accepted = col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    return identify_languages(wrapped, model).filter(is_accepted).select("row.*")
