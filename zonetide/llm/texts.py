"""Vectorized text processing with NumPy, batched to keep task memory bounded."""

import ctypes
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

SLICE_BYTES = 4 << 20
SEGMENT_CHARS = 1 << 17
MAX_SEGMENTS = 1 << 10

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"


def _release_unused_memory() -> None:
    """Release freed memory to the OS. Workers outlive their tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole texts, up to `SLICE_BYTES` each. A larger text gets its own slice."""
    offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy())]
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right") - 1,
        )
        yield texts[start:end]
        _release_unused_memory()
        start = end


def _split_at_spaces(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > SEGMENT_CHARS:
        end = text.rfind(" ", start, start + SEGMENT_CHARS) + 1 or start + SEGMENT_CHARS
        yield text[start:end]
        start = end
    yield text[start:]


def iter_segment_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Yield (text indices, segments) batches that cover every text in full and in order.

    Long texts are split at spaces. A word is split only if `SEGMENT_CHARS` consecutive characters
    contain no space.
    """
    text_indices, segments, batch_chars = [], [], 0
    for text_idx, text in enumerate(texts.to_pylist()):
        for segment in _split_at_spaces(text):
            text_indices.append(text_idx)
            segments.append(segment)
            batch_chars += len(segment)
            if batch_chars >= SEGMENT_CHARS or len(segments) == MAX_SEGMENTS:
                yield np.array(text_indices), segments
                text_indices, segments, batch_chars = [], [], 0
    if segments:
        yield np.array(text_indices), segments


def normalize_text(text: str) -> str:
    """Apply NFKC normalization and case folding."""
    return unicodedata.normalize("NFKC", text).casefold()


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with one space per side; return the joined code points and padded lengths."""
    joined = f" {'  '.join(texts)} ".encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), np.array([len(text) + 2 for text in texts])


@cache
def build_char_class_mask(pattern: str) -> np.ndarray:
    """Return a boolean mask, indexed by code point, of matches for a single-character pattern."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    mask = np.zeros(len(code_points), bool)
    for match in regex.finditer(
        f"{pattern}+", code_points.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        mask[match.start() : match.end()] = True
    return mask


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that each output bit depends on all 64 input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@cache
def _hash_power_tables(count_bits: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    factors = (base, pow(base, -1, 1 << 64))
    return tuple(
        np.cumprod(np.full(1 << count_bits, factor, np.uint64)) for factor in factors
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of each normalized word, in order, and the word count per text."""
    hashes = [np.empty(0, np.uint64)]
    word_counts = np.zeros(len(texts), np.int64)
    for text_indices, segments in iter_segment_batches(texts):
        code_points, lengths = to_code_points(
            [normalize_text(segment) for segment in segments]
        )
        is_word_char = build_char_class_mask(WORD_CHARACTER).take(code_points)
        word_starts = np.flatnonzero(is_word_char[1:] & ~is_word_char[:-1]) + 1
        powers, inverse_powers = _hash_power_tables(len(code_points).bit_length())
        # Polynomial hash, divided by the power at the word's start to make it position-independent.
        sums = np.add.reduceat(
            (code_points * is_word_char) * powers[: len(code_points)], word_starts
        )
        hashes.append(mix_hashes(sums * inverse_powers[word_starts]))
        np.add.at(
            word_counts,
            text_indices,
            np.diff(np.searchsorted(word_starts, np.cumsum(lengths)), prepend=0),
        )
    return np.concatenate(hashes), word_counts


def hash_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine word hashes into one hash per shingle of `size` consecutive words."""
    num_shingles = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, size):
        hashes = (
            hashes * np.uint64(0xD1342543DE82EF95)
            + word_hashes[offset : offset + num_shingles]
        )
    return mix_hashes(hashes)
