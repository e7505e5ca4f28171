"""Byte-level BPE tokenization that encodes each distinct word once rather than per occurrence.

These tokenizers never produce a token that spans a non-whitespace character and the whitespace
after it. A text can therefore be split at those boundaries into chunks (leading whitespace plus a
word) whose concatenated tokens equal those of the full text. Most chunks repeat, so their results
are cached.
"""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from zonetide.functions import missing
from zonetide.runtime import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

WHITE_SPACE = frozenset(missing.WHITE_SPACE)

CACHE_BYTES = 48 << 20

# Re-encoding a chunk is cheaper than most other per-chunk work, so the encoder cache is smaller.
_ENCODER_CACHE_BYTES = 24 << 20
_CHUNKS_PER_CALL = 128

_WHITE_SPACE_ENDINGS = [
    int.from_bytes(space.encode()[-2:], "big") for space in WHITE_SPACE
]


def _is_byte_level_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens") or []
    contents = [token["content"] for token in added_tokens]
    unsupported = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(map(model.get, unsupported))
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and WHITE_SPACE.isdisjoint("".join(contents))
        and not any(inner in outer for inner, outer in permutations(contents, 2))
    )


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Read a tokenizer JSON file and broadcast it, so executors don't need access to the file.

    `path` is a local path or a URL that Spark can read. It defaults to `DEFAULT_TOKENIZER` in the
    directory set by the TOKENIZER_DIR environment variable. Raises ValueError unless the tokenizer
    is plain byte-level BPE.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    content = (
        files.read_text(spark, path) if ":/" in path else Path(path).read_text("utf-8")
    )
    spec = json.loads(content)
    if not _is_byte_level_bpe(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(
        json.dumps({**spec, "truncation": None, "padding": None})
    )


def _get_buffers(values: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def _array_from_buffers(
    offsets: np.ndarray, data: pa.Buffer, kind: pa.DataType
) -> pa.Array:
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of chunks and return it with each text's offsets into it."""
    offsets, buffer = _get_buffers(texts)
    data = np.frombuffer(buffer, np.uint8)
    is_space = (data == 0x20) | (data == 0x0A) | (data == 0x09) | (data == 0x0D)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_space[1:] & (data[:-1] > 0x20)
    # Don't split after a multi-byte character that is itself whitespace.
    multibyte = np.flatnonzero(is_split[1:] & (data >= 0x80))
    is_split[multibyte + 1] = ~np.isin(
        data[multibyte - 1].astype(int) << 8 | data[multibyte], _WHITE_SPACE_ENDINGS
    )
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    return _array_from_buffers(splits, buffer, pa.large_string()), np.searchsorted(
        splits, offsets
    )


class ChunkMapper:
    """Applies a chunk-to-bytes function to whole texts, using a size-bounded cache."""

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable[bytes]],
        cache_bytes: int | None = None,
    ):
        self._compute = compute
        self._cache_bytes = cache_bytes
        self._chunks = pa.array([], pa.large_string())
        self._results = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the concatenated chunk results for each text."""
        chunks, text_offsets = split_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        offsets, data = _get_buffers(self._results.take(cache_indices))
        return _array_from_buffers(offsets[text_offsets], data, pa.large_binary())

    def _remember(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Compute and cache any missing chunks, then return each chunk's cache index."""
        if self._chunks.nbytes + self._results.nbytes > (
            self._cache_bytes or CACHE_BYTES
        ):
            # Frequent chunks tend to appear early, so evict the newest half of the cache.
            half = len(self._chunks) // 2
            self._chunks, self._results = self._chunks[:half], self._results[:half]
        input_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits
        misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        results = pa.array(
            self._compute(misses.to_numpy(False).tolist()), pa.large_binary()
        )
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._results = pa.concat_arrays([self._results, results])
        return cache_indices


def _merge_chunks(chunks: Iterable[str]) -> Iterator[str]:
    """Concatenate consecutive chunks wherever the result would split at the same boundaries."""
    batch = []
    for chunk in chunks:
        if batch and (
            len(batch) == _CHUNKS_PER_CALL
            or chunk[0] not in " \n"
            or batch[-1][-1].isspace()
        ):
            yield "".join(batch)
            batch = []
        batch.append(chunk)
    yield "".join(batch)


@lru_cache(1)
def get_encoder(definition: str) -> ChunkMapper:
    """Return an encoder from texts to little-endian 32-bit token ids, cached per worker."""
    tokenizer = Tokenizer.from_str(definition)
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(np.int64)

    def encode(chunks: list[str]) -> list[bytes]:
        # Call overhead exceeds the cost of encoding a word, so batch the chunks and then split
        # the tokens back out by byte length.
        ids = []
        for text in _merge_chunks(chunks):
            ids += tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        ids = np.array(ids, "<u4")
        byte_offsets, _ = _get_buffers(pa.array(chunks, pa.large_string()))
        token_offsets = np.searchsorted(
            np.cumsum(token_bytes[ids]), byte_offsets, "right"
        )
        return _array_from_buffers(
            ids.itemsize * token_offsets, pa.py_buffer(ids), pa.large_binary()
        ).to_pylist()

    return ChunkMapper(encode, _ENCODER_CACHE_BYTES)
