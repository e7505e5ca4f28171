"""Pack documents into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the number of token pairs
that attend to each other under intra-document attention). Pieces are hash-partitioned into pools
of bounded size. Within each pool they are packed longest first, each into the best-fitting sequence
that satisfies all three capacities.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from struct import pack
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)
from pyspark.sql.types import StructType

from zonetide.llm.bpe import broadcast_tokenizer, get_encoder
from zonetide.llm.frames import column, sanitize_text
from zonetide.llm.skew import skew_aware_lookup
from zonetide.llm.texts import iter_text_slices
from zonetide.runtime.scratch import stage
from zonetide.runtime.shipping import ship_package

POOL_SIZE = 16_384

_ID_BYTES = 4


def attention_cost(length: int | np.ndarray) -> int | np.ndarray:
    """Return the number of causal attention token pairs in a piece of the given length."""
    return length * (length + 1) // 2


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits and the heuristic for choosing among feasible sequences.

    `attention` defaults to the cost of one full-length piece, which no mix of shorter pieces
    exceeds; lower it to balance compute time across sequences. Residual capacities are normalized
    by their limits and weighted by `weights`. The `norm` rule minimizes their sum of squares, and
    `dot` minimizes their dot product with the piece's demand vector.
    """

    tokens: int = 1024
    documents: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.25, 0.25)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if self.rule not in ("norm", "dot") or self.limits.min() < 1:
            raise ValueError(
                "Capacities must be positive, and the rule 'norm' or 'dot'"
            )

    @property
    def limits(self) -> np.ndarray:
        """The capacities for tokens, documents and attention."""
        attention = (
            attention_cost(self.tokens) if self.attention is None else self.attention
        )
        return np.array([self.tokens, self.documents, attention])


def pack_best_fit(
    lengths: np.ndarray, capacity: Capacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return the sequence id and offset of each.

    Ties go to the earlier sequence. A piece that exceeds the attention limit by itself gets its
    own sequence.
    """
    limits = capacity.limits
    scale = np.array(capacity.weights) / limits.astype(float) ** 2
    demands = np.column_stack([lengths, np.ones_like(lengths), attention_cost(lengths)])
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    num_sequences = 0
    for piece_idx, demand in enumerate(demands):
        best_idx = num_sequences
        if len(candidates := np.flatnonzero(remaining[0, :num_sequences] >= demand[0])):
            residual = (remaining[:, candidates] - demand[:, None]).astype(float)
            slack = scale @ (
                residual * (residual if capacity.rule == "norm" else demand[:, None])
            )
            if (feasible := (residual >= 0).all(axis=0)).any():
                best_idx = candidates[np.where(feasible, slack, np.inf).argmin()]
        num_sequences += best_idx == num_sequences
        sequence_ids[piece_idx], offsets[piece_idx] = (
            best_idx,
            limits[0] - remaining[0, best_idx],
        )
        remaining[:, best_idx] -= demand
    return sequence_ids, offsets


def tokenize_and_split(
    docs: DataFrame,
    max_tokens: int = 1024,
    eos_token_id: int = 2,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `eos_token_id`, and split into pieces of up to `max_tokens`.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `token_ids` (little-endian
    uint32). Only a document's first piece can be shorter than `max_tokens`. A null or empty text
    yields one piece containing only `eos_token_id`. Duplicate rows each yield their own pieces, and
    other columns are ignored.
    """
    ship_package(docs.sparkSession)
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(
        column(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )

    def split_into_pieces(doc_ids: pa.Array, encoded: pa.Array) -> pa.RecordBatch:
        pieces = []
        for row_idx, token_bytes in enumerate(encoded.to_pylist()):
            token_bytes += pack("<I", eos_token_id)
            for piece_idx, end in enumerate(
                reversed(range(len(token_bytes) // _ID_BYTES, 0, -max_tokens))
            ):
                start = max(end - max_tokens, 0)
                piece_bytes = token_bytes[start * _ID_BYTES : end * _ID_BYTES]
                pieces.append((row_idx, piece_idx, start, end - start, piece_bytes))
        row_indices, piece_indices, *other_arrays = map(pa.array, zip(*pieces))
        names = ["doc_id", "piece", "start", "length", "token_ids"]
        return pa.record_batch(
            [doc_ids.take(row_indices), piece_indices.cast(pa.int32()), *other_arrays],
            names,
        )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = get_encoder(tokenizer_broadcast.value)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for text_slice in iter_text_slices(batch["text"]):
                yield split_into_pieces(doc_ids, encode(text_slice))
                doc_ids = doc_ids[len(text_slice) :]

    piece_schema = StructType.fromDDL(
        "piece int, start long, length long, token_ids binary"
    )
    return texts.mapInArrow(
        tokenize, StructType([texts.schema["doc_id"], *piece_schema])
    )


def pack_pieces(
    pieces: DataFrame, capacity: Capacity = Capacity(), pool_size: int = POOL_SIZE
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`.

    Each piece is assigned exactly once, and the pieces in a sequence are contiguous. Full-length
    pieces form their own sequences, get negative ids and skip the shuffle; each task packs about
    `pool_size` shorter pieces at a time. With unique ids, the grouping is independent of input
    order and partitioning; rows with null or duplicate ids are salted by row position. Empty input
    returns no rows, and existing columns with the output names are overwritten.
    """
    ship_package(pieces.sparkSession)
    content = struct("*").alias("content")
    staged = pieces.drop("sequence_id", "offset").select(
        "doc_id", "piece", "length", content
    )
    staged = staged.withColumn("row", monotonically_increasing_id())
    staged = stage(
        staged.withColumn("filled", col("length") == capacity.tokens), "filled"
    )
    full_pieces = staged.filter("filled").selectExpr(
        "content", "-1 - row AS sequence_id", "0L AS offset"
    )
    short_pieces = staged.filter("NOT filled")
    id_counts = short_pieces.groupBy(col("doc_id").alias("key"))
    id_counts = id_counts.agg(count("*").alias("weight"), lit(True).alias("value"))
    flagged = skew_aware_lookup(
        short_pieces, col("doc_id"), stage(id_counts.filter("weight > 1")), "repeated"
    )
    pool_hash = expr(
        "xxhash64(doc_id, piece, CASE WHEN repeated OR doc_id IS NULL THEN row END)"
    )
    num_pools = max(math.ceil(short_pieces.count() / pool_size), 1)
    tie_breakers = [(name, "ascending") for name in ("doc_id", "piece", "row")]

    def pack_pool(table: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            table, [("length", "descending"), *tie_breakers]
        ).to_numpy()
        lengths = table["length"].to_numpy().astype(np.int64)[order]
        if lengths[0] > capacity.tokens:
            raise ValueError(f"A piece of {lengths[0]} tokens fits in no sequence")
        sequence_ids, offsets = np.array(pack_best_fit(lengths, capacity))[
            :, np.argsort(order)
        ]
        sequence_ids += table["pool"][0].as_py() << 32
        return pa.table(
            {
                "content": table["content"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    assignment_schema = StructType.fromDDL("sequence_id long, offset long")
    by_pool = flagged.withColumn("pool", pmod(pool_hash, lit(num_pools))).groupBy(
        "pool"
    )
    packed = by_pool.applyInArrow(
        pack_pool, StructType([staged.schema["content"], *assignment_schema])
    )
    return packed.unionByName(full_pieces).select("content.*", *assignment_schema.names)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one training row per sequence, with `token_ids`, `doc_ids` and their `lengths`."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.token_ids, X'', (done, ids) -> concat(done, ids)) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )
