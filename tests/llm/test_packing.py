import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    encode,
    random_text,
    with_clashing_columns,
)
from tests.support import sorted_rows
from zonetide.llm.packing import (
    Capacity,
    assemble_sequences,
    attention_cost,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)


def decode_token_ids(token_bytes: bytes) -> list[int]:
    return np.frombuffer(token_bytes, "<u4").tolist()


def collect_validated_sequences(
    rows, capacity: Capacity = Capacity()
) -> dict[int, list]:
    """Group pieces by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(piece.length for piece in sequences[row.sequence_id])
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        lengths = np.array([piece.length for piece in pieces])
        assert all(
            [lengths.sum(), len(lengths), attention_cost(lengths).sum()]
            <= capacity.limits
        )
    return sequences


def random_pieces(spark, count: int):
    length_expr = "pmod(xxhash64(id), 700) + 1 AS length"
    return spark.range(count).selectExpr(
        "id AS doc_id", "0 AS piece", length_expr, "id"
    )


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_picks_feasible_sequence_with_least_slack(rule):
    capacity = Capacity(64, 4, 1024, (1.0, 0.5, 2.0), rule)
    lengths = np.random.default_rng(0).integers(1, 45, 300)
    free_capacity, expected = [], []
    for length in lengths:
        demand = np.array([length, 1, attention_cost(length)]) / capacity.limits
        residuals = {
            seq_id: free - demand
            for seq_id, free in enumerate(free_capacity)
            if all(free >= demand)
        }
        slack = {
            seq_id: sum(
                capacity.weights * residual * (residual if rule == "norm" else demand)
            )
            for seq_id, residual in residuals.items()
        }
        expected.append(min(slack, key=slack.get, default=len(free_capacity)))
        free_capacity += [] if slack else [np.ones(3)]
        free_capacity[expected[-1]] -= demand
    assert pack_best_fit(lengths, capacity)[0].tolist() == expected


def test_piece_exceeding_attention_limit_gets_own_sequence():
    assert pack_best_fit(np.array([50, 2, 2]), Capacity(64, attention=100))[
        0
    ].tolist() == [0, 1, 1]


def test_packing_preserves_all_tokens(spark):
    boundary_texts = [" a" * count for count in (1022, 1023, 1024, 2047)]
    texts = [
        None,
        "",
        "x <|endoftext|>\xa0 \n\n y ",
        random_text(0, 40_000, "cc"),
        *boundary_texts,
    ]
    texts += [random_text(seed, 11 * seed, "bb") for seed in range(60)]
    packed_df = pack_pieces(
        tokenize_and_split(with_clashing_columns(documents(spark, enumerate(texts))))
    )
    rows = sorted(packed_df.collect())
    for doc_id, text in enumerate(texts):
        doc_pieces, expected_ids = [row for row in rows if row.doc_id == doc_id], [
            *encode(text),
            2,
        ]
        assert [row.piece for row in doc_pieces] == list(
            range(math.ceil(len(expected_ids) / 1024))
        )
        assert all(row.length == 1024 for row in doc_pieces[1:])
        assert all(
            decode_token_ids(row.token_ids) == expected_ids[row.start :][: row.length]
            for row in doc_pieces
        )
        assert (
            decode_token_ids(b"".join(row.token_ids for row in doc_pieces))
            == expected_ids
        )
    assembled = (
        assemble_sequences(packed_df).select("sequence_id", "token_ids").collect()
    )
    assert dict(assembled) == {
        seq_id: b"".join(piece.token_ids for piece in pieces)
        for seq_id, pieces in collect_validated_sequences(rows).items()
    }


def test_pooled_packing_is_efficient_and_independent_of_partitioning(spark):
    pieces_df = random_pieces(spark, 6000)
    rows = pack_pieces(pieces_df, pool_size=1000).collect()
    assert (
        len(collect_validated_sequences(rows))
        <= 1.01 * sum(row.length for row in rows) / 1024
    )
    assert sorted_rows(
        pack_pieces(pieces_df.repartition(5), pool_size=1000)
    ) == sorted_rows(rows)


def test_respects_all_capacity_limits(spark):
    capacity = Capacity(
        documents=3, attention=attention_cost(700), weights=(1.0, 1.0, 1.0)
    )
    packed_df = pack_pieces(with_clashing_columns(random_pieces(spark, 500)), capacity)
    assert (
        sum(
            map(
                len, collect_validated_sequences(packed_df.collect(), capacity).values()
            )
        )
        == 500
    )
    assert_columns_preserved(packed_df)


def test_null_and_duplicate_ids_do_not_skew_pools(spark):
    skewed_id = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    pieces_df = random_pieces(spark, 3000).withColumn("doc_id", skewed_id)
    rows = pack_pieces(pieces_df, pool_size=200).collect()
    assert sum(map(len, collect_validated_sequences(rows).values())) == 3000
    assert max(Counter(row.sequence_id >> 32 for row in rows).values()) < 300


def test_empty_table(spark):
    assert pack_pieces(tokenize_and_split(documents(spark, []))).collect() == []
