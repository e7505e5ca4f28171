from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    encode,
    random_text,
    tokenizer_path,
    with_clashing_columns,
)
from zonetide.llm import bpe
from zonetide.llm.token_counts import (
    PrefixTokenCounter,
    count_tokens,
    count_prefix_tokens,
    truncate_to_budget,
)

# Fragments that exercise special cases in the pre-tokenization rules.
FRAGMENTS = (
    *(
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\xa0",
        " ",
        "　",
        "\x85",
        "\x1c",
        "\x00",
        "\v",
    ),
    *(
        "'",
        "'s",
        "'re",
        "'ll",
        "'ve",
        "r",
        "a",
        "aa",
        "the",
        "ing",
        "é",
        "à",
        "漢",
        "🙂",
        "0",
        "1",
    ),
    *("=", "-", ".", "<|endoftext|>", "<|", "́"),
)
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join) | st.text(
    max_size=20
)


@cache
def tokenizer_definition() -> str:
    return Path(tokenizer_path()).read_text("utf-8")


@cache
def counter() -> PrefixTokenCounter:
    return PrefixTokenCounter(tokenizer_definition())


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(texts):
    encoded = bpe.get_encoder(tokenizer_definition())(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
        map(encode, texts)
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_prefix_counts_match_encoding_each_prefix(texts):
    for text, prefix_table in zip(
        texts, counter().tables(pa.array(texts)), strict=True
    ):
        assert prefix_table.tolist() == [
            len(encode(text[:end])) for end in range(len(text) + 1)
        ]


def test_counts_tokens_and_applies_budget(spark):
    long_texts = [random_text(1, 100_000, "bb"), "ab" * 30_000, " " * 5000 + "x"]
    texts = [
        None,
        "",
        "a<|endoftext|>b",
        "one two three",
        "one two three",
        "a b c d",
        *long_texts,
    ]
    docs_df = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    counts_df = count_tokens(docs_df, budget=3)
    rows = counts_df.collect()
    assert [row.n_tokens for row in rows] == [len(encode(text)) for text in texts]
    assert [row.over_limit for row in rows] == [False] * 5 + [True] * 4
    fit_lengths = [(row.fit_chars, row.fit_tokens) for row in rows[:6]]
    assert fit_lengths == [(0, 0), (0, 0), (15, 3), (13, 3), (13, 3), (5, 3)]
    assert_columns_preserved(counts_df, replaced=["n_tokens"])


def test_stored_prefix_table_supports_truncation_and_count_lookups(spark):
    text = "Ünïcode 🙂 information, they're   here"
    counts = [len(encode(text[:end])) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    counts_df = count_tokens(documents(spark, [(1, text)]), keep_table=True)
    prefix_table = col("prefix_tokens")
    budgets = range(counts[-1] + 2)
    actual = counts_df.select(
        array(
            *(
                truncate_to_budget(col("text"), prefix_table, budget)
                for budget in budgets
            )
        ),
        array(
            count_prefix_tokens(prefix_table, 9), count_prefix_tokens(prefix_table, 999)
        ),
    ).first()
    cutoffs = [
        max(end for end, n in enumerate(counts) if n <= budget) for budget in budgets
    ]
    assert tuple(actual) == ([text[:end] for end in cutoffs], [counts[9], counts[-1]])


def test_cache_overflow_does_not_change_results(monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 2000)
    mapper = bpe.ChunkMapper(
        lambda chunks: [chunk.upper().encode() for chunk in chunks]
    )
    for seed in range(5):
        text = random_text(seed, 200)
        assert mapper(pa.array(["", text])).to_pylist() == [b"", text.upper().encode()]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, []), tokenizer_path=tokenizer_path("word_bpe_49k.json")
        )


def test_empty_table(spark):
    assert count_tokens(documents(spark, [])).collect() == []
