"""Exact token counts for every prefix of a text, computed by dynamic programming.

Dropping the last token of a BPE encoding gives the encoding of the text before that token. The
count for a prefix is therefore one more than the count at the start of its last token, and a single
left-to-right pass fills a table for all prefixes. The table gives the total token count, the
truncation point for a budget and the count for any prefix without re-encoding. Counts are not
monotonic: a word can be one token while its prefix is two.
"""

import json
import re
from array import array
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    get,
    least,
    lit,
    transform,
    when,
)
from tokenizers.pre_tokenizers import ByteLevel

from zonetide.llm.bpe import WHITE_SPACE, ChunkMapper, broadcast_tokenizer
from zonetide.llm.frames import with_text_metrics

_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


class PrefixTokenCounter:
    """Builds prefix tables for one tokenizer. Token IDs are assigned in merge order."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self._bytes = {
            symbol: token for token, symbol in enumerate(sorted(ByteLevel.alphabet()))
        }
        vocab = dict(self._bytes)
        self._lengths = [1] * 256
        self._right_parts = [None] * 256
        self._merges = {}
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in vocab or right not in vocab or left + right in vocab:
                raise ValueError(
                    "Each merge must make a new token out of two earlier ones"
                )
            vocab[left + right] = self._merges[vocab[left], vocab[right]] = len(
                self._lengths
            )
            self._lengths.append(len(left + right))
            self._right_parts.append(vocab[right])
        special_patterns = [
            re.escape(token["content"]) for token in spec.get("added_tokens") or []
        ]
        self._up_to_special = re.compile(
            "(.*?)({})".format("|".join([*special_patterns, r"\Z"])), re.S
        )
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._merge_across = lru_cache(1 << 16)(self._first_merge_across)
        self._steps = ChunkMapper(lambda chunks: map(self._chunk_steps, chunks))

    def tables(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one array per text, where element `i` counts tokens in the first `i` characters."""
        deltas = (
            np.frombuffer(bytes(4) + packed, np.intc)
            for packed in self._steps(texts).to_pylist()
        )
        return [np.cumsum(text_deltas, dtype=np.int32) for text_deltas in deltas]

    def _first_merge_across(self, left: int, right: int) -> int | None:
        """Return the first merge joining `right` to a suffix of `left` while `left` is built."""
        first_merge, rank_limit = None, len(self._lengths)
        while left is not None:
            if (merged := self._merges.get((left, right), rank_limit)) < rank_limit:
                first_merge = merged
            left, rank_limit = self._right_parts[left], left
        return first_merge

    def _word_counts(self, symbols: str) -> list[int]:
        """Return the token count for each byte prefix of a word.

        Each new byte is repeatedly merged to the left to find the last token of that prefix.
        """
        last_tokens, counts = [None], [0]
        for start, symbol in enumerate(symbols):
            end, token = start + 1, self._bytes[symbol]
            while start and (merged := self._merge_across(last_tokens[start], token)):
                token, start = merged, end - self._lengths[merged]
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts

    def _plain_counts(self, text: str, total: int) -> list[int]:
        """Return the token count after each character, from `total`, ignoring special tokens."""
        counts, prev_symbols, prev_count = [], "", 0
        for symbols, (start, end) in self._split(text):
            counts_by_byte = self._word_counts(symbols)
            char_ends = range(1, end - start + 1)
            if len(symbols) != len(char_ends):
                char_ends = list(
                    accumulate(len(character.encode()) for character in text[start:end])
                )
            counts += [total + counts_by_byte[offset] for offset in char_ends]
            # Two kinds of prefix are pre-tokenized differently from the full text: a partial
            # contraction is two words, and a run of trailing whitespace is one.
            if symbols in _LONG_CONTRACTIONS:
                counts[start + 1] = total + 2
            elif start and WHITE_SPACE.issuperset(text[start - 1 : start + 1]):
                whitespace_count = self._word_counts(
                    prev_symbols + symbols[: char_ends[0]]
                )[-1]
                counts[start] = total - prev_count + whitespace_count
            prev_symbols = symbols
            prev_count = counts_by_byte[-1]
            total += prev_count
        return counts

    def _chunk_steps(self, chunk: str) -> bytes:
        """Return the token count delta for each character of a chunk, as packed C ints."""
        counts = [0]
        for text, special_token in self._up_to_special.findall(chunk)[:-1]:
            counts += self._plain_counts(text + special_token, counts[-1])
            if special_token:
                counts[-1] = counts[-1 - len(special_token)] + 1
        return array("i", map(sub, counts[1:], counts)).tobytes()


@lru_cache(1)
def _counter(definition: str) -> PrefixTokenCounter:
    return PrefixTokenCounter(definition)


def count_tokens(
    docs: DataFrame,
    budget: int = 1024,
    keep_table: bool = False,
    tokenizer_path: str | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add token count columns derived from the prefix table of each full text, without a shuffle.

    `n_tokens` matches the tokenizer's own count with no special tokens added; a special token
    inside a text counts as one. `over_limit` is true if that count exceeds `budget`. `fit_chars` is
    the length of the longest prefix within the budget, and `fit_tokens` is its token count. With
    `keep_table`, `prefix_tokens` holds the table for `count_prefix_tokens` and
    `truncate_to_budget`.

    Null text is treated as empty and has 0 tokens. Runtime is linear in text length. Duplicate rows
    get identical results, empty input returns no rows, and existing columns with the same names as
    the output columns are overwritten.
    """
    if budget < 0:
        raise ValueError("budget must not be negative")
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def compute_token_metrics(texts: pa.Array) -> dict[str, list]:
        tables = _counter(definition.value).tables(texts)
        fit_chars = [int(np.flatnonzero(table <= budget)[-1]) for table in tables]
        return {
            "n_tokens": [int(table[-1]) for table in tables],
            "over_limit": [bool(table[-1] > budget) for table in tables],
            "fit_chars": fit_chars,
            "fit_tokens": [
                int(table[n_chars]) for table, n_chars in zip(tables, fit_chars)
            ],
            "prefix_tokens": tables,
        }

    schema = "n_tokens long, over_limit boolean, fit_chars long, fit_tokens long"
    if keep_table:
        schema += ", prefix_tokens array<int>"
    return with_text_metrics(docs, text_col, compute_token_metrics, schema)


def count_prefix_tokens(prefix_table: Column, n_chars: Column | int) -> Column:
    """Look up the token count of the first `n_chars` characters, or of the full text if shorter."""
    return get(
        prefix_table, least(lit(n_chars), array_size(prefix_table) - 1).cast("int")
    )


def truncate_to_budget(
    text: Column, prefix_table: Column, budget: Column | int
) -> Column:
    """Return the longest prefix of `text` with at most `budget` tokens, using its prefix table."""
    valid_lengths = transform(
        prefix_table, lambda count, n_chars: when(count <= budget, n_chars)
    )
    return F.left(text, array_max(valid_lengths))
