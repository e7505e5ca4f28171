"""Synthetic texts and small DataFrames for the corpus tests. Contains no real prose or data."""

import os
import random
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ru", "te", "po", "na", "si", "vu", "he", "do", "ji"),
    "bb": (
        "sch",
        "ung",
        "ei",
        "ber",
        "tz",
        "ön",
        "ach",
        "pf",
        "keit",
        "über",
        "ß",
        "wald",
    ),
    "cc": ("да", "жи", "ку", "ля", "мо", "не", "по", "ры", "се", "ту", "фа", "шо"),
}

# Names that collide with the operators' temporary and output columns, plus some that need quoting.
CLASHING_NAMES = (
    *(
        "key",
        "value",
        "weight",
        "salt",
        "salts",
        "join_key",
        "results",
        "row",
        "rank",
        "id",
    ),
    *(
        "node",
        "member",
        "lines",
        "cuts",
        "address",
        "entry",
        "tried",
        "pool",
        "earlier",
        "count",
    ),
    *(
        "score",
        "leaks",
        "Shard",
        "n_tokens",
        "fingerprint",
        "n_removed",
        "a.b",
        "c`d e",
    ),
)


def random_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate `n_words` random words in a synthetic language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) rows."""
    padded_rows = [(*row, *(None,) * (4 - len(row)), len(row[1] or "")) for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def assert_columns_preserved(df: DataFrame, replaced: Iterable[str] = ()) -> None:
    """Assert that column names are unique and clashing columns not in `replaced` are unchanged."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    row = df.first()
    assert all(row[name] == "mine" for name in set(CLASHING_NAMES) - set(replaced))


def brute_force_components(
    items: Sequence, is_linked: Callable
) -> tuple[list[int], list[int]]:
    """Compare all pairs; return each item's degree and its connected component's lowest index."""
    degrees, components = [0] * len(items), list(range(len(items)))
    for left, right in combinations(range(len(items)), 2):
        if is_linked(items[left], items[right]):
            degrees[left] += 1
            degrees[right] += 1
            low, high = sorted((components[left], components[right]))
            if low != high:
                components = [
                    low if component == high else component for component in components
                ]
    return degrees, components


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


def encode(text: str | None) -> list[int]:
    """Return reference token ids by encoding the full text with the tokenizer library."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids
