"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input schema and
update `n_chars` when the text changes. Every stage's output is written to Parquet and read back,
so losing an executor only requires recomputing part of the current stage.

The first stage drops documents whose text is null, empty or has no letters, and the third drops
duplicate rows. Null ids, languages and sources, long texts and extra columns pass through, and an
empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from zonetide.llm.decontamination import drop_contaminated
from zonetide.llm.frames import column
from zonetide.llm.language_id import fit_language_model, filter_by_language
from zonetide.llm.line_dedup import remove_boilerplate
from zonetide.llm.packing import tokenize_and_split, pack_pieces
from zonetide.llm.simhash_dedup import drop_near_duplicates
from zonetide.llm.tables import read_corpus_table
from zonetide.runtime.scratch import stage


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the corpus's languages with probability above 0.5.

    The model is trained on rows with a non-null `lang`; if there are none, the result is empty.
    """
    return filter_by_language(docs, fit_language_model(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources and drop documents left blank as a result."""
    passthrough_cols = struct("*").dropFields("text", "n_chars").alias("others")
    cleaned_df = remove_boilerplate(
        docs.select(passthrough_cols, "text", "n_chars", "source")
    )
    is_unchanged = col("n_removed") == 0
    n_chars = (
        when(is_unchanged, col("n_chars")).otherwise(length("text")).alias("n_chars")
    )
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.select("others.*", "text", n_chars).select(
        *map(column, docs.columns)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by SimHash Hamming distance <= 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and offset in a 1,024-token sequence."""
    return pack_pieces(tokenize_and_split(docs))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    The result is stored in the shared scratch directory until the application ends; write it
    elsewhere to keep it.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
