"""Queries that run the corpus operators with production settings on full tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
)

from zonetide.llm.decontamination import find_leaks
from zonetide.llm.embedding_dedup import group_similar_vectors
from zonetide.llm.frames import sanitize_text
from zonetide.llm.language_id import fit_language_model, identify_languages
from zonetide.llm.line_dedup import MIN_SITES, remove_boilerplate
from zonetide.llm.packing import tokenize_and_split, pack_pieces
from zonetide.llm.sharding import assign_shards, write_shards
from zonetide.llm.simhash_dedup import group_near_duplicates
from zonetide.llm.tables import in_fold, read_corpus_table
from zonetide.llm.token_counts import count_tokens
from zonetide.llm.toxicity import score_toxicity
from zonetide.runtime.scratch import new_scratch_path


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and its same-label matches at cosine similarity >= 0.93."""
    return group_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines shared by ten or more sources."""
    cleaned = remove_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, source, text, string_split(text, chr(10)) AS lines
    FROM documents
),
lines AS (
    SELECT *, trim(translate(line, chr(9) || chr(13), '  ')) AS content
    FROM (
        SELECT row, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM numbered
    )
),
boilerplate AS (
    SELECT content FROM lines WHERE content <> ''
    GROUP BY content HAVING count(DISTINCT source) >= {MIN_SITES}
),
staying AS (
    SELECT row, count(*) AS n_lines, string_agg(line, chr(10) ORDER BY place) AS text
    FROM lines ANTI JOIN boilerplate USING (content)
    GROUP BY row
)
SELECT
    doc_id,
    CASE WHEN numbered.text <> '' THEN len(lines) ELSE 0 END AS n_lines,
    coalesce(len(lines), 0) - coalesce(staying.n_lines, 0) AS n_removed,
    CASE WHEN numbered.text IS NOT NULL THEN coalesce(staying.text, '') END AS text
FROM numbered LEFT JOIN staying USING (row)
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. 25% are `held_out` from training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and how much of it fits in 1,024 tokens."""
    token_counts = count_tokens(read_corpus_table(spark, data_dir, "documents"))
    n_bytes = octet_length(sanitize_text("text")).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id", n_bytes, "n_tokens", "over_limit", "fit_chars", "fit_tokens"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its near-duplicate group (Hamming distance <= 2)."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards of at most 64 MiB and return their shard assignments.

    `output_dir` must not already exist; it defaults to a new path in the shared scratch directory.
    """
    assigned = assign_shards(read_corpus_table(spark, data_dir, "documents"))
    saved = write_shards(assigned, output_dir or new_scratch_path(spark, "shards"))
    return saved.select("doc_id", "shard", "depth", "n_bytes")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. 20% of labels are `held_out` from training for evaluation."""
    held_out = in_fold(0, 5)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scores = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched passages and their positions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    similarity = coalesce(array_max("leaks.similarity"), lit(0.0))
    return leaks.select(
        "doc_id", "contaminated", similarity.alias("similarity"), "leaks"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = tokenize_and_split(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )
