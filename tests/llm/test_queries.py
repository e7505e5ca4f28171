"""Tests for the predefined queries, run against the sample corpus."""

import re
import struct
import zlib

import ahocorasick
import duckdb
import pandas as pd
import pytest

from tests.llm.corpus import brute_force_components, encode
from tests.llm.test_packing import collect_validated_sequences
from tests.llm.test_simhash_dedup import reference_simhash, within_two_bits
from tests.support import assert_same_rows
from zonetide.llm import queries
from zonetide.llm.embedding_dedup import link_recall
from zonetide.llm.tables import read_corpus_table


@pytest.fixture(scope="module")
def docs(sample_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values("doc_id")


def join_with_docs(docs: pd.DataFrame, result_df) -> pd.DataFrame:
    joined = docs.merge(result_df.toPandas(), on="doc_id", validate="one_to_one")
    assert len(joined) == len(docs)
    return joined


def assign_folds(doc_ids: pd.Series, n_folds: int) -> pd.Series:
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


def test_embedding_groups(spark, sample_dir):
    embeddings_df = read_corpus_table(spark, sample_dir, "embeddings")
    groups_df = queries.embedding_groups(spark, sample_dir)
    assert groups_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert groups_df.count() == embeddings_df.count()
    assert 0.9 <= link_recall(embeddings_df, groups_df) <= 1


def test_texts_without_boilerplate(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(queries.TEXTS_WITHOUT_BOILERPLATE_SQL).fetchall()
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert_same_rows(queries.texts_without_boilerplate(spark, sample_dir), expected)


def test_document_languages(spark, sample_dir, docs):
    result = join_with_docs(docs, queries.document_languages(spark, sample_dir))
    assert (result.held_out == (assign_folds(result.doc_id, 4) == 2)).all()
    assert (result.lang == result.lang_pred)[result.held_out].mean() >= 0.98
    assert result.score.between(0, 1).all()


def test_document_token_counts(spark, sample_dir, docs):
    result = join_with_docs(docs, queries.document_token_counts(spark, sample_dir))
    assert result.n_tokens.tolist() == [len(encode(text)) for text in result.text]
    assert result.n_bytes.tolist() == [len(text.encode()) for text in result.text]
    assert (result.over_limit == (result.n_tokens > 1024)).all()
    for row in result[result.over_limit].itertuples():
        assert len(encode(row.text[: row.fit_chars])) == row.fit_tokens <= 1024


def test_simhash_groups(spark, sample_dir, docs):
    result = join_with_docs(docs, queries.simhash_groups(spark, sample_dir))
    fingerprints = [reference_simhash(text) for text in result.text]
    assert result.fingerprint.tolist() == [f"{value:016x}" for value in fingerprints]
    _, components = brute_force_components(fingerprints, within_two_bits)
    assert result.component_id.tolist() == result.doc_id[components].tolist()


def test_document_shards(spark, sample_dir, docs, tmp_path):
    join_with_docs(
        docs, queries.document_shards(spark, sample_dir, str(tmp_path / "shards"))
    )
    written_docs = pd.read_parquet(tmp_path / "shards").sort_values("doc_id")
    assert written_docs.text.tolist() == docs.text.tolist()


def test_toxicity_scores(spark, data_root):
    labels = pd.read_parquet(f"{data_root}/sf0.1/labels.parquet")
    result = join_with_docs(
        labels, queries.toxicity_scores(spark, f"{data_root}/sf0.1")
    )
    assert (result.held_out == (assign_folds(result.doc_id, 5) == 0)).all()
    positive_rates = result[result.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.75 and positive_rates[0] <= 0.01


def test_benchmark_leaks(spark, sample_dir, docs):
    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.casefold()), ""])

    automaton = ahocorasick.Automaton()
    for item in pd.read_parquet(f"{sample_dir}/benchmark.parquet").itertuples():
        automaton.add_word(normalize(item.text), item.item_id)
    automaton.make_automaton()
    result = join_with_docs(docs, queries.benchmark_leaks(spark, sample_dir))
    expected = [
        {item_id for _, item_id in automaton.iter(normalize(text))}
        for text in result.text
    ]
    assert any(expected)
    assert [{leak["item_id"] for leak in leaks} for leaks in result.leaks] == expected
    assert result.contaminated.tolist() == list(map(bool, expected))


def test_packed_pieces(spark, sample_dir, docs):
    tokens_by_doc = {row.doc_id: [*encode(row.text), 2] for row in docs.itertuples()}
    rows = queries.packed_pieces(spark, sample_dir).collect()
    for row in rows:
        piece_tokens = tokens_by_doc[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(
            struct.pack(f"<{row.length}I", *piece_tokens)
        )
    n_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(row.length for row in rows) == n_tokens
    assert len(collect_validated_sequences(rows)) <= 1.005 * n_tokens / 1024
