import corpus_pipeline
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    encode,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_packing import decode_token_ids, collect_validated_sequences
from zonetide.runtime.scratch import stage

# Synthetic benchmark item.
BENCHMARK_ITEM = random_text(77, 30, "bb")


def write_corpus_folder(spark, data_dir, rows) -> str:
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    bodies = {doc_id: random_text(doc_id, 60) for doc_id in range(12)}
    rows = [
        (doc_id, f"menu\n{body}", "aa", f"site{doc_id}")
        for doc_id, body in bodies.items()
    ]
    bodies |= {None: random_text(20, 60), 13: random_text(21, 30_000)}
    rows += [(None, bodies[None]), (13, bodies[13]), rows[0]]
    rows += [(30, None), (31, "12 34"), (40, "menu"), (50, bodies[3].upper())]
    rows += [(60, f"{random_text(22, 200)} {BENCHMARK_ITEM}")]
    data_dir = write_corpus_folder(spark, tmp_path, rows)

    docs, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        output_df = stage(transform(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_rows = (
            docs.select("doc_id").exceptAll(output_df.select("doc_id")).collect()
        )
        docs, dropped_ids = output_df, [
            *dropped_ids,
            sorted(row.doc_id for row in dropped_rows),
        ]
    assert dropped_ids == [[30, 31], [40], [0, 50], [60]]
    assert all(row.n_chars == len(bodies[row.doc_id]) for row in docs.collect())
    assert_columns_preserved(docs)

    pieces = sorted(
        corpus_pipeline.run(spark, data_dir).collect(), key=lambda row: row.piece
    )
    assert collect_validated_sequences(pieces) and {
        row.doc_id for row in pieces
    } == set(bodies)
    for doc_id, body in bodies.items():
        token_bytes = b"".join(row.token_ids for row in pieces if row.doc_id == doc_id)
        assert decode_token_ids(token_bytes) == [*encode(body), 2]


def test_empty_table(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_folder(spark, tmp_path, [])).collect()
        == []
    )
