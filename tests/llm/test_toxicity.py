import random

import pytest

from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import sorted_rows
from zonetide.llm.toxicity import (
    calibrate,
    compute_window_gains,
    score_toxicity,
    train_dictionaries,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Nonsense words used as placeholders for insults.
INSULTS = ("blorgwat", "zyxxquib", "frobnitz", "grawlixy")


def make_document_text(doc_id: int) -> str:
    """Generate non-toxic text, inserting three insults into every fourth document."""
    rng = random.Random(doc_id)
    words = random_text(doc_id, 40 + doc_id % 90).split()
    for _ in range(0 if doc_id % 4 else 3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def scores(spark):
    long_text = random_text(1, 60_000)
    rows = [(doc_id, make_document_text(doc_id)) for doc_id in range(500)]
    rows += [
        (600, long_text),
        (601, f"{long_text} {make_document_text(0)}"),
        (602, make_document_text(4).upper()),
    ]
    rows += [
        (700, None),
        (701, ""),
        (702, "?!"),
        (None, make_document_text(8)),
        (None, make_document_text(8)),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    labels += [(0, 0), (1, 0), (2, None), (3, 7), (None, 1), (700, 0), (9999, 1)]
    scored_rows = score_toxicity(
        with_clashing_columns(documents(spark, rows)),
        with_clashing_columns(spark.createDataFrame(labels, LABELS_SCHEMA)),
        sample_per_class=80,
    ).collect()
    assert len(scored_rows) == len(rows)
    return scored_rows


def test_classifies_unlabelled_documents(scores):
    predicted = {row.doc_id: row.predicted for row in scores}
    assert all(predicted[doc_id] == (doc_id % 4 == 0) for doc_id in range(400, 500))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )


def test_detects_toxic_passage_at_end_of_long_text(scores):
    predicted = {row.doc_id: row.predicted for row in scores}
    assert [predicted[doc_id] for doc_id in (600, 601, 602)] == [0, 1, 1]


def test_score_depends_only_on_text(scores):
    assert len({row.score for row in scores if row.doc_id in (None, 8)}) == 1
    assert [row.score for row in scores if row.doc_id in (700, 701, 702)] == [0.0] * 3


def test_near_duplicate_training_texts_do_not_make_harmless_words_toxic(spark):
    rows = [(make_document_text(doc_id), doc_id % 4 == 0) for doc_id in range(200)]
    rows += [
        (f"{make_document_text(0)} a harmlessword here {i}", True) for i in range(100)
    ]
    dictionaries = train_dictionaries(
        spark.createDataFrame(rows, "text string, toxic boolean")
    )
    docs_df = documents(
        spark, [(1, "harmlessword"), (2, f"ka lo mi ru te {INSULTS[0]}")]
    )
    windows = [
        row.windows[:3] for row in compute_window_gains(docs_df, dictionaries).collect()
    ]
    assert windows == [[1, 0, 0], [3, 1, 1]]
    assert all(word.encode() in dictionaries.toxic for word in INSULTS)
    assert not any(word.encode() in dictionaries.ordinary for word in INSULTS)


def test_calibration_selects_gain_threshold_that_separates_classes(spark):
    rows = [([50, 9, 9, 0, 0], False, 90), ([50, 9, 9, 4, 0], True, 10)]
    labelled_df = spark.createDataFrame(
        rows, "windows array<long>, toxic boolean, count long"
    )
    assert calibrate(labelled_df).min_gain == 3


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    scored_df = score_toxicity(
        documents(spark, [(1, "a b")]), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert sorted_rows(scored_df.select("doc_id", "predicted")) == [(1, 0)]


def test_empty_table(spark):
    labels_df = spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    assert score_toxicity(documents(spark, []), labels_df).collect() == []
