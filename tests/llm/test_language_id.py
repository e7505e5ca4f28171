import math
from collections import Counter

import pytest
import regex

from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import sorted_rows
from zonetide.llm.language_id import (
    MAX_LANGUAGES,
    fit_language_model,
    identify_languages,
    filter_by_language,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_text(seed, 80, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    return fit_language_model(
        documents(spark, [*rows, (50, "zzz", None), (51, None, "aa")])
    )


def count_ngrams(text: str) -> Counter:
    words = [f" {word} " for word in regex.findall(r"\p{L}+", text.lower())]
    ngrams = (
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def test_scores_match_reference_naive_bayes(spark):
    train_texts = {"xx": ["Abba cab!", "bad ab"], "yy": ["dada, 12 écu"]}
    counts = {
        lang: count_ngrams(" ".join(texts)) for lang, texts in train_texts.items()
    }
    vocab = counts["xx"] + counts["yy"]

    def joint_score(lang: str, text: str) -> float:
        smoothed_total = counts[lang].total() + 0.1 * len(vocab)
        known_ngrams = [
            ngram for ngram in count_ngrams(text).elements() if ngram in vocab
        ]
        log_likelihood = sum(
            math.log((counts[lang][ngram] + 0.1) / smoothed_total)
            for ngram in known_ngrams
        )
        return len(train_texts[lang]) * math.exp(log_likelihood / 3)

    rows = [(0, text, lang) for lang, texts in train_texts.items() for text in texts]
    test_df = documents(spark, enumerate(["dab", "DADA", "cad ÉCU abba", "q"]))
    for row in identify_languages(
        test_df, fit_language_model(documents(spark, rows))
    ).collect():
        scores = {lang: joint_score(lang, row.text) for lang in train_texts}
        assert row.lang_pred == max(scores, key=scores.get)
        assert row.score == pytest.approx(
            max(scores.values()) / sum(scores.values()), abs=1e-5
        )


def test_prediction_uses_full_text(spark, model):
    long_text = random_text(1, 30_000, "aa") + " " + random_text(2, 90_000, "cc")
    rows = [
        (1, long_text, "bb"),
        (2, random_text(99, 5, "bb"), "aa"),
        (2, random_text(99, 5, "bb"), None),
    ]
    result_df = identify_languages(documents(spark, rows), model)
    assert sorted_rows(result_df.select("doc_id", "lang_pred")) == [
        (1, "cc"),
        (2, "bb"),
        (2, "bb"),
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    docs = documents(spark, [(1, None), (2, ""), (None, "12 ... ½ ́ 🙂")])
    result_df = identify_languages(with_clashing_columns(docs), model)
    assert sorted_rows(result_df.select("lang_pred", "score")) == [("und", 0.0)] * 3
    assert_columns_preserved(result_df, replaced=["score"])


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same", "zz"), (2, "same", "mm")])
    result_df = identify_languages(docs, fit_language_model(docs))
    assert sorted_rows(result_df.select("lang_pred", "score")) == [("mm", 0.5)] * 2


def test_filter_returns_matching_documents_unchanged(spark, model):
    rows = [
        (1, random_text(70, 30, "aa")),
        (2, random_text(71, 30, "bb")),
        (3, "?"),
        (4, "漢字"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert sorted_rows(filter_by_language(docs, model)) == sorted_rows(
        docs.filter("doc_id < 3")
    )
    assert [
        row.doc_id
        for row in filter_by_language(docs, model, languages=["bb"]).collect()
    ] == [2]


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = fit_language_model(documents(spark, []))
    assert (
        identify_languages(documents(spark, [(1, "word")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_fit_rejects_too_many_languages(spark):
    rows = [(i, "a", str(i)) for i in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(documents(spark, rows))
