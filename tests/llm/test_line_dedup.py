from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate

from tests.llm.corpus import assert_columns_preserved, documents, with_clashing_columns
from tests.support import LARGE_DATA_CONF, sorted_rows, override_conf
from zonetide.llm.line_dedup import filter_frequent_lines, remove_boilerplate


def test_removes_only_lines_meeting_min_distinct_sites(spark):
    rows = [
        (1, "menu\nfirst\n\nfooter", None, "a"),
        (2, " menu\t\r\nsecond \r\n\nfooter", None, "b"),
        (3, "menu\n\nmenu", None, "c"),
        (4, "footer\nmenu", None, None),
        *[(5, "menu\nfooter", None, "a")] * 3,
        (5, "same id\nmenu", None, "a"),
        (None, "menu", None, "a"),
        (6, None, None, "a"),
        (7, "", None, "b"),
    ]
    with override_conf(spark, LARGE_DATA_CONF):
        cleaned_df = remove_boilerplate(
            with_clashing_columns(documents(spark, rows)), min_sites=3
        )
        assert sorted_rows(
            cleaned_df.select("doc_id", "text", "n_lines", "n_removed")
        ) == [
            (1, "first\n\nfooter", 4, 1),
            (2, "second \r\n\nfooter", 4, 1),
            (3, "", 3, 2),
            (4, "footer", 2, 1),
            *[(5, "footer", 2, 1)] * 3,
            (5, "same id", 2, 1),
            (6, None, 0, 0),
            (7, "", 0, 0),
            (None, "", 1, 1),
        ]
    assert_columns_preserved(cleaned_df, replaced=["n_removed"])


def test_exact_counts_correct_hll_estimation_errors(spark):
    occurrences_df = spark.range(1, 400).selectExpr(
        "id AS line", "explode(sequence(1000 * id + 1, 1001 * id)) AS site"
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("site", 6)).alias("estimate")
    misclassified_df = (
        occurrences_df.groupBy("line")
        .agg(estimate)
        .filter("(estimate >= 100) != (line >= 100)")
    )
    assert misclassified_df.count() > 0
    result_df = filter_frequent_lines(
        occurrences_df.union(occurrences_df), min_sites=100, sketch_bits=6
    )
    expected = {line: 2 * line for line in range(100, 400)}
    assert dict(result_df.groupBy("line").count().collect()) == expected


def test_very_long_texts(spark):
    shared_text = "\n".join(f"line {i}" for i in range(50_000))
    rows = [
        (1, f"{shared_text}\nend", None, "a"),
        (2, f"start\n{shared_text}", None, "b"),
    ]
    cleaned_df = remove_boilerplate(documents(spark, rows), min_sites=2)
    assert sorted_rows(cleaned_df.select("text", "n_removed")) == [
        ("end", 50_000),
        ("start", 50_000),
    ]


def test_downstream_filter_runs_in_linear_time_on_long_texts(spark):
    unique_text = "\n".join(f"line {i}" for i in range(100_000))
    rows = [(1, f"menu\n{unique_text}", None, "a"), (2, "menu", None, "b")]
    cleaned_df = remove_boilerplate(documents(spark, rows), min_sites=2)
    assert sorted_rows(cleaned_df.filter("text != ''").select("text")) == [
        (unique_text,)
    ]


def test_empty_table(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []
