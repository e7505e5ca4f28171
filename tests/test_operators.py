"""Tests for the DataFrame operators on small synthetic inputs."""

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql.functions import (
    avg,
    col,
    desc_nulls_last,
    row_number,
    spark_partition_id,
)

from tests.support import LARGE_DATA_CONF, assert_same_rows, override_conf
from zonetide.operators.cleaning import clean
from zonetide.operators.grouping import group_by_non_null, deduplicate_by_key, total
from zonetide.operators.joins import left_join_all, broadcast_if_small, union_tables
from zonetide.operators.labels import categorize, categorize_or_drop, categorize_or_keep
from zonetide.operators.periods import pair_years, period_delta, rank_by_change
from zonetide.operators.ranking import rank_within_groups
from zonetide.operators.reshape import (
    unpivot_columns,
    columns_with_prefix,
    pivot_counts,
    cross_tabulate,
    pivot_values,
)
from zonetide.operators.screening import filter_rejected_rows, filter_valid_rows
from zonetide.operators.shares import add_local_and_city_shares
from zonetide.runtime.session import case_sensitive_session
from zonetide.sources.tables import read_table


def test_clean_is_idempotent(spark, odd_dir):
    cleaned_df = clean(read_table(spark, odd_dir, "registros_lugares"))
    assert_same_rows(clean(cleaned_df), cleaned_df)


def test_clean_handles_special_column_names_and_skips_keep_columns(spark):
    df = spark.createDataFrame([(-1, -1, " x ")], ["key", "Àrea (ha) ", "a.`b"])
    assert_same_rows(clean(df, keep=["key"]), [(-1, None, "x")])


def test_grouping_drops_null_keys_and_all_null_sum_is_zero(spark):
    df = spark.createDataFrame([(None, 5), (1, None)], "key int, value int")
    sums_df = group_by_non_null(df, ["key"]).agg(total("value"), avg("value"))
    assert_same_rows(sums_df, [(1, 0, None)])


def test_deduplicate_keeps_entire_first_row_and_treats_null_keys_as_equal(spark):
    rows = [(3, None, "late"), (2, None, None), (9, "a", "late"), (4, "a", "early")]
    df = spark.createDataFrame(rows, "line int, id string, label string")
    assert_same_rows(
        deduplicate_by_key(df, ["id"], "line"), [(2, None, None), (4, "a", "early")]
    )


def test_union_tables_aligns_columns_by_name(spark):
    dfs = [spark.sql("SELECT 1 a, 2 b"), spark.sql("SELECT 3 b, 4 c")]
    assert_same_rows(union_tables(dfs), [(1, 2, None), (None, 3, 4)])


def test_left_join_all_fans_out_duplicate_keys_and_never_matches_nulls(spark):
    left_df = spark.createDataFrame([(1,), (None,)], "key int")
    right_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c")], "key int, value string"
    )
    assert_same_rows(
        left_join_all(left_df, [right_df], ["key"]), [(1, "a"), (1, "b"), (None, None)]
    )


def test_broadcast_if_small_respects_size_thresholds(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert broadcast_if_small(df, max_bytes=79) is df
    assert broadcast_if_small(df, max_rows=10) is not df
    assert_same_rows(broadcast_if_small(df, max_rows=10), df)


def test_categorize_variants_handle_unmapped_labels(spark):
    lookup_df = spark.createDataFrame(
        [("Museus", "cultura")], "etiqueta string, categoria string"
    )
    df = spark.createDataFrame(
        [("Museus",), ("museus",), ("cultura",), (None,)], "x string"
    )

    def collect_categories(operator):
        return dict(operator(df, "x", lookup_df, "category").collect())

    mapped = {"Museus": "cultura"}
    assert collect_categories(categorize) == mapped | {
        "museus": None,
        "cultura": None,
        None: None,
    }
    assert collect_categories(categorize_or_keep) == mapped | {
        x: x for x in ("museus", "cultura", None)
    }
    assert collect_categories(categorize_or_drop) == mapped | {"cultura": "cultura"}


def test_rows_are_valid_or_rejected_with_first_failed_rule(spark):
    df = spark.createDataFrame([(4,), (-3,), (3,), (None,)], "x int")
    rules = {"negative": col("x") >= 0, "odd": col("x") % 2 == 0}
    assert_same_rows(filter_valid_rows(df, rules), [(4,)])
    assert_same_rows(
        filter_rejected_rows(df, rules),
        [(-3, "negative"), (3, "odd"), (None, "negative")],
    )


def test_pivot_counts_keeps_keys_with_no_matching_category(spark):
    rows = [(1, "it's"), (1, "it's"), (2, "other"), (3, None)]
    df = spark.createDataFrame(rows, "key int, category string")
    assert_same_rows(
        pivot_counts(df, ["key"], "category", ["it's", "b"]), [(1, 2, 0), (2, 0, 0)]
    )


def test_pivot_values_leaves_missing_cells_null_and_raises_on_duplicates(spark):
    df = spark.createDataFrame(
        [(1, "a", 0.5), (2, "b", None)], "key int, band string, x double"
    )
    wide_df = pivot_values(df, ["key"], "band", ["a", "b"], "x")
    assert_same_rows(wide_df, [(1, 0.5, None), (2, None, None)])
    with pytest.raises(SparkRuntimeException, match="Repeated band"):
        pivot_values(
            df.union(df.filter("key = 2")), ["key"], "band", ["a", "b"], "x"
        ).collect()


def test_cross_tabulate_distinguishes_case_and_unicode_normalization_forms(spark):
    labels = ["é", "e\N{COMBINING ACUTE ACCENT}", "É", "key", "a.`b`"]
    spark = case_sensitive_session(spark)
    df = spark.createDataFrame(list(enumerate(labels)), "key int, label string")
    wide_df = cross_tabulate(df, ["key"], "label", "n_")
    assert wide_df.columns == ["key", *(f"n_{label}" for label in sorted(labels))]
    assert_same_rows(
        unpivot_columns(wide_df, ["key"], columns_with_prefix(wide_df, "n_"), "int"),
        [
            (
                key,
                f"n_{label}",
                1 + sorted(labels).index(label),
                int(label == row_label),
            )
            for key, row_label in enumerate(labels)
            for label in labels
        ],
    )


def test_ranking_across_partitions_matches_row_number_window(spark):
    choice = random.Random(1).choice
    groups = ["hot"] * 6 + ["a", "b", None]
    values = [0.0] * 5 + [None, None, 1.5, -2.0]
    rows = [(choice(groups), choice(values), row_id) for row_id in range(5000)] + [
        ("alone", 1.0, 0)
    ]
    df = spark.createDataFrame(rows, "grp string, value double, id int")
    order_by = [desc_nulls_last("value"), "id"]
    expected_df = df.withColumn(
        "n", row_number().over(Window.partitionBy("grp").orderBy(order_by))
    )
    with override_conf(spark, LARGE_DATA_CONF):
        ranked_df = rank_within_groups(df, ["grp"], order_by)
        assert_same_rows(ranked_df, expected_df)
        partition_sizes = ranked_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < len(rows) / 4


def test_ranking_without_position_column_needs_one_scan_and_no_shuffle(spark, capsys):
    sorted_rows = [
        (None, None),
        (None, 2),
        ("a", None),
        ("a", 1),
        ("a", 1),
        ("a", 3),
        ("b", 0),
    ]
    df = spark.createDataFrame(sorted_rows[::-1], "grp string, value int")
    with override_conf(spark, LARGE_DATA_CONF):
        ranked_df = rank_within_groups(df, ["grp"], ["value"], few_groups=True)
        assert [row.position for row in ranked_df.collect()] == [1, 2, 1, 2, 3, 4, 1]
        projected_df = ranked_df.drop("position")
        projected_df.explain()
        assert projected_df.collect() == sorted_rows
        assert (
            rank_within_groups(
                df.limit(0), ["grp"], ["value"], few_groups=True
            ).collect()
            == []
        )
    plan = capsys.readouterr().out
    assert plan.count("Scan") == 1 and "Exchange" not in plan


@pytest.fixture
def yearly(spark):
    rows = [
        (1, 2015, 10.0),
        (1, 2016, None),
        (1, 2018, 14.0),
        (2, 2015, 10.0),
        (3, 2016, 1.0),
    ]
    return spark.createDataFrame(rows, "zone int, anyo int, x double")


def test_pair_years_requires_both_rows_but_allows_null_values(yearly):
    pairs_df = pair_years(
        yearly, ["zone"], ["x"], [(2015, 2016), (2017, 2018), (2015, 2018)]
    )
    assert_same_rows(pairs_df, [(1, 2016, "x", 10.0, None), (1, 2018, "x", 10.0, 14.0)])


def test_period_delta_treats_missing_year_as_zero_unless_both_required(yearly):
    assert_same_rows(
        period_delta(yearly, ["zone"], ["x"], (2015, 2018)), [(1, 4.0), (2, -10.0)]
    )
    assert_same_rows(
        period_delta(yearly, ["zone"], ["x"], (2015, 2016), True), [(1, None)]
    )


def test_rank_by_change_orders_by_absolute_percent_change(spark):
    rows = [
        (0, 1, 0, 5),
        (0, 2, 5, 5),
        (0, 3, 100, 130),
        (0, 4, 100, 60),
        (0, 5, 10, 7),
    ]
    pairs_df = spark.createDataFrame(rows, "grp int, zone int, base int, target int")
    ranked_rows = (
        rank_by_change(pairs_df, ["grp"], ["zone"]).orderBy("position").collect()
    )
    assert [row.evolucion for row in ranked_rows] == [
        "-40.0%",
        "+30.0%",
        "-30.0%",
        "+0.0%",
        None,
    ]


def test_city_share_is_ratio_of_sums(spark):
    rows = [("A", "x", 1), ("A", "y", 1), ("B", "x", 6), ("B", "y", 2), ("C", "x", 0)]
    counts_df = spark.createDataFrame(rows, "zone string, category string, n int")
    expected_shares = [(0.5, 0.7), (0.5, 0.3), (0.75, 0.7), (0.25, 0.3), (None, 0.7)]
    assert_same_rows(
        add_local_and_city_shares(counts_df, "zone", "category", "n"),
        [row + share for row, share in zip(rows, expected_shares)],
    )
