"""Removal of boilerplate: lines that many different sites have in common.

A line's spread is the number of distinct sites that show it. One HyperLogLog sketch per line hash
estimates it; sketches merge in a plain aggregation, so a line that is on every page costs one
small sketch per task. Only lines whose estimate lies near the threshold are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    md5,
    replace,
    sequence,
    split,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from zonetide.llm.frames import column, unique_column_name
from zonetide.llm.skew import skew_aware_lookup
from zonetide.runtime.scratch import stage

MIN_SITES = 10

# Estimates within this many standard errors of the threshold are not trusted.
_DOUBT = 6


def _text_key(text: Column) -> Column:
    return unhex(md5(text))


def _line_hashes(text: Column) -> Column:
    """A hash per line; null for a blank one. Tabs and the padding around a line don't matter."""
    for blank in "\r\t":
        text = replace(text, lit(blank), lit(" "))
    lines = transform(split(text, "\n"), lambda line: trim(line))
    return transform(lines, lambda line: when(line != "", xxhash64(line)))


def _remove_lines(text: Column, positions: Column) -> Column:
    def rejoined(lines: Column) -> Column:
        staying = array_except(sequence(lit(0), array_size(lines) - 1), positions)
        return array_join(
            transform(staying, lambda position: get(lines, position)), "\n"
        )

    # The lambda binds the lines. As a column, they could be inlined and split again for each one.
    return transform(array(split(text, "\n")), rejoined)[0]


def filter_frequent_lines(
    sightings: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Of rows with a `line` and a `site`, those whose line at least `min_sites` sites show."""

    def spread(rows: DataFrame, sites: Column) -> DataFrame:
        by_line = rows.groupBy(col("line").alias("key"))
        return by_line.agg(sites.alias("value"), count("*").alias("weight"))

    margin = math.ceil(min_sites * _DOUBT * 1.04 / math.sqrt(1 << sketch_bits))
    estimates = spread(
        sightings, hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    )
    estimates = stage(estimates.filter(col("value") >= max(min_sites - margin, 2)))
    suspects = skew_aware_lookup(sightings, col("line"), estimates, "estimate")
    suspects = stage(suspects.filter("estimate IS NOT NULL"))
    doubtful = suspects.filter(col("estimate") <= min_sites + margin)
    cleared = stage(
        spread(doubtful, count_distinct("site")).filter(col("value") < min_sites)
    )
    judged = skew_aware_lookup(suspects, col("line"), cleared, "too_few")
    return judged.filter("too_few IS NULL").select(*sightings.columns)


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = 12,
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Remove from every text the lines that `min_sites` or more distinct sites show.

    Returns every row with its text rewritten, `n_lines` (before) and `n_removed`. Lines end at
    line feeds and are compared without their padding; those that stay keep their bytes and order.
    A line with exactly `min_sites` goes. However often one site repeats a line or a row, it counts
    once, and a null site doesn't count, though its texts are cleaned too. Blank lines always stay.
    Null and empty texts stay as they are and have no lines; a text of nothing but boilerplate
    becomes empty. An empty table stays empty, and columns named like the results are replaced.

    The texts are read twice and shuffled at most once; all else works on hashes.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    text = column(text_col).cast("string")
    site = column(site_col).cast("string")
    pages = stage(
        docs.select(
            _text_key(text).alias("key"),
            when(site.isNotNull(), xxhash64(site)).alias("site"),
            _line_hashes(text).alias("lines"),
        )
    )
    sightings = pages.selectExpr("key", "site", "posexplode(lines) AS (position, line)")
    positions = (
        filter_frequent_lines(
            sightings.filter("line IS NOT NULL"), min_sites, sketch_bits
        )
        .groupBy("key", "position")
        .count()
        .groupBy("key")
        .agg(collect_list("position").alias("value"), F.max("count").alias("weight"))
    )

    cuts = unique_column_name("cuts", docs)
    results = {
        text_col: when(isnull(cuts), text).otherwise(_remove_lines(text, col(cuts))),
        "n_lines": when(text != "", array_size(split(text, "\n")))
        .otherwise(0)
        .cast("long"),
        "n_removed": coalesce(array_size(cuts), lit(0)).cast("long"),
    }
    return (
        skew_aware_lookup(docs, _text_key(text), stage(positions), cuts)
        .withColumns(results)
        .drop(cuts)
    )
