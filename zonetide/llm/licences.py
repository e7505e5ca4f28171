"""Licence detection using only built-in Spark functions.

Licence files, and the headers and notices of other files, are matched against templates by cosine
similarity of sparse TF-IDF vectors. A file that declares no licence inherits from the licence file
in its nearest ancestor folder. Notices are deduplicated before scoring and each folder is resolved
once, regardless of how many files share them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    max_by,
    md5,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    split,
    sqrt,
    struct,
    to_json,
    try_element_at,
    when,
)

from zonetide.llm.frames import column, sanitize_text
from zonetide.llm.licence_templates import TEMPLATES
from zonetide.llm.skew import skew_aware_lookup, get_shuffle_partitions
from zonetide.runtime.scratch import stage
from zonetide.runtime.session import create_literal_table

MIN_SIMILARITY = 0.6

# Reported for a licence file that matches no template.
UNRECOGNIZED = "NOASSERTION"

# Above this total template length, use a shuffle join instead of broadcasting the index.
MAX_BROADCAST_TEMPLATE_CHARS = 1 << 20

LICENCE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)

# A lowercased passage must contain one of these keywords to count as a notice.
LICENCE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "released under",
    "permission",
    "redistribut",
)


def _has_licence_keyword(passage: Column) -> Column:
    return greatest(*(passage.contains(keyword) for keyword in LICENCE_KEYWORDS))


def _extract_notices(text: Column, is_licence_file: Column) -> Column:
    """Extract the paragraphs and lines of lowercased text that contain a licence keyword.

    For a licence file, the full text is also included.
    """
    passages = concat(split(text, r"\n\s*\n"), split(text, "\n"))
    notices = when(
        _has_licence_keyword(text), F.filter(passages, _has_licence_keyword)
    ).otherwise(array())
    return array_distinct(
        when(is_licence_file, array_append(notices, text)).otherwise(notices)
    )


def _term_frequencies(texts: DataFrame, *key_cols: str) -> DataFrame:
    """Compute the sublinear term frequency `tf` of each unigram and bigram in `text`."""
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    bigrams_sql = (
        "transform(words, (word, place) -> concat(word, ' ', get(words, place + 1)))"
    )
    return (
        texts.select(*key_cols, words.alias("words"))
        .select(*key_cols, explode(concat("words", expr(bigrams_sql))).alias("term"))
        .filter("term IS NOT NULL")
        .groupBy(*key_cols, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _build_inverted_index(templates: DataFrame, num_templates: int) -> DataFrame:
    """Return each term's `idf` and `postings`: its normalized weight in each template with it."""
    terms = _term_frequencies(templates, "template", "licence")
    term_idf = terms.groupBy("term").agg(log1p(num_templates / count("*")).alias("idf"))
    tfidf = terms.join(term_idf, "term").withColumn("weight", col("tf") * col("idf"))
    norms = tfidf.groupBy("template").agg(sqrt(F.sum(col("weight") ** 2)).alias("norm"))
    posting = struct("template", "licence", (col("weight") / col("norm")).alias("unit"))
    by_term = tfidf.join(norms, "template").groupBy("term", "idf")
    return by_term.agg(collect_list(posting).alias("postings"))


def match_notices(
    notices: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best `match` (licence and similarity) for each `key` and its `notices` array.

    Each notice is matched to its most similar template. Among matches that reach `min_similarity`,
    the one with the most matching text is selected, so a full licence ranks above a line it quotes.
    """
    rows = [
        {"template": template_id, "licence": licence, "text": text}
        for template_id, (licence, text) in enumerate(templates)
    ]
    templates_df = create_literal_table(
        notices.sparkSession, rows, "template int, licence string, text string"
    )
    inverted_index = stage(_build_inverted_index(templates_df, len(rows)))
    if sum(len(text) for _, text in templates) <= MAX_BROADCAST_TEMPLATE_CHARS:
        inverted_index = broadcast(inverted_index)

    # Every aggregation below groups by the key, so the terms are never shuffled. The partition
    # count is explicit because the byte size of the notices underestimates their processing cost.
    partitioned = notices.repartition(get_shuffle_partitions(notices), "key")
    passages = partitioned.select("key", posexplode("notices").alias("notice", "text"))
    terms = _term_frequencies(passages, "key", "notice").join(
        inverted_index, "term", "left"
    )
    # Out-of-vocabulary terms, such as names and years, get the IDF of a term in half the templates.
    weight = col("tf") * coalesce("idf", lit(math.log(3)))
    shared_term = when(
        isnotnull("postings"), struct(weight.alias("weight"), "postings")
    )
    vectors = terms.groupBy("key", "notice").agg(
        sqrt(F.sum(weight**2)).alias("norm"), collect_list(shared_term).alias("shared")
    )
    similarities = (
        vectors.select("key", "notice", "norm", inline("shared"))
        .select("key", "notice", "norm", "weight", inline("postings"))
        .groupBy("key", "notice", "norm", "template", "licence")
        .agg(F.round(expr("sum(weight * unit) / norm"), 6).alias("similarity"))
        .filter(col("similarity") >= min_similarity)
        .withColumn("match", struct("licence", "similarity"))
    )
    best_match = expr("min_by(match, struct(-similarity, licence))")
    per_notice = similarities.groupBy("key", "notice", "norm").agg(
        best_match.alias("match")
    )
    per_licence = per_notice.groupBy("key", "match.licence").agg(
        F.max("match").alias("match"),
        expr("round(max(match.similarity * norm), 6) AS matched"),
    )
    return per_licence.groupBy("key").agg(
        expr("min_by(match, struct(-matched, match)) AS match")
    )


def _detect_declared_licences(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return each file with its `folder` and, in `own`, the licence it declares directly."""
    parts = F.filter(split("path", r"[/\\]"), lambda part: ~part.isin("", "."))
    is_licence_file = coalesce(try_element_at(parts, lit(-1)), lit("")).rlike(
        LICENCE_FILE_PATTERN
    )
    depth = greatest(array_size(parts) - 1, lit(0))
    parsed = files.select(
        "id",
        "path",
        when(array_size(parts) > 0, F.slice(parts, 1, depth)).alias("folder"),
        is_licence_file.alias("is_licence_file"),
        lower("text").alias("text"),
    )
    notices = _extract_notices(col("text"), col("is_licence_file"))
    scanned = stage(parsed.withColumn("notices", notices).drop("text"))
    key = when(array_size("notices") > 0, md5(to_json("notices")))
    distinct_notices = (
        scanned.withColumn("key", key)
        .filter("key IS NOT NULL")
        .groupBy("key", "notices")
    )
    distinct_notices = stage(distinct_notices.agg(count("*").alias("weight")))
    matches = match_notices(distinct_notices, templates, min_similarity).join(
        distinct_notices, "key"
    )
    matches = stage(matches.selectExpr("key", "match AS value", "weight"))
    unrecognized = struct(
        lit(UNRECOGNIZED).alias("licence"), lit(None).alias("similarity")
    )
    return (
        skew_aware_lookup(scanned, key, matches, "own")
        .withColumn("own", coalesce("own", when(col("is_licence_file"), unrecognized)))
        .drop("notices")
    )


def _resolve_folder_licences(declared: DataFrame) -> DataFrame:
    """Resolve each folder's licence from the nearest licence file in it or in an ancestor."""
    sort_key = expr("struct(-coalesce(own.similarity, 0), own.licence, path)")
    folder_licences = (
        declared.filter("is_licence_file")
        .groupBy(col("folder").alias("key"))
        .agg(min_by(struct("own.*", "path"), sort_key).alias("value"))
    )
    ancestors = (
        declared.filter("folder IS NOT NULL")
        .groupBy("folder")
        .agg(count("*").alias("weight"))
        .withColumn("depth", explode(sequence(lit(0), array_size("folder"))))
        .withColumn("key", F.slice("folder", 1, col("depth")))
    )
    descendant_counts = ancestors.groupBy("key").agg(count("*").alias("weight"))
    return (
        skew_aware_lookup(
            ancestors,
            col("key"),
            stage(folder_licences.join(descendant_counts, "key")),
            "above",
        )
        .filter("above IS NOT NULL")
        .groupBy("folder", "weight")
        .agg(max_by("above", "depth").alias("value"))
        .withColumnRenamed("folder", "key")
    )


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Return each file's id, path, `licence`, `similarity`, `origin` and `declared_in`.

    `templates` are (licence, text) pairs. Notices are detected anywhere in the text. `origin` is
    `licence_file`, `header` (the file's own notice), `inherited`, or `none`, in which case the
    other result columns are null. `declared_in` is the path of the file that declares the licence.

    A licence file that matches no template, even an empty one, is `NOASSERTION` and overrides those
    in ancestor folders. Ties are broken by higher similarity, then alphabetically by licence and
    path. Null text is treated as empty. Files with a null or empty path are excluded from
    inheritance in both directions. Duplicate rows get identical results, empty input returns no
    rows, and other columns are ignored. Each text is read once, and only its notices are shuffled.
    """
    files = files.select(
        column(id_col).alias("id"),
        column(path_col).cast("string").alias("path"),
        sanitize_text(text_col).alias("text"),
    )
    declared = stage(_detect_declared_licences(files, templates, min_similarity))
    resolved = skew_aware_lookup(
        declared, col("folder"), stage(_resolve_folder_licences(declared)), "above"
    )
    effective_licence = when(isnotnull("own"), struct("own.*", "path")).otherwise(
        col("above")
    )
    origin = (
        when(col("is_licence_file"), "licence_file")
        .when(isnotnull("own"), "header")
        .when(isnotnull("above"), "inherited")
        .otherwise("none")
    )
    return resolved.withColumn("ruling", effective_licence).select(
        col("id").alias(id_col),
        col("path").alias(path_col),
        "ruling.licence",
        "ruling.similarity",
        origin.alias("origin"),
        col("ruling.path").alias("declared_in"),
    )
