import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import sorted_rows
from zonetide.llm import licences
from zonetide.llm.licence_templates import PROPRIETARY, TEMPLATES
from zonetide.llm.licences import UNRECOGNIZED, match_notices, scan_licences
from zonetide.runtime.scratch import stage

FILES_SCHEMA = "doc_id long, path string, text string"

# Synthetic copyright notice.
COPYRIGHT_HEADER = "Copyright (c) 2031 Example Holder\nAll rights reserved.\n"


def full_licence_text(licence: str) -> str:
    return COPYRIGHT_HEADER + max(
        (text for name, text in TEMPLATES if name == licence), key=len
    )


def test_licence_is_declared_or_inherited_from_nearest_directory(spark):
    header = "".join(
        f"# {line}\n" for line in full_licence_text("Apache-2.0").splitlines()
    )
    text_with_footer = f"{random_text(1, 60_000)}\nLicensed under CC BY-NC 4.0."
    cases = [
        ("app/LICENSE", full_licence_text("MIT"), "MIT", "licence_file", "app/LICENSE"),
        ("app/main.py", "print()", "MIT", "inherited", "app/LICENSE"),
        ("/app//a/./b/c.py", None, "MIT", "inherited", "app/LICENSE"),
        (
            "app/license.py",
            "def check_license(): ...",
            "MIT",
            "inherited",
            "app/LICENSE",
        ),
        ("app/own.py", f"{header}\nprint()", "Apache-2.0", "header", "app/own.py"),
        (
            "app/tag.c",
            "// SPDX-License-Identifier: GPL-2.0",
            "GPL-2.0",
            "header",
            "app/tag.c",
        ),
        ("app/page.txt", text_with_footer, "CC-BY-NC-4.0", "header", "app/page.txt"),
        (
            "app/x/COPYING",
            full_licence_text("GPL-3.0"),
            "GPL-3.0",
            "licence_file",
            "app/x/COPYING",
        ),
        ("app\\x\\y\\z.c", "", "GPL-3.0", "inherited", "app/x/COPYING"),
        ("app/xy/z.c", "", "MIT", "inherited", "app/LICENSE"),
        (
            "app/w/Licence.md",
            "Ask us first.",
            UNRECOGNIZED,
            "licence_file",
            "app/w/Licence.md",
        ),
        ("app/w/z.c", "", UNRECOGNIZED, "inherited", "app/w/Licence.md"),
        (
            "b/LICENSE-2",
            full_licence_text("BSD-2-Clause"),
            "BSD-2-Clause",
            "licence_file",
            "b/LICENSE-2",
        ),
        (
            "c/LICENSE-b",
            full_licence_text("BSD-3-Clause"),
            "BSD-3-Clause",
            "licence_file",
            "c/LICENSE-b",
        ),
        (
            "c/LICENSE-a",
            full_licence_text("BSD-3-Clause"),
            "BSD-3-Clause",
            "licence_file",
            "c/LICENSE-a",
        ),
        *[("c/twice.c", "", "BSD-3-Clause", "inherited", "c/LICENSE-a")] * 2,
        ("apple/z.c", random_text(2, 50), None, "none", None),
        (None, COPYRIGHT_HEADER, PROPRIETARY, "header", None),
        ("", None, None, "none", None),
    ]
    files_df = spark.createDataFrame([(None, *row[:2]) for row in cases], FILES_SCHEMA)
    result_df = scan_licences(with_clashing_columns(files_df))
    expected = [(row[0], *row[2:]) for row in cases]
    assert sorted_rows(
        result_df.select("path", "licence", "origin", "declared_in")
    ) == sorted_rows(expected)


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("A", "use it, use it freely"),
        ("B", "do not use it"),
        ("C", "do not use it"),
    ]
    notices = ["Use it freely, friend", "do NOT use", "unrelated"]

    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text: str) -> dict:
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(n)) * math.log1p(3 / doc_freq.get(term, 1.5))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(left: str, right: str) -> float:
        return round(
            sum(
                x * vectorize(right).get(term, 0) for term, x in vectorize(left).items()
            ),
            6,
        )

    notices_df = spark.createDataFrame(
        [(text, [text]) for text in notices], ["key", "notices"]
    )
    assert dict(match_notices(notices_df, templates, 0.1).collect()) == {
        notice: (licence, cosine_similarity(notice, text))
        for notice, (licence, text) in zip(notices[:2], templates)
    }


def test_root_licence_propagates_through_skewed_tree_without_python_udfs(
    spark, monkeypatch
):
    plans = []

    def record_plan_and_stage(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df)

    monkeypatch.setattr(licences, "stage", record_plan_and_stage)
    files_df = spark.range(6000).select(
        col("id").alias("doc_id"),
        expr("if(id = 0, 'LICENSE', concat(if(id % 3 = 0, 0, id), '/', id))").alias(
            "path"
        ),
        expr("if(id % 2 = 0, 'Released under the MIT License.', '')").alias("text"),
    )
    counts_df = (
        record_plan_and_stage(scan_licences(files_df))
        .groupBy("licence", "origin")
        .count()
    )
    expected = [
        ("MIT", "header", 2999),
        ("MIT", "inherited", 3000),
        ("MIT", "licence_file", 1),
    ]
    assert sorted_rows(counts_df) == expected
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize(
    "rows, templates", [([], TEMPLATES), ([(1, "a", "MIT License")], [])]
)
def test_empty_inputs(spark, rows, templates):
    result_df = scan_licences(spark.createDataFrame(rows, FILES_SCHEMA), templates)
    assert [row.origin for row in result_df.collect()] == ["none"] * len(rows)
