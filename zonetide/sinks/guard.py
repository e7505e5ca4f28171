"""Guard against overwriting unrelated files when an output path is mistyped."""

import re

from pyspark.sql import SparkSession

from zonetide.runtime import files

# Part files, partition folders, and the metadata and staging files left by Spark's committers.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|\w+=.*|_.*|\..*\.crc|\.spark-staging-.*")


def check_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise `FileExistsError` if `folder` contains anything other than previous Spark output."""
    names = files.list_names(spark, folder)
    unexpected_names = [
        name for name in names if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"Not replacing {folder}: {unexpected_names[0]} is no earlier output"
        )
