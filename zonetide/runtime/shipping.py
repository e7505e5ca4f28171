"""Distribute this package to executors so that their Python workers can import it."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from zonetide.runtime import files
from zonetide.runtime.scratch import new_scratch_path

_ARCHIVE_NAME = "zonetide-workers.zip"


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to all current and future executors, once per application.

    Does nothing if the package was imported from an archive, as with `--py-files`, since the
    executors already have it.
    """
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = new_scratch_path(spark, "code")
    files.make_temporary_folder(spark, folder)
    files.write_bytes(spark, f"{folder}/{_ARCHIVE_NAME}", buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, f"{folder}/{_ARCHIVE_NAME}"))
