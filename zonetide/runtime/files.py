"""File utilities for any Hadoop-compatible filesystem: HDFS, object stores and local disks."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

FILE_URIS_PER_TASK = 5000


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under `folder`, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths directly under `folder` whose names match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return [
        status.getPath().toString()
        for status in fs.listStatus(hadoop_path, glob_filter)
    ]


def list_file_uris(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Return a DataFrame in `spark` with the URI (`address`) of each input file of `df`.

    Includes empty files. Unlike `DataFrame.inputFiles`, this doesn't fetch the URIs into Python
    one by one.
    """
    uris = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toIndexedSeq()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    n_tasks = uris.size() // FILE_URIS_PER_TASK + 1
    rdd = spark._jsc.sc().parallelize(uris, n_tasks, encoder.clsTag())
    return DataFrame(
        spark._jsparkSession.createDataset(rdd, encoder).toDF(), spark
    ).toDF("address")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of everything under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating its parent folder if needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating its parent folder if needed."""
    write_bytes(spark, path, text.encode())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within the same filesystem."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
