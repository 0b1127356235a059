"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

VERSION_COLUMN = "write_no"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the relative paths under `parent` that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{parent}/{pattern}")
    matches = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    # Concatenate the paths in the JVM, since a Py4J round trip costs more than listing an entry.
    listing = (
        getattr(spark._jvm, "scala.collection.mutable.ArraySeq")
        .make(matches)
        .mkString("\n")
    )
    depth = pattern.count("/") + 1
    return ["/".join(path.split("/")[-depth:]) for path in listing.split("\n") if path]


def list_versions(spark: SparkSession, parent: str) -> list[int]:
    """Return the version numbers under `parent` in descending order. See `format_version_dir`."""
    dir_names = glob_paths(spark, parent, f"{VERSION_COLUMN}=*")
    return sorted((int(name.partition("=")[2]) for name in dir_names), reverse=True)


def format_version_dir(number: int) -> str:
    """Return a Hive-style partition directory name, so one scan can read multiple versions."""
    return f"{VERSION_COLUMN}={number:06d}"


def get_next_version(spark: SparkSession, parent: str) -> int:
    """Return the next unused version number under `parent`, accounting for uncommitted writes."""
    return max(list_versions(spark, parent), default=0) + 1


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = resolve_hadoop_path(spark, f"{path}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"Could not create {path}")
