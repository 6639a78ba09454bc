"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work with any URI scheme the cluster supports.
"""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Matches the glob metacharacters that Spark's readers interpret in paths.
WILDCARD_PATTERN = r"[\\*?\[\]{}]"

# Zstandard halves the size of hex keys, which Snappy does not compress. Small row groups let a
# scan split a large file into small tasks.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
}


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file, failing if it exists. The file is empty, so it appears atomically."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory, failing if the target exists. Atomic on HDFS and local file systems."""
    fs, source_path = resolve_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _get_hadoop_path_class(spark)(target)
    ):
        raise OSError(f"cannot move {source} to {target}")


def rename_part_files(
    spark: SparkSession, output_dir: str, targets: Mapping[str, str]
) -> None:
    """Move each listed subdirectory's single part file to its target, whose parent must exist."""
    fs, parent = resolve_path(spark, output_dir)
    path_class = _get_hadoop_path_class(spark)
    for subdir, target in targets.items():
        (part_file,) = fs.listStatus(path_class(parent, subdir))
        if not fs.rename(part_file.getPath(), path_class(target)):
            raise OSError(f"cannot move the file in {output_dir}/{subdir} to {target}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(WILDCARD_PATTERN, r"\\\g<0>", path)


def _get_hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")
