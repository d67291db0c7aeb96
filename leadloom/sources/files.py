"""File utilities for any storage Spark can read. They use Hadoop's FileSystem API, as PySpark has no equivalent."""

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path that may be relative or lack a scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_dirs(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, directory)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a small new file. Fails if the file already exists."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def move_into(spark: SparkSession, path: str, target_dir: str) -> None:
    """Move a file or directory into `target_dir` on the same file system."""
    make_dirs(spark, target_dir)
    (fs, source), (_, target) = _locate(spark, path), _locate(
        spark, f"{target_dir}/{base_name(path)}"
    )
    if not fs.rename(source, target):
        raise OSError(f"Could not move {path} into {target_dir}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists. Errors other than a missing path propagate."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def contains_only_matching(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether `directory` is missing, or is a directory whose entries all match a glob pattern."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.isDirectory(hadoop_path):
        return not fs.exists(hadoop_path)
    _, glob_path = _locate(spark, f"{without_patterns(directory)}/{pattern}")
    return len(fs.globStatus(glob_path) or ()) == len(fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def delete_working_dir(spark: SparkSession, directory: str) -> None:
    """Recursively delete a working directory. Use only on directories that the caller wrote during this run."""
    fs, hadoop_path = _locate(spark, directory)
    fs.delete(hadoop_path, True)


def get_partition_columns(spark: SparkSession, directory: str) -> list[str]:
    """Infer partition columns from Hive-style subdirectories such as `platform=web`, outermost first."""
    fs, glob_path = _locate(spark, f"{without_patterns(directory)}/*=*")
    statuses = fs.globStatus(glob_path)
    if not statuses or not statuses[0].isDirectory():
        return []
    partition_dir = statuses[0].getPath().toString()
    return [
        base_name(partition_dir).partition("=")[0],
        *get_partition_columns(spark, partition_dir),
    ]


def find_subdirs_with_file(
    spark: SparkSession, directory: str, file_name: str
) -> set[str]:
    """Return the names of the immediate subdirectories that contain `file_name`."""
    fs, glob_path = _locate(spark, f"{without_patterns(directory)}/*/{file_name}")
    return {
        path.split("/")[-2]
        for path in _statuses_to_paths(spark, fs.globStatus(glob_path))
    }


def list_input_files(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the input files of `df`, including empty ones, as a DataFrame with a `file` column, and their count.

    Paths use the `_metadata.file_path` format. They come from Spark's existing file listing and never leave the JVM.
    """
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    paths = _java_class(spark, "scala.Predef").genericWrapArray(input_files).toSeq()
    dataset = spark._jsparkSession.createDataset(
        paths, _java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    )
    file_col = F.regexp_replace("value", "^([^:/]+):///", "$1:/").alias("file")
    return DataFrame(dataset.toDF(), spark).select(file_col), len(input_files)


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rsplit("/", 1)[-1]


def without_patterns(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _java_class(spark: SparkSession, name: str) -> JavaObject:
    return getattr(spark._jvm, name)


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _statuses_to_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    return _java_array_to_strings(
        spark, _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    )


def _java_array_to_strings(spark: SparkSession, array: JavaObject) -> list[str]:
    """Convert a Java array to strings, fetching them in one Py4J call instead of two per element."""
    joined = _java_class(spark, "scala.Predef").genericWrapArray(array).mkString("\0")
    return joined.split("\0") if joined else []
