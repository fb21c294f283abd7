"""File system operations that PySpark lacks, implemented with the Hadoop FileSystem API."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, fetched from the JVM in a single transfer."""
    filesystem, hadoop_path = resolve_path(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.globStatus(hadoop_path)
    )
    if paths is None:
        return []
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").splitlines()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def rename(spark: SparkSession, own_path: str, new_path: str) -> None:
    """Move a file or directory written by the current run to its final path."""
    filesystem, hadoop_path = resolve_path(spark, own_path)
    if not filesystem.rename(hadoop_path, resolve_path(spark, new_path)[1]):
        raise OSError(f"could not rename {own_path} to {new_path}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by the current run."""
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.delete(hadoop_path, True)
