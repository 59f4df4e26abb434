"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from typing import Any

from pyspark.sql import SparkSession

_created_paths: set[str] = set()


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isFile(hadoop_path)


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    file_system, _ = _locate(spark, path)
    return file_system.getUri().getScheme() == "file"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, path: str, *, until_exit: bool = False) -> None:
    """Create a folder if it doesn't exist. With `until_exit`, a newly created folder is deleted on application exit."""
    file_system, hadoop_path = _locate(spark, path)
    if file_system.exists(hadoop_path):
        return
    file_system.mkdirs(hadoop_path)
    _created_paths.add(path)
    if until_exit:
        file_system.deleteOnExit(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Only its name carries information, so the write is atomic."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.create(hadoop_path, False).close()
    _created_paths.add(path)


def get_or_store_value(spark: SparkSession, folder: str, value: str) -> str:
    """Return the value stored as a marker file in the folder, storing `value` first if there is none."""
    markers = list_names(spark, folder)
    if markers:
        return markers[0]
    make_marker(spark, f"{folder}/{value}")
    return value


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a folder or marker file if this process created it, and return whether it was deleted.

    Pre-existing paths are never deleted, regardless of the caller.
    """
    if path not in _created_paths:
        return False
    file_system, hadoop_path = _locate(spark, path)
    file_system.delete(hadoop_path, True)
    _created_paths.discard(path)
    return True
