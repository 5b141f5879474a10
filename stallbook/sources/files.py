"""Small-file operations on any Hadoop-compatible file system (HDFS, an object store or a local disk)."""

import uuid
from datetime import datetime

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder doesn't exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or folder exists."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def modified_at(spark: SparkSession, path: str) -> datetime | None:
    """Return the modification time of a file or folder in local time, or None if it doesn't exist."""
    file_system, hadoop_path = _locate(spark, path)
    statuses = file_system.globStatus(hadoop_path)
    return (
        datetime.fromtimestamp(statuses[0].getModificationTime() / 1000)
        if statuses
        else None
    )


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _locate(spark, file)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, file: str, content: bytes) -> None:
    """Create a file atomically. Raise FileExistsError if it already exists."""
    temp_file = f"{file}.{uuid.uuid4().hex}.draft"
    file_system, hadoop_path = _locate(spark, temp_file)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_file, file)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    file_system, hadoop_path = _locate(spark, folder)
    file_system.mkdirs(hadoop_path)


def delete_on_exit(spark: SparkSession, folder: str) -> None:
    """Mark a folder created by this run for deletion when the application exits."""
    file_system, hadoop_path = _locate(spark, folder)
    file_system.deleteOnExit(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise FileExistsError if the target already exists."""
    (file_system, source_path), (_, target_path) = _locate(spark, source), _locate(
        spark, target
    )
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise (
            FileExistsError(target)
            if file_system.exists(target_path)
            else OSError(f"Could not move {source} to {target}")
        )
