"""Hadoop FileSystem helpers for folder listings and small marker files."""

import json
import posixpath
import uuid

from pyspark.sql import SparkSession

from careroll.errors import RegistryError

HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, HADOOP_PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list each file's name, size and modification time, for change detection."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fingerprints = []
    iterator = fs.listFiles(hadoop_path, True)
    while iterator.hasNext():
        file = iterator.next()
        fingerprints.append(
            f"{file.getPath().getName()} {file.getLen()} {file.getModificationTime()}"
        )
    return sorted(fingerprints)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, source = _get_fs_and_path(spark, path)
    _, target = _get_fs_and_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise RegistryError(
            f"Could not create {new_path}; is another run using the same folder?"
        )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON marker, or return ``None`` if it does not exist."""
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


def write_marker(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically write a JSON completion marker by renaming a temporary file."""
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def make_new_folder(spark: SparkSession, folder: str) -> str:
    """Create a job's output folder and return its qualified path. Fails if it is not empty."""
    if list_names(spark, folder):
        raise RegistryError(f"Will not write to {folder}: it is not empty")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named folder that is deleted when the Spark application exits."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
