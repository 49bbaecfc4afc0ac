"""Binary file I/O on shared storage. Spark lists the files and tasks stream them through Arrow."""

import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

BUFFER_BYTES = 2**20


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path (not percent-encoded) to an Arrow filesystem and path."""
    scheme, _, rest = path.partition(":")
    authority, _, relative_path = rest.removeprefix("//").partition("/")
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return fs, f"{root.rstrip('/')}/{relative_path}"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file`` and ``length`` of all non-empty files at a path, directory or glob."""
    return (
        spark.read.format("binaryFile").load(path).selectExpr("path AS file", "length")
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file returned by ``list_files`` for random-access reads."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def task_output_path(output_dir: str, suffix: str) -> str:
    """Return the current task's output path, which is stable across task attempts."""
    return f"{output_dir}/part-{TaskContext.get().partitionId():06d}{suffix}"


def write_file_atomic(path: str, chunks: Iterable[bytes]) -> int:
    """Write a file atomically and return its size in bytes.

    A failed attempt leaves only a temporary file, which readers skip due to its leading underscore.
    """
    fs, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        size = sum(map(stream.write, chunks))
    fs.move(temp_path, fs_path)
    return size
