"""Hadoop FileSystem utilities for operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_TEMPORARY_FOLDERS: set[str] = set()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. Other errors, such as permission denied, are raised."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder or its partitions contain a file Spark would read. Stops at the first match."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path) if fs.exists(hadoop_path) else None
    while entries is not None and entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if not name.startswith(("_", ".")) and (
            entry.isFile() or has_data(spark, f"{folder}/{name}")
        ):
            return True
    return False


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker directory if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def try_acquire_lock(spark: SparkSession, path: str, note: str) -> bool:
    """Acquire the lock at ``path`` if it is free and store ``note`` in it. Exactly one concurrent caller succeeds.

    The note is written to a staging directory, which is then renamed to ``path``. On HDFS and POSIX file systems the
    rename is atomic and never replaces a non-empty directory, whereas a plain file could be overwritten or read while
    partially written.
    """
    token = uuid4().hex
    staging_dir = f"{path.rpartition('/')[0]}/_draft-{token}"
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{staging_dir}/{token}")
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(note.encode())
    finally:
        stream.close()
    fs.rename(hadoop_path.getParent(), _resolve_hadoop_path(spark, path)[1])
    if not (owner := _get_lock_owner(spark, path)):
        raise OSError(f"cannot rename {staging_dir} to {path}")
    return owner == token


def read_lock_note(spark: SparkSession, path: str) -> str:
    """Return the note stored when the lock was acquired."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{path}/{_get_lock_owner(spark, path)}"
    )
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def _get_lock_owner(spark: SparkSession, path: str) -> str | None:
    tokens = [
        name for name in list_names(spark, path) if not name.startswith(("_", "."))
    ]
    if len(tokens) > 1:
        raise OSError(
            f"{path} was claimed twice: this file system renames folders piecemeal, so allow one writer only"
        )
    return tokens[0] if tokens else None


def create_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a new folder under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{name}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _TEMPORARY_FOLDERS.add(path)
    return path


def remove_temporary(spark: SparkSession, path: str) -> None:
    """Delete a folder before exit. It must be a direct child of one created by :func:`create_temporary_folder`."""
    if path.rpartition("/")[0] not in _TEMPORARY_FOLDERS or path.endswith(("/", ".")):
        raise ValueError(f"{path} is not in a temporary folder of this application")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
