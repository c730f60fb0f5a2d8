"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def child(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so the catalog and later runs resolve it the same way."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def _list_status(spark: SparkSession, parent: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, parent)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def list_folder_names(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted folder names in ``parent``, or an empty list if it doesn't exist."""
    return sorted(
        entry.getPath().getName()
        for entry in _list_status(spark, parent)
        if entry.isDirectory()
    )


def list_file_names(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted file names in ``parent``, or an empty list if it doesn't exist."""
    return sorted(
        entry.getPath().getName()
        for entry in _list_status(spark, parent)
        if entry.isFile()
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Raise ``FileExistsError`` if ``new_path`` exists or the rename fails."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(new_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique folder under ``parent``. Only that folder is deleted when the application exits."""
    path = child(parent, f"{prefix}-{uuid4().hex}")
    make_folder(spark, path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    create_file(spark, path, text.encode())
