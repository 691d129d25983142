"""Read-only helpers for paths on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def join(folder: str, *segments: str) -> str:
    """Join path segments with slashes, which works for both local paths and URLs."""
    return "/".join([folder.rstrip("/"), *segments])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def file_version(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's modification time and size, or None if the path is not a single file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.isFile(hadoop_path):
        return None
    status = file_system.getFileStatus(hadoop_path)
    return status.getModificationTime(), status.getLen()


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Return a path that a streaming file source accepts: a folder unchanged, or a single file as a glob pattern."""
    if file_version(spark, path) is None:
        return path
    folder, slash, name = path.rpartition("/")
    return f"{folder}{slash}{{{name}}}"
