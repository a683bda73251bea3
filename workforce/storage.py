"""Questions about paths, answered through Hadoop's FileSystem so any scheme works."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when something already exists at ``path``.

    A classic session asks Hadoop's FileSystem, which knows every scheme the
    cluster is configured for. A session without a JVM gateway (Spark Connect)
    asks Arrow's file systems instead.
    """
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return _arrow_exists(path)
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(conf).exists(hadoop_path))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under the folder ``path``, sorted."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        from pyarrow import fs as pafs

        filesystem, inner = _arrow_location(path)
        return sorted(info.base_name for info in filesystem.get_file_info(pafs.FileSelector(inner)))
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return sorted(status.getPath().getName() for status in hadoop_path.getFileSystem(conf).listStatus(hadoop_path))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def publish_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new hidden folder beside ``path``, then give it that name.

    Readers see the whole folder or none, and a failed write leaves ``path`` free for a
    retry. A taken ``path`` is an error. On stores that rename by copying, the move takes
    as long as a copy.
    """
    if path_exists(spark, path):
        raise FileExistsError(f"folder already exists: {path}")
    whole = path.rstrip("/")
    name = whole[whole.rfind("/") + 1 :]
    hidden = f"{whole.removesuffix(name)}.{name}-{uuid.uuid4().hex}"
    try:
        write(hidden)
    except Exception:
        remove_folder(spark, hidden)
        raise
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    filesystem = hadoop_path(hidden).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not filesystem.rename(hadoop_path(hidden), hadoop_path(path)):
        raise OSError(f"could not move {hidden} to {path}")


def arrow_path(path: str) -> str:
    """``path`` in a form that Arrow's file systems take: a URI with ``://``, or a plain local path."""
    return path if "://" in path else path.removeprefix("file:")


def _arrow_location(path: str):
    from pyarrow import fs as pafs

    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), arrow_path(path))


def _arrow_exists(path: str) -> bool:
    from pyarrow import fs as pafs

    filesystem, inner = _arrow_location(path)
    return filesystem.get_file_info(inner).type != pafs.FileType.NotFound
