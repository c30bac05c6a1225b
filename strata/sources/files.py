"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def paths_overlap(spark: SparkSession, first_path: str, second_path: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    outer, inner = sorted(
        qualify_path(spark, path).rstrip("/") + "/"
        for path in (first_path, second_path)
    )
    return inner.startswith(outer)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_children(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Return sorted entry names starting with ``prefix``, or ``[]`` if the directory is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def list_empty_files(spark: SparkSession, path: str) -> list[str]:
    """Return the names of zero-byte files at ``path``, excluding marker and hidden files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    empty_statuses = [
        status for status in fs.listStatus(hadoop_path) if status.getLen() == 0
    ]
    names = (status.getPath().getName() for status in empty_statuses if status.isFile())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory tree."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. This is atomic, even on object stores."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move_data_files(spark: SparkSession, source: str, target: str, depth: int) -> None:
    """Move part files ``depth`` levels below ``source`` to ``target``, keeping the partition layout.

    Each file is moved with a single rename, so a retry moves only the remaining files.
    """
    fs, source_root = _get_fs_and_path(spark, source)

    def move_recursively(source_dir, target_dir, remaining_depth: int) -> None:
        for status in fs.listStatus(source_dir):
            path = status.getPath()
            target_path = spark._jvm.org.apache.hadoop.fs.Path(
                target_dir, path.getName()
            )
            if remaining_depth and "=" in path.getName():
                fs.mkdirs(target_path)
                move_recursively(path, target_path, remaining_depth - 1)
            elif not remaining_depth and path.getName().startswith("part-"):
                if not fs.rename(path, target_path):
                    raise OSError(f"cannot move {path} to {target_path}")

    if fs.exists(source_root):
        move_recursively(source_root, _get_fs_and_path(spark, target)[1], depth)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


class OwnedFolder:
    """A directory created by this process. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if exists(spark, path):
            raise FileExistsError(f"{path} exists already: is another writer at work?")
        make_folder(spark, path)
        self._spark = spark
        self.path = path

    def discard(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
