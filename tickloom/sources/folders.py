"""Folder operations on Spark's configured file system, using the Hadoop FileSystem API."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


class Folder:
    """A folder that may not exist yet. ``folder / name`` returns a subfolder and ``str(folder)`` the qualified path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = _hadoop_class(spark, "Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._fs.mkdirs(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob, or an empty list if the folder does not exist."""
        glob_filter = _hadoop_class(self.spark, "GlobFilter")(pattern)
        entries = self._fs.listStatus(self._path, glob_filter) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def move_to(self, target: "Folder") -> None:
        """Rename the folder. The target's parent must exist and the target itself must not."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    @contextmanager
    def scratch(self) -> Iterator["Folder"]:
        """Yield a temporary subfolder that is hidden from Spark's readers and deleted on exit."""
        temp_folder = self / f"_scratch-{uuid.uuid4().hex}"
        try:
            yield temp_folder
        finally:
            self._fs.delete(temp_folder._path, True)

    def publish(
        self, name: str, write: Callable[[str], None]
    ) -> Callable[[], None] | None:
        """Call ``write`` on a hidden staging folder, then commit it as the subfolder ``name`` with a single rename.

        Readers never see partial output. Return a callback that deletes the published subfolder, or
        ``None`` without writing if an earlier attempt already committed it.
        """
        target = self / name
        if target.exists():
            return None
        with self.scratch() as staging:
            write(str(staging))
            staging.move_to(target)
        return lambda: self._fs.delete(target._path, True)
