"""File operations for jobs, using whichever Hadoop file system Spark resolves for a path."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on HDFS, an object store or a local disk. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str) -> bool:
        """Return whether a file or folder exists."""
        return self._files.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """List the names of the entries in a subfolder."""
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(name))
        ]

    def make(self, name: str) -> None:
        """Create a subfolder and its parents."""
        self._files.mkdirs(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._child(name))) as file:
            return file.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file and any missing parent folders."""
        with closing(self._files.create(self._child(name), False)) as file:
            file.write(text.encode())

    def rename_if_absent(self, name: str, new_name: str) -> bool:
        """Rename a subfolder unless the destination already exists. Return whether it was renamed."""
        if self.exists(new_name):
            return False
        self._rename(name, new_name)
        # If the destination was created concurrently, the rename moves the source inside it.
        if lost_race := self.exists(f"{new_name}/{name}"):
            self._rename(f"{new_name}/{name}", name)
        return not lost_race

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield the path of a new, uniquely named subfolder and delete it when the context exits."""
        name = f"temporary-{uuid4().hex}"
        self.make(name)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._child(name), True)

    def subfolder_until_exit(self) -> str:
        """Return the path of a new, uniquely named subfolder that is deleted when the application exits."""
        name = f"temporary-{uuid4().hex}"
        self.make(name)
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def _rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _child(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")
