"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can write to."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def holds(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_name = f".draft-{uuid4().hex}"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if the target already exists."""
        if self.holds(target) or not self._system.rename(
            self._child(source), self._child(target)
        ):
            raise FileExistsError(f"cannot create {self._child(target).toString()}")

    def create(self, temporary: bool = False) -> None:
        """Create the folder, failing if it exists. A temporary folder is deleted when the application exits."""
        if self._system.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        if temporary:
            self._system.deleteOnExit(self._path)

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a randomly named subfolder, yield its name, and delete it when the block exits."""
        name = uuid4().hex
        self._system.mkdirs(self._child(name))
        try:
            yield name
        finally:
            self._system.delete(self._child(name), True)

    def _child(self, name: str):
        return self._new_path(self._path, name)
