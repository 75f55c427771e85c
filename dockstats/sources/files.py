"""File system operations that Spark has no API for, on any Hadoop-compatible storage."""

from collections.abc import Iterator
from functools import cached_property
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


class Location:
    """A file or directory on the file system identified by its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> Iterator[str]:
        """List the names of this directory's immediate children."""
        return (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def parent(self) -> "Location":
        return Location(self.spark, self.path.rpartition("/")[0])

    def glob(self, pattern: str) -> list["Location"]:
        """Return the locations under this directory that match a glob pattern."""
        matches = self._system.globStatus((self / pattern)._path) or []
        return [Location(self.spark, entry.getPath().toString()) for entry in matches]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file, creating parent directories. Fails if the file exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def record_once(self, text: str) -> str:
        """Write `text` only if this file does not exist, and return the file's content."""
        if self.exists():
            return self.read_text()
        temp_file = Location(self.spark, f"{self.path}-{uuid4().hex}")
        temp_file.write_text(text)
        temp_file.move_to(self)
        return text

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class TemporaryFolder(Location):
    """A uniquely named temporary directory, deleted on `discard` or at application exit."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)


def resolve_arrow_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and path for use in Python tasks."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), f"/{path.lstrip('/')}"
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )
