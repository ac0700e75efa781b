"""File operations using the Hadoop FileSystem API, to support any path that Spark can read."""

import re
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Entry:
    """A file or folder in a directory listing."""

    name: str
    path: str
    size: int
    modified_ms: int


class FileSystem:
    """Wraps the Hadoop file system of `base_path`. All paths must be on that file system."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(base_path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getLen()

    def entries(self, folder: str) -> list[Entry]:
        """List a folder's entries sorted by name, excluding those that Spark treats as hidden.

        A missing folder returns an empty list, and a file path returns that file's entry.
        """
        if not self.exists(folder):
            return []
        entries = []
        for status in self._fs.listStatus(self._path(folder)):
            path = status.getPath().toString()
            name = path.rpartition("/")[2]
            if not name.startswith(("_", ".")):
                entries.append(
                    Entry(name, path, status.getLen(), status.getModificationTime())
                )
        return sorted(entries, key=lambda entry: entry.name)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raises FileExistsError if the target exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            error_type = FileExistsError if self.exists(target) else OSError
            raise error_type(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self.move(temp_path, path)
        except FileExistsError:
            self.discard(temp_path)
            raise

    def discard(self, path: str) -> None:
        """Recursively delete a path. Use only for paths that the caller created in this run."""
        self._fs.delete(self._path(path), True)

    def discard_at_exit(self, path: str) -> None:
        """Like `discard`, but defer the deletion until the application exits."""
        self._fs.deleteOnExit(self._path(path))


def stored_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's input files."""
    paths = map(unquote, rows.inputFiles())
    return sum(FileSystem(rows.sparkSession, path).size(path) for path in paths)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
