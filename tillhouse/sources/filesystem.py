"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can read and write.
"""

import os
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

_LINES_PER_WRITE = 5_000
_HIDDEN_PREFIXES = ("_", ".")


class FileEntry(NamedTuple):
    path: str
    size_bytes: int
    mtime_micros: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers would treat the file as metadata and skip it."""
        return self.path.rpartition("/")[2].startswith(_HIDDEN_PREFIXES)


class Folder:
    """A folder that may not exist yet. ``location`` is fully qualified, including the scheme.

    Paths passed to and returned by its methods are relative to the folder.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(location)
        self._filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._filesystem.makeQualified(path).toString().rstrip("/")

    @property
    def mounted_path(self) -> str | None:
        """The folder's local file system path, if it has one."""
        return (
            self.location.removeprefix("file:")
            if self.location.startswith("file:")
            else None
        )

    @property
    def uri(self) -> str:
        """The location as a percent-encoded URI."""
        return self._path("").toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._filesystem.exists(self._path(name))

    def create(self) -> None:
        self._filesystem.mkdirs(self._path(""))

    def size_bytes(self) -> int:
        return self._filesystem.getContentSummary(self._path("")).getLength()

    def files(
        self, subfolder: str = "", recursive: bool = False
    ) -> Iterator[FileEntry]:
        """Yield each file, including the empty and hidden files that Spark skips."""
        for entry, is_folder in self._children(subfolder):
            if not is_folder:
                yield entry
            elif recursive:
                yield from self.files(entry.path, recursive)

    def hidden_files(self) -> Iterator[FileEntry]:
        """Yield only hidden files, which is much faster than listing a large folder in full."""
        return (
            entry
            for entry, is_folder in self._children("", only_hidden=True)
            if not is_folder
        )

    def subfolders(self, subfolder: str = "") -> list[str]:
        return [
            entry.path for entry, is_folder in self._children(subfolder) if is_folder
        ]

    def with_exact_time(self, entry: FileEntry) -> FileEntry:
        """Return the entry with a microsecond mtime if local. Hadoop only reports milliseconds."""
        if self.mounted_path is None:
            return entry
        mtime_nanos = os.stat(f"{self.mounted_path}/{entry.path}").st_mtime_ns
        return entry._replace(mtime_micros=mtime_nanos // 1000)

    def read_lines(self, name: str) -> list[str]:
        """Return the lines of a small UTF-8 file, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        stream = self._filesystem.open(self._path(name))
        try:
            return stream.readAllBytes().decode().splitlines()
        finally:
            stream.close()

    def write_lines(self, name: str, lines: Iterable[str]) -> None:
        """Stream lines into one UTF-8 file."""
        stream = self._filesystem.create(self._path(name), True)
        try:
            for chunk in batched(lines, _LINES_PER_WRITE):
                stream.write(bytearray("".join(f"{line}\n" for line in chunk), "utf-8"))
        finally:
            stream.close()

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")

    def _children(
        self, subfolder: str, only_hidden: bool = False
    ) -> Iterator[tuple[FileEntry, bool]]:
        """Yield ``(entry, is_folder)`` for each direct child."""
        prefix = f"{subfolder}/" if subfolder else ""
        if self.mounted_path is not None:
            # List through the operating system to avoid several JVM calls per file.
            local_path = f"{self.mounted_path}/{subfolder}"
            for child in os.scandir(local_path) if os.path.isdir(local_path) else ():
                matches_filter = not only_hidden or child.name.startswith(
                    _HIDDEN_PREFIXES
                )
                if matches_filter and (child.is_file() or child.is_dir()):
                    status = child.stat()
                    mtime_micros = status.st_mtime_ns // 1000
                    yield FileEntry(
                        prefix + child.name, status.st_size, mtime_micros
                    ), child.is_dir()
        elif self.exists(subfolder):
            for status in self._statuses(subfolder, only_hidden):
                name = status.getPath().getName()
                mtime_micros = status.getModificationTime() * 1000
                yield FileEntry(
                    prefix + name, status.getLen(), mtime_micros
                ), status.isDirectory()

    def _statuses(self, subfolder: str, only_hidden: bool) -> Iterator:
        if only_hidden:
            hidden_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(
                "[_.]*"
            )
            yield from self._filesystem.listStatus(self._path(subfolder), hidden_filter)
            return
        status_iterator = self._filesystem.listStatusIterator(self._path(subfolder))
        while status_iterator.hasNext():
            yield status_iterator.next()


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")
        if self.exists():
            raise FileExistsError(self.location)
        self.create()
        self._filesystem.deleteOnExit(self._path(""))

    def remove(self) -> None:
        self._filesystem.delete(self._path(""), True)
        self._filesystem.cancelDeleteOnExit(self._path(""))
