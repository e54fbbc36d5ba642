"""File system operations that PySpark does not expose, implemented with the Hadoop FileSystem API."""

import os
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `path`, using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path, or None if the URI scheme is not `file`."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        entries = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else ()
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def count_files(self, folder: str) -> int:
        """Recursively count the files in a folder."""
        return self._system.getContentSummary(self._path(folder)).getFileCount()

    def walk(self, folder: str) -> Iterator[tuple[str, tuple[str, ...], int]]:
        """Recursively yield each file's URI, path components relative to `folder`, and size in bytes."""
        local_path = self.mounted_path(folder)
        if local_path and os.path.isdir(local_path):
            yield from _walk_mounted(local_path)
            return
        pending = [(self._path(folder), ())]
        while pending:
            parent, parts = pending.pop()
            for entry in self._system.listStatus(parent):
                path = entry.getPath()
                if entry.isDirectory():
                    pending.append((path, (*parts, path.getName())))
                else:
                    yield path.toUri().toString(), (
                        *parts,
                        path.getName(),
                    ), entry.getLen()

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def touch(self, path: str) -> None:
        """Create an empty file if the path does not exist."""
        self._system.createNewFile(self._path(path))

    def rename(self, src: str, dst: str) -> None:
        """Move a folder. The destination must not already exist."""
        self._system.mkdirs(self._path(dst).getParent())
        if self.exists(dst) or not self._system.rename(
            self._path(src), self._path(dst)
        ):
            raise OSError(
                f"Could not rename {src} to {dst}; is another job writing there?"
            )

    def delete(self, folder: str) -> None:
        self._system.delete(self._path(folder), True)


def _walk_mounted(
    folder: str, parts: tuple[str, ...] = ()
) -> Iterator[tuple[str, tuple[str, ...], int]]:
    """Walk a local folder like `FileSystem.walk`, avoiding per-file JVM calls and skipping Hadoop checksum files."""
    with os.scandir(folder) as entries:
        for entry in entries:
            if entry.name.startswith(".") and entry.name.endswith(".crc"):
                continue
            if entry.is_dir():
                yield from _walk_mounted(entry.path, (*parts, entry.name))
            elif entry.is_file():
                yield f"file:{quote(os.fsencode(entry.path), safe='/=')}", (
                    *parts,
                    entry.name,
                ), entry.stat().st_size
