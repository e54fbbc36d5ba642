"""Parquet tables at fixed paths, readable by any client.

The base files from a table's last overwrite are stored in `<root>/<table>`, with a subfolder for
each part appended since. Writes are staged in `<root>/_work/<table>` and committed by rename once
complete, after moving out any superseded data. As a result, a failed write leaves the table
unchanged, a job can read the table it overwrites, and appending a part is idempotent.

Each table requires a single writer at a time and a file system with atomic directory renames.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.file_system import FileSystem
from reelmill.runtime import make_scratch_path

CHUNK_ROWS = 1_000_000

_PART_NAME_PATTERN = re.compile("(?!all$)[a-z0-9-]+")
# Prefixes of empty marker files that identify the write that created a folder and the table's last `replace`.
_WRITE_MARK, _ORIGIN_MARK = "_write-", "_origin-"


class Table:
    """A table in a `Warehouse`, with at most `chunk_rows` rows per file."""

    def __init__(
        self, spark: SparkSession, root: str, name: str, chunk_rows: int = CHUNK_ROWS
    ):
        self.spark = spark
        self.name = name
        self.path = f"{root}/{name}"
        self.chunk_rows = chunk_rows
        self._work = f"{root}/_work/{name}"
        self._files = FileSystem(spark, root)
        self._own_writes: dict[str, StructType] = {}

    def replace(self, df: DataFrame) -> "Table":
        """Overwrite the table with `df`."""
        return self._install(self._write(df), _ORIGIN_MARK + uuid.uuid4().hex)

    def compact(self, df: DataFrame) -> "Table":
        """Overwrite the table with `df`, which must cover all existing parts, and record them as compacted."""
        staging_path = self._write(df)
        origin = self._origin()
        for part in self.parts():
            self._files.touch(f"{self._work}/{origin}/{part}")
        return self._install(staging_path, origin)

    def append(self, part: str, df: DataFrame) -> "Table":
        """Append `df` as a named part. Reusing a name overwrites that part, or writes nothing if it was compacted."""
        if not _PART_NAME_PATTERN.fullmatch(part):
            raise ValueError(
                f"The part name {part!r} is reserved, or has characters other than a-z, 0-9 and -"
            )
        if self.has_part(part) and not self._files.exists(f"{self.path}/{part}"):
            # A stream must evaluate the batch to commit its state, even if the output is discarded.
            df.write.format("noop").mode("append").save()
        else:
            self._swap(self._write(df), f"{self.path}/{part}")
        return self

    def exists(self) -> bool:
        return any(self._folders())

    def read(self) -> DataFrame:
        """Read the current table contents. The DataFrame is valid until the table is replaced or compacted."""
        base_paths, part_paths = self._folders()
        if not base_paths and not part_paths:
            raise FileNotFoundError(
                f"No complete write of table {self.name} in {self.path}"
            )
        return self._read(base_paths + part_paths)

    def read_apart(self) -> tuple[DataFrame | None, DataFrame | None]:
        """Return the base rows and the appended rows separately. Either is None if it has not been written."""
        return tuple(
            self._read(folders) if folders else None for folders in self._folders()
        )

    def parts(self) -> set[str]:
        """Return the names of the parts appended since the last overwrite or compaction."""
        return set(filter(_PART_NAME_PATTERN.fullmatch, self._names()))

    def has_part(self, part: str) -> bool:
        """Return whether `part` has been appended since the last `replace`, even if it was later compacted."""
        self._finish_install()
        origins = (
            name
            for name in self._files.names(self._work)
            if name.startswith(_ORIGIN_MARK)
        )
        compacted_origins = [
            origin
            for origin in origins
            if self._files.exists(f"{self._work}/{origin}/{part}")
        ]
        return (
            self._files.exists(f"{self.path}/{part}")
            or bool(compacted_origins)
            and self._origin() in compacted_origins
        )

    def superseded_folders(self) -> list[str]:
        """List the folders of superseded writes, which a retention policy can expire."""
        return [
            f"{self._work}/superseded/{name}"
            for name in self._files.names(f"{self._work}/superseded")
        ]

    def expire(self) -> list[str]:
        """Delete the superseded folders written by this instance and return their paths. Keep those of other runs."""
        expired = list(filter(self._is_own, self.superseded_folders()))
        for folder in expired:
            self._files.delete(folder)
        return expired

    def _write(self, df: DataFrame) -> str:
        write_id = uuid.uuid4().hex
        staging_path = f"{self._work}/unfinished/{write_id}"
        df.write.option("maxRecordsPerFile", self.chunk_rows).parquet(staging_path)
        self._files.touch(f"{staging_path}/{_WRITE_MARK}{write_id}")
        self._own_writes[_WRITE_MARK + write_id] = df.schema
        return staging_path

    def _install(self, staging_path: str, origin: str) -> "Table":
        self._files.touch(f"{staging_path}/{origin}")
        self._finish_install()
        self._swap(staging_path, f"{self._work}/incoming")
        self._set_aside(self.path)
        self._finish_install()
        return self

    def _finish_install(self) -> None:
        """Run the second of a commit's two renames if pending, so an interrupted commit recovers on next access."""
        if self._files.exists(f"{self._work}/incoming") and not self._files.exists(
            self.path
        ):
            self._files.rename(f"{self._work}/incoming", self.path)

    def _swap(self, staging_path: str, target_path: str) -> None:
        self._set_aside(target_path)
        self._files.rename(staging_path, target_path)

    def _set_aside(self, path: str) -> None:
        if self._files.exists(path):
            self._files.rename(path, f"{self._work}/superseded/{uuid.uuid4().hex}")

    def _names(self) -> list[str]:
        self._finish_install()
        return self._files.names(self.path)

    def _origin(self) -> str:
        return next(
            (name for name in self._names() if name.startswith(_ORIGIN_MARK)),
            _ORIGIN_MARK + "none",
        )

    def _folders(self) -> tuple[list[str], list[str]]:
        names = self._names()
        base_paths = [self.path for name in names if name.startswith(_WRITE_MARK)]
        return base_paths, [
            f"{self.path}/{name}"
            for name in names
            if _PART_NAME_PATTERN.fullmatch(name)
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        cached_schema = next(
            filter(None, map(self._own_writes.get, self._files.names(folders[0]))), None
        )
        return (
            self.spark.read
            if cached_schema is None
            else self.spark.read.schema(cached_schema)
        ).parquet(*folders)

    def _is_own(self, folder: str) -> bool:
        names = self._files.names(folder)
        part_paths = (
            f"{folder}/{name}" for name in names if _PART_NAME_PATTERN.fullmatch(name)
        )
        return not self._own_writes.keys().isdisjoint(names) and all(
            map(self._is_own, part_paths)
        )


class Warehouse:
    """A collection of tables stored under `root`.

    `root` defaults to a new scratch path in the cluster's shared folder, which is useful for trial runs.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, chunk_rows: int = CHUNK_ROWS
    ):
        self.spark = spark
        self.root = (root or make_scratch_path(spark, "warehouse")).rstrip("/")
        self.chunk_rows = chunk_rows
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        return self._tables.setdefault(
            name, Table(self.spark, self.root, name, self.chunk_rows)
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        return self.table(name).replace(df).read()
