"""A table stored as a directory of plain Parquet files, with one subdirectory per commit.

A write is committed once Spark creates its `_SUCCESS` file. The subdirectory name includes the
table's watermark (`mark`), the position up to which its source has been processed. Data and
progress are therefore committed atomically, failed writes are never read, and replayed writes are
skipped. A table supports only one writer at a time.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from martwright.operators.joins import union_all
from martwright.storage.folders import PARQUET_OPTIONS, Folder
from martwright.storage.progress import INITIAL_WATERMARK

CREATE = "create"
APPEND = "append"
REPLACE = "replace"

SUCCESS_MARKER = "_SUCCESS"

# Below this size, shuffling the data is faster than building a Bloom filter.
SIFT_FROM_BYTES = 2 << 20


@dataclass(frozen=True, order=True)
class Commit:
    """A committed subdirectory `<number>-<kind>-<mark>-<attempt>` and its partition values."""

    number: int
    kind: str
    mark: int
    name: str
    parts: frozenset[str]


class Table:
    """A table supporting append and full overwrite, optionally partitioned by one string column."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        split_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.folder = Folder(spark, location)
        self._spark = spark
        self._types = {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(schema)
        }
        self._split_by = [split_by] if split_by else []
        self._sort_by = sort_by
        self._writes = self._find_writes("*")
        self._own_writes: list[Commit] = []

    @property
    def columns(self) -> list[str]:
        """The names of the table's columns."""
        return list(self._types)

    @property
    def mark(self) -> int:
        """The watermark up to which the table's source has been processed."""
        return self._writes[-1].mark if self._writes else INITIAL_WATERMARK

    @property
    def numbers(self) -> range:
        """The range of commit numbers from the oldest retained commit to the latest."""
        retained = [commit.number for commit in self._writes]
        return range(
            min(retained, default=INITIAL_WATERMARK + 1),
            max(retained, default=INITIAL_WATERMARK) + 1,
        )

    @property
    def version(self) -> int:
        """The number of the last append not known to be empty. Consumers use it as a watermark."""
        appends = [
            c
            for c in self._writes
            if c.kind == APPEND and (c.parts or not self._split_by)
        ]
        return appends[-1].number if appends else INITIAL_WATERMARK

    def version_at(self, mark: int) -> int:
        """Return the number of the latest commit whose watermark is at most `mark`."""
        return max(
            (c.number for c in self._writes if c.mark <= mark),
            default=INITIAL_WATERMARK,
        )

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table, optionally excluding rows appended after version `through`."""
        last_overwrite = [commit for commit in self._writes if commit.kind == REPLACE][
            -1:
        ]
        return self._scan(
            last_overwrite
            + self._appends(
                last_overwrite[0].number if last_overwrite else INITIAL_WATERMARK,
                through,
            )
        )

    def appended(self, after: int, through: int | None = None) -> DataFrame:
        """Return rows appended between versions `after` (exclusive) and `through` (inclusive)."""
        return self._scan(self._appends(after, through))

    def is_worth_sifting(self, after: int = INITIAL_WATERMARK) -> bool:
        """Return whether a Bloom filter is cheaper than shuffling the data after that version."""
        commits = [commit for commit in self._writes if commit.number > after]
        sizes = (
            Folder(self._spark, f"{self.folder.location}/{c.name}").size()
            for c in commits
        )
        return any(size >= SIFT_FROM_BYTES for size in accumulate(sizes))

    def create(self) -> None:
        """Create an empty table with its schema if it does not exist."""
        if not self._writes:
            self._commit(self.read(), CREATE, INITIAL_WATERMARK)

    def append(self, df: DataFrame, mark: int | None) -> None:
        """Append rows, unless the watermark has reached `mark`.

        If `mark` is None, append without advancing the watermark.
        """
        if mark is None or mark > self.mark:
            self._commit(df, APPEND, mark or self.mark)

    def replace(self, df: DataFrame, mark: int = INITIAL_WATERMARK) -> None:
        """Overwrite the table atomically. Readers see the old rows until the commit completes."""
        self._commit(df, REPLACE, mark)

    def folders_before(self, version: int) -> list[str]:
        """Return the locations of all writes before `version`, including uncommitted ones."""
        names = [
            name
            for name in self.folder.find("[0-9]*")
            if int(name.split("-")[0]) < version
        ]
        return [f"{self.folder.location}/{name}" for name in names]

    def superseded(self, keep: int = 1) -> list[str]:
        """Return the locations of the writes that precede the latest `keep` overwrites."""
        retained = [commit.number for commit in self._writes if commit.kind == REPLACE][
            -keep:
        ]
        return self.folders_before(retained[0]) if len(retained) == keep else []

    def remove_own(self, locations: Iterable[str]) -> list[str]:
        """Delete the given directories that this instance wrote and return the rest."""
        remaining = list(locations)
        for commit in list(self._own_writes):
            if (location := f"{self.folder.location}/{commit.name}") in remaining:
                self.folder.remove(commit.name)
                self._writes.remove(commit)
                self._own_writes.remove(commit)
                remaining.remove(location)
        return remaining

    def _appends(self, after: int, through: int | None) -> list[Commit]:
        versions = range(
            after + 1, self.numbers.stop if through is None else through + 1
        )
        return [c for c in self._writes if c.kind == APPEND and c.number in versions]

    def _commit(self, df: DataFrame, kind: str, mark: int) -> None:
        name = f"{self.numbers.stop:08d}-{kind}-{mark}-{uuid.uuid4().hex[:8]}"
        df = df.selectExpr(
            *[f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self._types.items()]
        )
        if self._sort_by:
            df = df.sortWithinPartitions(*self._split_by, *self._sort_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.options(**PARQUET_OPTIONS)
        writer.partitionBy(*self._split_by).parquet(f"{self.folder.location}/{name}")
        [commit] = self._find_writes(name)
        self._writes.append(commit)
        self._own_writes.append(commit)

    def _find_writes(self, pattern: str) -> list[Commit]:
        entries_by_dir = defaultdict(set)
        for path in self.folder.find(f"{pattern}/{{{SUCCESS_MARKER},*=*}}"):
            name, entry = path.split("/")
            entries_by_dir[name].add(entry.rpartition("=")[2])
        commits = []
        for name, entries in entries_by_dir.items():
            if SUCCESS_MARKER in entries:
                number, kind, watermark, _ = name.split("-")
                partition_values = frozenset(entries - {SUCCESS_MARKER})
                commits.append(
                    Commit(int(number), kind, int(watermark), name, partition_values)
                )
        return sorted(commits)

    def _scan(self, commits: list[Commit]) -> DataFrame:
        """Read commits with one scan per partition value, so the planner knows the size of each."""
        if not self._split_by:
            return self._files([commit.name for commit in commits])
        [partition_col] = self._split_by
        scans = [
            self._files(
                [
                    f"{c.name}/{partition_col}={value}"
                    for c in commits
                    if value in c.parts
                ]
            ).withColumn(partition_col, lit(value))
            for value in sorted(set().union(*(commit.parts for commit in commits)))
        ]
        return union_all(*scans) if scans else self._files([])

    def _files(self, subdirs: list[str]) -> DataFrame:
        if not subdirs:
            # LIMIT 0 marks the relation as empty, so the optimizer prunes joins and unions with it.
            nulls = ", ".join(
                f"CAST(NULL AS {dtype}) AS {c}" for c, dtype in self._types.items()
            )
            return self._spark.sql(f"SELECT {nulls} LIMIT 0")
        schema = ", ".join(f"{name} {dtype}" for name, dtype in self._types.items())
        locations = [f"{self.folder.location}/{name}" for name in subdirs]
        return self._spark.read.schema(schema).parquet(*locations)
