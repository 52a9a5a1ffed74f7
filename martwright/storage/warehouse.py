"""A storage location containing tables, consumer watermarks and a streaming checkpoint."""

from dataclasses import dataclass
from threading import Lock

from pyspark.sql import SparkSession

from martwright.storage.folders import Folder
from martwright.storage.keyed_tables import KeyedTable
from martwright.storage.progress import WatermarkStore
from martwright.storage.scratch import create_scratch_folder
from martwright.storage.tables import Table


@dataclass(frozen=True)
class TableSpec:
    """A table's layer, name, schema and layout. Tables with a key support merges."""

    layer: str
    name: str
    schema: str
    key: tuple[str, ...] = ()
    split_by: str | None = None


class Warehouse:
    """Storage for all jobs, laid out as `<location>/generation-<n>/<layer>/<table>`.

    An instance sees each table as of its first access, plus its own writes. Create a new instance
    to see later commits from other processes.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._resets = Folder(spark, f"{location}/resets")
        self._generation = self._resets.highest_number()
        self._tables: dict[TableSpec, Table | KeyedTable] = {}
        self._bookmarks: dict[str, WatermarkStore] = {}
        self._lock = Lock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch storage that is deleted on application exit."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def __getitem__(self, spec: TableSpec) -> Table | KeyedTable:
        """Return the table for `spec`. A table that was never written reads as empty."""
        with self._lock:
            if spec not in self._tables:
                args = (self.spark, self._locate(spec.layer, spec.name), spec.schema)
                table_cls, layout = (
                    (KeyedTable, spec.key) if spec.key else (Table, spec.split_by)
                )
                self._tables[spec] = table_cls(*args, layout)
            return self._tables[spec]

    def bookmark(self, consumer: str) -> WatermarkStore:
        """Return the watermark store for the named consumer."""
        with self._lock:
            if consumer not in self._bookmarks:
                folder = Folder(self.spark, self._locate("progress", consumer))
                self._bookmarks[consumer] = WatermarkStore(folder)
            return self._bookmarks[consumer]

    def bookmarks(self, group: str) -> list[WatermarkStore]:
        """Return the watermark stores for all consumers named `<group>/<name>`."""
        names = Folder(self.spark, self._locate("progress", group)).find("*")
        return [self.bookmark(f"{group}/{name}") for name in names]

    @property
    def checkpoint_location(self) -> str:
        """The checkpoint directory where the raw ingestion stream tracks processed files."""
        return self._locate("progress", "files")

    def annex(self, name: str) -> "Warehouse":
        """Return a nested warehouse for a job that consumes the feeds independently."""
        return Warehouse(self.spark, self._locate("annexes", name))

    def start_over(self) -> None:
        """Reset all tables and progress atomically by starting a new generation.

        No data is deleted: the previous generation's directory remains until its owner removes it.
        """
        with self._lock:
            self._resets.record_number(self._generation + 1)
            self._generation += 1
            self._tables.clear()
            self._bookmarks.clear()

    def _locate(self, namespace: str, name: str) -> str:
        return f"{self.location}/generation-{self._generation}/{namespace}/{name}"
