"""A merge-on-read table with one row per key, stored as a snapshot table and a change log table.

A merge appends only the changed rows, which also serve as the change feed for the next layer.
Snapshotting runs as a separate job. It makes reads cheaper and does not delete any data.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.operators.changes import (
    INSERT,
    as_inserts,
    is_removal,
    merge_changes,
    row_periods,
    surviving_rows,
)
from martwright.operators.joins import union_all
from martwright.operators.ranges import covering_ranges
from martwright.operators.sieves import build_bloom_filter, split_by_bloom_filter
from martwright.storage.progress import INITIAL_WATERMARK
from martwright.storage.scratch import materialize, scratch_scope
from martwright.storage.tables import Table

CHANGE_SCHEMA = (
    "loaded_at timestamp_ntz, is_update boolean, version bigint, change_action string"
)

# Below this table size, a full scan is faster than computing a batch's key ranges.
SKIP_BY_RANGE_FROM_BYTES = 32 << 20

# Key sets above the limit use range pruning only if the table has enough bytes per lookup key.
SMALL_KEY_SET_LIMIT = 10_000
RANGE_PRUNING_MIN_BYTES_PER_KEY = 4 << 10


class KeyedTable:
    """A snapshot at `<location>` and a change log at `<location>_changes`.

    Both are sorted by the first key column.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str, key: Sequence[str]
    ):
        self.key = list(key)
        self.snapshot = Table(spark, location, schema)
        self.change_rows = Table(
            spark,
            f"{location}_changes",
            f"{schema}, {CHANGE_SCHEMA}",
            "change_action",
            key[:1],
        )
        self.columns = self.snapshot.columns

    @property
    def mark(self) -> int:
        """The watermark up to which the table's source has been processed."""
        return self.change_rows.mark

    @property
    def version(self) -> int:
        """The number of the last commit that changed rows; the watermark for downstream tables."""
        return max(self.change_rows.version, self.snapshot.mark)

    def create(self) -> None:
        """Create the table with its schema if it does not exist."""
        self.snapshot.create()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to `matching` on all of its columns."""
        if self.version == INITIAL_WATERMARK:
            return self.snapshot.read()
        changes = self._narrowed(self._recent(), matching)
        return self._resolved(changes, surviving_rows, matching is None).select(
            self.columns
        )

    def changes(
        self, since: int = INITIAL_WATERMARK, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the changes after version `since`, each tagged with its commit `version`.

        Replaying from the initial watermark reconstructs the table: if old change rows have been
        deleted, the snapshot rows are returned in their place, as inserts with a null `loaded_at`.
        """
        if since + 1 >= self.change_rows.numbers.start or since >= self.snapshot.mark:
            return self._narrowed(self.change_rows.appended(since), matching)
        if since == INITIAL_WATERMARK:
            return self._narrowed(self._recent(), matching)
        raise LookupError(
            f"{self.change_rows.folder.location}: version {since + 1} was deleted"
        )

    def history(self, matching: DataFrame | None = None) -> DataFrame:
        """Return every version of each row, with `valid_from` and `valid_to`."""
        return self._resolved(
            self.changes(matching=matching), row_periods, matching is None
        )

    def merge(
        self,
        upserts: DataFrame,
        mark: int | None,
        set_once: Sequence[str] = (),
        fresh: DataFrame | None = None,
    ) -> None:
        """Apply the inserts, updates and deletes in `upserts`.

        `fresh` rows are inserted in the same commit, without a shuffle. Their keys must be
        unique and must not appear in the table or in `upserts`.
        """

        def compute_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            changes = merge_changes(existing, incoming, self.key, set_once)
            return changes if fresh is None else union_all(changes, as_inserts(fresh))

        self.update(upserts, compute_changes, mark)

    def update(
        self,
        incoming: DataFrame,
        compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
        mark: int | None,
        match_on: Sequence[str] = (),
    ) -> None:
        """Commit `compute_changes(existing, incoming)`, unless the watermark has reached `mark`.

        `existing` holds only the rows that match `incoming` on the key or on `match_on`. The
        incoming rows are materialized first so that Spark knows their size: a small batch can be
        broadcast to filter the table, and only the matching rows are shuffled.
        """
        if mark is not None and mark <= self.mark:
            return
        with scratch_scope():
            if self.version > INITIAL_WATERMARK:
                incoming = materialize(incoming)
            existing = self.read(matching=incoming.select(*(match_on or self.key)))
            self.record(compute_changes(existing, incoming), mark)

    def record(self, changes: DataFrame, mark: int | None) -> None:
        """Append to the change log, unless the watermark has reached `mark`.

        If `mark` is None, append without advancing the watermark.
        """
        version = lit(self.change_rows.numbers.stop)
        self.change_rows.append(changes.withColumn("version", version), mark)

    def take_snapshot(self, regroup: bool = True) -> None:
        """Snapshot the current rows, sorting each file by key. Do nothing if no rows have changed.

        With `regroup`, the files are also range-partitioned by key, which requires a shuffle.
        """
        if self.snapshot.mark < self.version:
            # An empty commit preserves the watermark, so all older commits can be deleted.
            self.record(self.changes(self.version), mark=None)
            df = self.read()
            sorted_df = (
                df.orderBy(*self.key) if regroup else df.sortWithinPartitions(*self.key)
            )
            self.snapshot.replace(sorted_df, self.version)

    def superseded(self, min_consumed_version: int | None = None) -> list[str]:
        """List directories not needed for current rows or a consumer at `min_consumed_version`."""
        cutoff = (
            self.snapshot.mark if min_consumed_version is None else min_consumed_version
        )
        old_changes = self.change_rows.folders_before(
            min(cutoff, self.snapshot.mark) + 1
        )
        return self.snapshot.superseded() + old_changes

    def remove_own(self, locations: list[str]) -> list[str]:
        """Delete the given directories that this instance wrote and return the rest."""
        return self.change_rows.remove_own(self.snapshot.remove_own(locations))

    def _recent(self) -> DataFrame:
        new_changes = self.change_rows.appended(self.snapshot.mark)
        if self.snapshot.mark == INITIAL_WATERMARK:
            return new_changes
        metadata = {
            "change_action": INSERT,
            "is_update": False,
            "version": self.snapshot.mark,
        }
        inserts = self.snapshot.read().withColumns(
            {c: lit(v) for c, v in metadata.items()}
        )
        return union_all(new_changes, inserts)

    def _is_worth_sifting(self) -> bool:
        return self.change_rows.is_worth_sifting() or self.snapshot.is_worth_sifting()

    def _resolved(
        self, changes: DataFrame, resolve: Callable[..., DataFrame], is_full_scan: bool
    ) -> DataFrame:
        """Apply `resolve(changes, key)`.

        On a full scan of a large table, a Bloom filter avoids shuffling keys with no removals.
        """
        if not (is_full_scan and self._is_worth_sifting()):
            return resolve(changes, self.key)
        inserts = changes.filter(~is_removal())
        removals = changes.filter(is_removal())
        maybe_removed, unchanged = split_by_bloom_filter(
            inserts, self.key, build_bloom_filter(removals.select(self.key))
        )
        subsets = (union_all(maybe_removed, removals), unchanged)
        return union_all(*[resolve(subset, self.key) for subset in subsets])

    def _narrowed(self, rows: DataFrame, matching: DataFrame | None) -> DataFrame:
        if matching is None:
            return rows
        size_bytes = self.snapshot.folder.size() + self.change_rows.folder.size()
        if self.key[0] in matching.columns and size_bytes >= SKIP_BY_RANGE_FROM_BYTES:
            if matching.count() <= max(
                SMALL_KEY_SET_LIMIT, size_bytes // RANGE_PRUNING_MIN_BYTES_PER_KEY
            ):
                rows = rows.filter(covering_ranges(matching, self.key[0]))
        if self._is_worth_sifting():
            join_keys = [
                col(c).cast(rows.schema[c].dataType).alias(c) for c in matching.columns
            ]
            rows, _ = split_by_bloom_filter(
                rows, matching.columns, build_bloom_filter(matching.select(join_keys))
            )
        return rows.join(matching, matching.columns, "left_semi")


def ids_to_look_up(
    rows: DataFrame, column: str, is_increment: bool
) -> DataFrame | None:
    """Return the distinct values of `column` for filtering a lookup table, or None on a full load.

    An incremental load references few IDs. Materializing them gives Spark their actual size, so
    they filter the table before any shuffle. A full load needs nearly the whole table anyway.
    """
    return materialize(rows.select(column).distinct()) if is_increment else None
