"""Change data capture (CDC): derive changes from a table and rebuild a table from its changes.

Two formats are used. *Upserts* describe the target state: the table's columns, `loaded_at` and
`is_delete`, with at most one row per key and batch. *Changes* record what happened: the table's
columns, `loaded_at`, `change_action` and `is_update`. An update is a DELETE of the old row (the
pre-image) and an INSERT of the new one (the post-image).

The operators process any number of batches in one pass, with the same result as applying them
sequentially. Their windows hold one row per key and batch, regardless of source duplicates.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    expr,
    isnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from martwright.functions.dates import timestamp_ntz_literal
from martwright.operators.joins import union_all

INSERT, DELETE = "INSERT", "DELETE"

# Metadata stored on each change row in addition to the table's own columns.
CDC_METADATA_COLUMNS = ("version", "loaded_at", "change_action", "is_update")

# Maps (action, update flag) to a change type. Update pre-images are skipped.
CHANGE_TYPES = {
    (INSERT, False): "INSERT",
    (INSERT, True): "UPDATE",
    (DELETE, False): "DELETE",
    (DELETE, True): "SKIP",
}


def change_type() -> Column:
    """Return a row's change type, or null for an unknown action."""
    action = col("change_action")
    is_update = col("is_update")
    return coalesce(
        *[
            when((action == known_action) & (is_update == flag), type_name)
            for (known_action, flag), type_name in CHANGE_TYPES.items()
        ]
    )


def is_removal() -> Column:
    """Return a predicate matching deletes and update pre-images."""
    return col("change_action") == DELETE


def change_sign() -> Column:
    """Return -1 for a deleted row and 1 for an inserted row, for computing net sums."""
    return when(is_removal(), -1).otherwise(1)


def as_upserts(changes: DataFrame) -> DataFrame:
    """Convert changes to upserts for another table with the same key."""
    upserts = changes.withColumn("is_delete", is_removal())
    return upserts.filter("NOT (is_delete AND is_update)").drop("change_action")


def merge_changes(
    target: DataFrame,
    upserts: DataFrame,
    key: Sequence[str],
    set_once: Sequence[str] = (),
) -> DataFrame:
    """Return the net changes per batch from merging `upserts` into `target`.

    An upsert inserts its key or overwrites all its values, including with nulls. Columns in
    `set_once` are insert-only. Deleting a missing key or resending an unchanged row is a no-op.
    """
    values = struct(*[name for name in target.columns if name not in (*key, *set_once)])
    states = union_all(target.withColumn("is_delete", lit(False)), upserts).select(
        *key, *set_once, "loaded_at", when(~col("is_delete"), values).alias("after")
    )
    key_window = Window.partitionBy(*key).orderBy(asc_nulls_first("loaded_at"))
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    insert_only_values = {
        name: last(when(isnull("before"), col(name)), ignorenulls=True).over(
            running_window
        )
        for name in set_once
    }
    diff = states.withColumn("before", lag("after").over(key_window)).withColumns(
        insert_only_values
    )
    return diff_to_changes(diff.filter("loaded_at IS NOT NULL"))


def insert_unseen(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return INSERT changes for rows whose key is not in `target`. `rows` must have unique keys."""
    return as_inserts(rows.join(target, list(key), "left_anti"))


def as_inserts(rows: DataFrame) -> DataFrame:
    """Convert rows to INSERT changes for a table that does not yet contain their keys."""
    return rows.withColumns({"change_action": lit(INSERT), "is_update": lit(False)})


def diff_states(
    before: DataFrame, after: DataFrame, key: Sequence[str], loaded_at: datetime
) -> DataFrame:
    """Return the changes between two table snapshots as a single batch at `loaded_at`."""
    values = struct(*[name for name in before.columns if name not in key])
    old = before.select(*key, values.alias("before"))
    new = after.select(*key, values.alias("after"))
    return diff_to_changes(
        old.join(new, list(key), "full").withColumn(
            "loaded_at", timestamp_ntz_literal(loaded_at)
        )
    )


def diff_to_changes(diff: DataFrame) -> DataFrame:
    """Convert `before` and `after` structs to changes. A null struct means the row is absent."""
    shared_columns = [name for name in diff.columns if name not in ("before", "after")]
    row_images = diff.filter("before IS DISTINCT FROM after").selectExpr(
        *shared_columns,
        "before IS NOT NULL AND after IS NOT NULL AS is_update",
        f"""inline(array(
            struct('{DELETE}' AS change_action, before AS half),
            struct('{INSERT}' AS change_action, after AS half)
        ))""",
    )
    return row_images.filter("half IS NOT NULL").select(
        *shared_columns, "half.*", "change_action", "is_update"
    )


def compute_net_changes(change_log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compact a range of a change log into the net changes between its start and end.

    A key's first change gives its initial state if it is a DELETE, and its last change gives its
    final state if it is an INSERT, so the table itself is not read.
    """
    values = struct(
        *[
            name
            for name in change_log.columns
            if name not in (*key, *CDC_METADATA_COLUMNS)
        ]
    )
    sort_key = struct("version", "loaded_at", ~is_removal())
    diff = change_log.groupBy(*key).agg(
        min_by(when(is_removal(), values), sort_key).alias("before"),
        max_by(when(~is_removal(), values), sort_key).alias("after"),
    )
    return diff_to_changes(diff)


def surviving_rows(change_log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the current snapshot: all logged inserts with no later delete.

    Uses an anti join rather than a last-row-per-key aggregate, so filters and column pruning are
    pushed down to the scan, and the inserts are not shuffled as long as there are few deletes.
    """
    inserts, deletes, key_conditions = _split_inserts_and_deletes(change_log, key)
    return inserts.join(
        deletes, [*key_conditions, _log_position() < col("removed_at")], "left_anti"
    )


def row_periods(change_log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return every logged insert with `valid_from` and `valid_to` (null for current rows)."""
    inserts, deletes, key_conditions = _split_inserts_and_deletes(change_log, key)
    key_window = Window.partitionBy(*[f"removed_{name}" for name in key]).orderBy(
        "removed_at"
    )
    delete_intervals = deletes.withColumn(
        "removed_before", lag("removed_at").over(key_window)
    )
    is_next_delete = (_log_position() < col("removed_at")) & (
        isnull("removed_before") | (col("removed_before") <= _log_position())
    )
    data_columns = [
        name for name in change_log.columns if name not in CDC_METADATA_COLUMNS
    ]
    return inserts.join(
        delete_intervals, [*key_conditions, is_next_delete], "left"
    ).selectExpr(
        *data_columns, "loaded_at AS valid_from", "removed_at.loaded_at AS valid_to"
    )


def _log_position() -> Column:
    return struct("version", "loaded_at")


def _split_inserts_and_deletes(
    change_log: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[Column]]:
    """Return the inserts, the deletes' aliased keys and log positions, and the join conditions."""
    aliased_keys = [col(name).alias(f"removed_{name}") for name in key]
    deletes = change_log.filter(is_removal()).select(
        *aliased_keys, _log_position().alias("removed_at")
    )
    return (
        change_log.filter(~is_removal()),
        deletes,
        [expr(f"{name} = removed_{name}") for name in key],
    )
