"""Table constraints implemented as DataFrame transformations, since Parquet does not enforce any.

Each check sets ``reason`` on the rows that fail it, unless an earlier check already has. Length checks come first,
then foreign keys, then the primary key, so a rejected row never causes a valid row to be flagged as a duplicate.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lit,
    octet_length,
    row_number,
    struct,
    when,
)

from filmlake.functions.text import any_too_long
from filmlake.operators.joins import Salting, join_skewed
from filmlake.operators.ranking import first_per_key
from filmlake.operators.sizing import fits_broadcast
from filmlake.schema import MAX_DESCRIPTION_BYTES, Table
from filmlake.workspace import materialize

REASON = "reason"


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Rejected rows have a ``reason`` column."""

    kept: DataFrame
    rejected: DataFrame


class ForeignKey(NamedTuple):
    """A constraint that ``column`` references a unique key in ``parent``. Violations are rejected with ``reason``."""

    column: str
    parent: DataFrame
    reason: str


def flag_rejects(df: DataFrame, **conditions: Column) -> DataFrame:
    """Set ``reason`` to the name of the first matching failure condition, preserving any existing reason."""
    existing_reason = [col(REASON)] if REASON in df.columns else []
    reasons = [when(condition, reason) for reason, condition in conditions.items()]
    return df.withColumn(REASON, coalesce(*existing_reason, *reasons))


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed all checks so far."""
    return df.filter(isnull(REASON)).drop(REASON) if REASON in df.columns else df


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows that failed a check."""
    return df.filter(isnotnull(REASON))


def split_by_reason(df: DataFrame) -> ValidationResult:
    return ValidationResult(filter_accepted(df), filter_rejected(df))


def check_columns(df: DataFrame, table: Table) -> DataFrame:
    """Flag rows with a null primary key column (``null_key``) or text over the length limit (``too_long``)."""
    too_long = any_too_long(
        *(column for column in table.text_columns if column != "description")
    )
    if "description" in table.columns:
        too_long |= octet_length("description") > MAX_DESCRIPTION_BYTES
    return flag_rejects(
        df, null_key=reduce(or_, map(isnull, table.key)), too_long=too_long
    )


def check_foreign_keys(
    df: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    spread_by: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Flag rows with no matching parent row. ``spread_by`` and ``probe`` are passed to :func:`join_skewed`."""
    probe = df if probe is None else probe
    for column, parent, reason in foreign_keys:
        parent_keys = parent.select(column, lit(True).alias("_has_parent"))
        joined_df = join_skewed(df, parent_keys, column, spread_by, "left", probe)
        df = flag_rejects(joined_df, **{reason: isnull("_has_parent")}).drop(
            "_has_parent"
        )
    return df


def check_keys(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    foreign_keys: Sequence[ForeignKey] = (),
) -> DataFrame:
    """Flag foreign key violations, and all but the first valid row per key (``duplicate_key``).

    Rows with equal ``order_by`` columns are treated as exact duplicates and returned once. Deduplication, the primary
    key check and the first foreign key check share one shuffle. They shuffle separately only if a hot key has too many
    rows for a single task.
    """
    # This ensures rows with the same key have the same parents, so the first can be chosen before checking them.
    if any(foreign_key.column not in key for foreign_key in foreign_keys):
        raise ValueError(
            "foreign keys must be part of the primary key; check any others beforehand"
        )
    partition_cols = [foreign_key.column for foreign_key in foreign_keys[:1]] or key
    if Salting.measure(
        df.select(struct(*partition_cols).alias("_key")), "_key"
    ).hot_hashes:
        flagged_df = _flag_first_by_join(df, key, order_by)
    else:
        flagged_df = _flag_first_by_sort(
            df.repartition(*partition_cols),
            list(dict.fromkeys([*partition_cols, *key])),
            order_by,
        )
    flagged_df = check_foreign_keys(
        flagged_df, foreign_keys[:1], spread_by=order_by, probe=df
    )
    for foreign_key in foreign_keys[1:]:
        flagged_df = _flag_orphans(flagged_df, foreign_key, order_by, df)
    return flag_rejects(flagged_df, duplicate_key=isnull("_is_first")).drop("_is_first")


def _flag_first_by_sort(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    valid_first = [isnotnull(REASON)] if REASON in df.columns else []
    window = Window.partitionBy(*key).orderBy(*valid_first, *order_by)
    sort_key = struct(*order_by)
    window_cols = {
        "_is_first": when(row_number().over(window) == 1, True),
        "_previous": lag(sort_key).over(window),
    }
    flagged_df = df.withColumns(window_cols).filter(
        ~sort_key.eqNullSafe(col("_previous"))
    )
    return flagged_df.select(*dict.fromkeys([*order_by, *df.columns]), "_is_first")


def _flag_first_by_join(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Flag the first valid row per key, joining on ``order_by`` rather than the key to spread hot keys across tasks."""
    first_rows = first_per_key(
        filter_accepted(df).select(*key, *order_by), key, order_by
    )
    return df.dropDuplicates(list(order_by)).join(
        first_rows.select(*order_by, lit(True).alias("_is_first")),
        list(order_by),
        "left",
    )


def _flag_orphans(
    df: DataFrame,
    foreign_key: ForeignKey,
    spread_by: Sequence[str],
    source_df: DataFrame,
) -> DataFrame:
    """Check a foreign key on rows derived from ``source_df``.

    If the parent is too large to broadcast, join against the missing keys instead, which are usually few.
    """
    column, parent, reason = foreign_key
    if fits_broadcast(parent.select(column, lit(True))):
        return check_foreign_keys(df, [foreign_key], spread_by, source_df)
    missing_keys = materialize(
        source_df.select(column).distinct().join(parent, column, "left_anti")
    )
    joined_df = join_skewed(
        df,
        missing_keys.withColumn("_is_orphan", lit(True)),
        column,
        spread_by,
        "left",
        source_df,
    )
    return flag_rejects(joined_df, **{reason: col("_is_orphan") | isnull(column)}).drop(
        "_is_orphan"
    )


def check_table(
    df: DataFrame, table: Table, read_parent: Callable[[Table], DataFrame]
) -> DataFrame:
    """Run all of a table's constraint checks on rows that have no ingestion order.

    Exact duplicates are returned once. If different rows share a key, the one with the lowest values is accepted.
    """
    df, foreign_keys = df.select(*table.columns), []
    for column, parent in table.foreign_keys:
        parent_keys = read_parent(parent).select(col(parent.key[0]).alias(column))
        foreign_keys.append(
            ForeignKey(column, parent_keys, f"no_{parent.key[0].removesuffix('_id')}")
        )
    checked_df = check_columns(df, table).withColumn("_values", struct(*table.columns))
    return check_keys(checked_df, table.key, ["_values"], foreign_keys).drop("_values")
