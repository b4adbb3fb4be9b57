"""Surrogate keys: consecutive ids for distinct natural keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from filmlake.operators.joins import join_skewed, anti_join_null_safe
from filmlake.operators.ranking import first_per_key, number_rows
from filmlake.operators.sizing import fits_broadcast
from filmlake.workspace import materialize


def assign_surrogate_keys(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    id_col: str,
    existing: DataFrame | None = None,
    start: int = 0,
) -> DataFrame:
    """Assign consecutive ids from ``start`` to the distinct natural keys in ``columns``, in first-seen order.

    Keys already in ``existing`` are skipped. Key comparison is null-safe.
    """
    first_seen = first_per_key(df.select(*columns, *order), columns, order)
    if existing is not None:
        first_seen = anti_join_null_safe(first_seen, existing, columns)
    # Materializing gives the keys size statistics, so Spark can decide whether to broadcast them in fact joins.
    return materialize(
        number_rows(first_seen, order, name=id_col, start=start).select(
            id_col, *columns
        )
    )


def lookup_surrogate_keys(
    df: DataFrame,
    parent_col: str,
    dimension: DataFrame,
    columns: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Return distinct ``(parent_col, id_col)`` pairs, using the lowest surrogate key that matches ``columns``.

    Rows with no match in the dimension are dropped. The join key is a struct, so the comparison is null-safe.
    """
    natural_key = struct(*columns).alias("_combination")
    lookup = (
        dimension.groupBy(*columns)
        .agg(F.min(id_col).alias(id_col))
        .select(natural_key, id_col)
    )
    facts = df.select(parent_col, natural_key)
    if fits_broadcast(lookup):
        return facts.join(lookup, "_combination").select(parent_col, id_col).distinct()
    return join_skewed(
        facts.distinct(), lookup, "_combination", [parent_col], probe=facts
    ).select(parent_col, id_col)
