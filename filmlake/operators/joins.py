"""Joins for skewed or nullable keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from filmlake.operators.sizing import fits_broadcast

_SALT = "_salt"

_PROBE_FRACTION = 0.01
_MIN_HOT_ROWS = 5_000


@dataclass(frozen=True)
class Salting:
    """Distributes hot join keys across ``parts`` salt buckets, leaving all other keys unsalted."""

    key: str
    hot_hashes: tuple[int, ...]
    parts: int

    @classmethod
    def measure(cls, facts: DataFrame, key: str) -> "Salting":
        """Detect hot keys from a sample. They affect a join's partition balance, never its result.

        A key is hot if it alone would fill half an average shuffle partition, so the number of keys
        collected is at most twice the number of partitions.
        """
        num_partitions = int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        if fits_broadcast(facts):
            return cls(key, (), num_partitions)
        sample = facts.select(key).sample(_PROBE_FRACTION, seed=0)
        counts = sample.groupBy(xxhash64(key).alias("hash")).count()
        threshold = counts.agg(
            greatest(
                F.sum("count") / (2 * num_partitions),
                lit(_MIN_HOT_ROWS * _PROBE_FRACTION),
            )
        )
        hot_keys = counts.filter(col("count") >= threshold.scalar())
        return cls(key, tuple(row.hash for row in hot_keys.collect()), num_partitions)

    @property
    def join_columns(self) -> list[str]:
        return [self.key, _SALT] if self.hot_hashes else [self.key]

    def split(self, facts: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Salt the fact rows. The salt is deterministic, so a retried task produces the same values."""
        if not self.hot_hashes:
            return facts
        salt = pmod(xxhash64(*spread_by), lit(self.parts)).cast("int")
        return facts.withColumn(
            _SALT, when(self._is_hot(col(self.key)), salt).otherwise(0)
        )

    def join(
        self, salted_facts: DataFrame, other: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join facts salted by :meth:`split` to ``other``, replicating its hot-key rows for every salt value."""
        if self.hot_hashes:
            # Equal values have equal hashes only if they have the same type.
            cast_key = col(self.key).try_cast(
                salted_facts.schema[self.key].dataType.simpleString()
            )
            max_salt = when(self._is_hot(cast_key), self.parts - 1).otherwise(0)
            other = other.withColumn(_SALT, explode(sequence(lit(0), max_salt)))
        return salted_facts.join(other, self.join_columns, how).drop(_SALT)

    def _is_hot(self, key: Column) -> Column:
        return xxhash64(key).isin(*self.hot_hashes)


def join_skewed(
    facts: DataFrame,
    other: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, which may be heavily skewed on ``key``, to ``other``.

    If ``other`` is small enough, Spark broadcasts it and the facts are not shuffled. Otherwise hot keys
    are salted by the ``spread_by`` columns, which should distinguish rows that share a key.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    Hot key detection scans the key column of ``facts``. If that is expensive to compute, pass a cheaper
    upstream DataFrame as ``probe``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the unmatched rows of hot keys")
    if fits_broadcast(other):
        return facts.join(other, key, how)
    salting = Salting.measure(facts if probe is None else probe, key)
    return salting.join(salting.split(facts, spread_by), other, how)


def join_stream(
    stream: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Sequence[str],
    num_salts: int = 32,
) -> DataFrame:
    """Inner join a stream to a static table.

    A stream cannot be sampled for hot keys, so unless the table is broadcast, every key gets ``num_salts`` salts.
    """
    if fits_broadcast(table):
        return stream.join(table, key)
    salted = stream.withColumn(_SALT, pmod(F.hash(*spread_by), lit(num_salts)))
    return salted.join(
        table.withColumn(_SALT, explode(lit(list(range(num_salts))))), [key, _SALT]
    ).drop(_SALT)


def anti_join_null_safe(
    df: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other``, using null-safe equality."""
    other_keys = other.select(*key).toDF(*(f"_taken_{column}" for column in key))
    return df.join(
        other_keys, [col(c).eqNullSafe(col(f"_taken_{c}")) for c in key], "left_anti"
    )
