"""Catalog storage: eight keyed Parquet tables, their rejects and the word index under one directory."""

import copy
import hashlib
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit

from filmlake import schema
from filmlake.files import Location
from filmlake.functions.text import DEFAULT_TOKENIZER, Tokenizer, collate_alphabetically
from filmlake.operators.constraints import check_table, split_by_reason
from filmlake.operators.frames import union_labelled
from filmlake.operators.joins import join_skewed
from filmlake.operators.sizing import estimate_size_bytes, fits_broadcast
from filmlake.schema import CATALOG_TABLES, Table
from filmlake.sources.revisions import RevisedTable, Transform
from filmlake.sources.tables import (
    append_new,
    create_append_writer,
    table_path,
    filter_new_rows,
)
from filmlake.sources.word_index import WordIndex, build_postings
from filmlake.workspace import Scratch, run_concurrently

# Rejected award records are never assigned an award id, so these columns identify them instead of the primary key.
_REJECT_KEYS = {
    schema.AWARDS: schema.AWARD_NATURAL_KEY,
    schema.MOVIE_AWARDS: ("movie_id",),
}


def _table_property(table: Table) -> property:
    return property(
        lambda catalog: catalog.read(table), doc=f"The current rows of {table.name}."
    )


class Catalog:
    """A catalog stored at ``path``. Tables are read lazily. Only one writer at a time is supported.

    A catalog with a word index must always be opened with the ``tokenizer`` that the index was built with.
    """

    movies = _table_property(schema.MOVIES)
    descriptions = _table_property(schema.DESCRIPTIONS)
    awards = _table_property(schema.AWARDS)
    movie_awards = _table_property(schema.MOVIE_AWARDS)
    people = _table_property(schema.PEOPLE)
    actors = _table_property(schema.ACTORS)
    directors = _table_property(schema.DIRECTORS)
    credits = _table_property(schema.CREDITS)
    rejects = _table_property(schema.REJECTS)

    def __init__(
        self, spark: SparkSession, path: str, tokenizer: Tokenizer = DEFAULT_TOKENIZER
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._tokenizer = tokenizer
        self._index_home = self.path

    @property
    def word_index(self) -> WordIndex:
        return WordIndex(self.spark, f"{self._index_home}/word_index", self._tokenizer)

    def indexed_under(self, path: str) -> "Catalog":
        """Return a view of this catalog with its word index under ``path``, for callers with read-only access."""
        view = copy.copy(self)
        view._index_home = path
        return view

    def read(self, table: Table) -> DataFrame:
        """Return the current snapshot of the table. Call again after a write to see the changes."""
        return self.storage(table).read()

    def storage(self, table: Table) -> RevisedTable:
        """Return the table's underlying storage. After a revision, external readers must use its file list."""
        return RevisedTable(
            self.spark,
            table_path(self.path, table),
            f"{self.path}/revisions/{table.name}",
            table.ddl,
        )

    def has(self, table: Table) -> bool:
        return Location(self.spark, table_path(self.path, table)).exists()

    def is_empty(self) -> bool:
        """Return whether all eight tables are missing or empty."""
        return all(
            not self.has(table) or self.read(table).isEmpty()
            for table in CATALOG_TABLES
        )

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            Location(self.spark, table_path(self.path, table)).make_folder()

    def append_new(self, table: Table, df: DataFrame) -> None:
        """Append rows with new keys, clustered by the table's layout columns, and keep any word index up to date.

        The rows must already satisfy the table's constraints. Use :meth:`append_checked` for unvalidated rows.
        """
        self.create(table)
        existing_rows = self.read(table)
        new_rows = filter_new_rows(df.select(*table.columns), existing_rows, table.key)
        with Scratch(self.spark) as scratch:
            # Materialize first: range partitioning reads its input twice and would rerun the join with all existing keys.
            if (
                table.layout
                and not fits_broadcast(existing_rows)
                and existing_rows.inputFiles()
            ):
                new_rows = scratch.save(new_rows)
            create_append_writer(_cluster_rows(new_rows, table)).parquet(
                self.storage(table).folder_for_appends()
            )
        if table is schema.DESCRIPTIONS and self.word_index.exists():
            self.index_descriptions()

    def append_checked(self, table: Table, df: DataFrame) -> None:
        """Validate column lengths, foreign keys and primary keys, then append new valid rows and quarantine invalid ones."""
        for _, parent in table.foreign_keys:
            self.create(parent)
        with Scratch(self.spark) as scratch:
            valid, rejected = split_by_reason(
                scratch.save(check_table(scratch.save(df), table, self.read))
            )
            run_concurrently(
                self.spark,
                [
                    partial(self.append_new, table, valid),
                    partial(self.quarantine, table, rejected),
                ],
            )

    def index_descriptions(self) -> None:
        """Build the word index, or incrementally add unindexed descriptions."""
        descriptions = self.descriptions
        self.word_index.update(descriptions)
        self._indexed_mark(descriptions).touch()

    def is_indexed(self) -> bool:
        """Return whether the word index is known to be up to date with the current description files."""
        is_current = (
            not self.has(schema.DESCRIPTIONS)
            or self._indexed_mark(self.descriptions).exists()
        )
        return is_current and self.word_index.exists()

    def postings_covering(self, terms: DataFrame) -> DataFrame:
        """Return a superset of the postings for the given ``term`` values, even if the word index is missing or stale.

        If :meth:`is_indexed` is false, unindexed descriptions are scanned.
        """
        index = self.word_index
        if not index.exists():
            return build_postings(self.descriptions, self._tokenizer)
        if self.is_indexed():
            return index.covering(terms)
        return index.covering(terms).unionByName(
            build_postings(index.lacking(self.descriptions), self._tokenizer)
        )

    def revise(
        self,
        table: Table,
        find_affected: Transform,
        transform: Transform,
        always: bool = False,
    ) -> tuple[DataFrame, DataFrame]:
        """Run :meth:`RevisedTable.revise`, clustering the new files by the layout columns. Constraints are not checked."""

        def transform_and_cluster(df: DataFrame) -> DataFrame:
            return _cluster_rows(transform(df).select(*table.columns), table)

        return self.storage(table).revise(find_affected, transform_and_cluster, always)

    def delete(
        self, table: Table, ids: DataFrame, adding: DataFrame | None = None
    ) -> None:
        """Delete rows matching the single-column DataFrame ``ids``, and insert any ``adding`` rows in the same revision."""

        def filter_by_ids(df: DataFrame, how: str = "left_semi") -> DataFrame:
            return join_skewed(df, ids, *ids.columns, spread_by=table.key, how=how)

        if adding is None:
            self.revise(table, filter_by_ids, partial(filter_by_ids, how="left_anti"))
        else:
            self.revise(
                table,
                filter_by_ids,
                lambda df: filter_by_ids(df, "left_anti").unionByName(adding),
                always=True,
            )

    def quarantine(self, table: Table, invalid_rows: DataFrame) -> None:
        """Append invalid rows to the rejects table with their key, reject reason and crawl position, if available."""
        null_defaults = {
            name: lit(None).cast(schema.REJECTS.columns[name])
            for name in schema.ENTRY_ORDER
        }
        position_columns = (
            name if name in invalid_rows.columns else null.alias(name)
            for name, null in null_defaults.items()
        )
        record_key = array(*_REJECT_KEYS.get(table, table.key)).alias("record_key")
        rejects = invalid_rows.select(
            record_key, "reason", *position_columns
        ).distinct()
        append_new(
            rejects,
            f"{table_path(self.path, schema.REJECTS)}/table_name={table.name}",
            rejects.columns,
        )

    def rejects_of(self, table: Table) -> DataFrame:
        """Return a table's rejects with the key expanded into columns. ``pos`` is null if a whole response was rejected."""
        key_columns = [
            col("record_key")[index].alias(name)
            for index, name in enumerate(_REJECT_KEYS.get(table, table.key))
        ]
        return self.rejects.filter(col("table_name") == table.name).select(
            *schema.ENTRY_ORDER, *key_columns, "reason"
        )

    def copy_to(self, path: str, tables: Iterable[Table] = CATALOG_TABLES) -> "Catalog":
        """Copy tables to another catalog, clustering them on write, and return that catalog."""
        target = Catalog(self.spark, path, self._tokenizer)
        run_concurrently(
            self.spark,
            (partial(target.append_new, table, self.read(table)) for table in tables),
        )
        return target

    def clone_to(
        self, path: str, tables: Iterable[Table] = CATALOG_TABLES
    ) -> "Catalog":
        """Copy tables to a new catalog without reclustering or shuffling, and return that catalog."""
        run_concurrently(
            self.spark,
            (
                partial(self.read(table).write.parquet, table_path(path, table))
                for table in tables
            ),
        )
        return Catalog(self.spark, path, self._tokenizer)

    def row_counts(self, tables: Iterable[Table] = CATALOG_TABLES) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each table, including empty tables."""
        counts = {
            table.name: self.read(table).agg(count("*").alias("row_count"))
            for table in tables
        }
        return union_labelled(counts, "table_name")

    def _indexed_mark(self, descriptions: DataFrame) -> Location:
        file_names = sorted(
            path.rpartition("/")[2] for path in descriptions.inputFiles()
        )
        fingerprint = hashlib.sha256(
            f"{file_names} {estimate_size_bytes(descriptions)}".encode()
        ).hexdigest()
        return Location(
            self.spark, f"{self._index_home}/progress/indexed-{fingerprint[:16]}"
        )


class CaseInsensitiveCatalog(Catalog):
    """A catalog for querying with case- and accent-insensitive genres, events, outcomes and roles.

    Filters and grouping behave as in a database with such a collation: ``dráma`` matches ``Drama``, and each
    group returns an arbitrary one of its spellings. The trade-off is losing Parquet data skipping on those columns.
    """

    def read(self, table: Table) -> DataFrame:
        label_columns = [
            column
            for column, label_table in schema.LABEL_COLUMNS.items()
            if label_table is table
        ]
        return (
            super()
            .read(table)
            .withColumns(
                {column: collate_alphabetically(column) for column in label_columns}
            )
        )


def _cluster_rows(df: DataFrame, table: Table) -> DataFrame:
    """Range-partition and sort by the layout columns. Including the primary key spreads skewed values across files."""
    if not table.layout:
        return df
    sort_columns = [*table.layout, *table.key]
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
