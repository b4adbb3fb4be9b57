"""Load a crawl into a catalogue.

Each response kind is decoded once. Each table is written, together with its rejected rows, as soon as its
responses are decoded and its parent tables are written; foreign keys are validated against those parent tables.
Existing rows are never updated, and invalid input never fails a load: it is quarantined with a rejection reason.
"""

import hashlib
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from filmlake import schema
from filmlake.files import Location
from filmlake.functions.text import any_too_long
from filmlake.jobs.decoding import DecodedCrawl, as_decoded
from filmlake.operators.constraints import (
    ValidationResult,
    filter_accepted,
    filter_rejected,
    split_by_reason,
)
from filmlake.operators.frames import create_literal_df, union_all, union_labelled
from filmlake.plans import loading
from filmlake.rules import DEFAULT_RULES, LoadRules
from filmlake.schema import CATALOG_TABLES, RESPONSE_ORDER, Table
from filmlake.sources.catalog import Catalog
from filmlake.sources.landing import Landing
from filmlake.workspace import Scratch, background_jobs, run_concurrently

log = logging.getLogger(__name__)

_RESPONSE_KINDS_BY_TABLE = {
    schema.MOVIES: ("movie",),
    schema.DESCRIPTIONS: ("movie",),
    schema.AWARDS: ("awards",),
    schema.MOVIE_AWARDS: ("awards",),
    schema.PEOPLE: ("cast",),
    schema.CREDITS: ("cast",),
    schema.ACTORS: ("cast", "person"),
    schema.DIRECTORS: ("cast", "person"),
}


class CatalogInUse(RuntimeError):
    """Raised when an initial load targets a catalogue that already contains other data."""


def load_catalog(
    landing: Landing,
    catalog: Catalog,
    rules: LoadRules = DEFAULT_RULES,
    listing_order: DataFrame | None = None,
) -> DataFrame:
    """Load all landed responses into an empty catalogue, or resume an interrupted initial load.

    Award ids are assigned by first occurrence: in response order or, if ``listing_order`` is given, by the ``turn``
    it assigns to each ``movie_id``.

    Returns ``table_name``, ``row_count`` and ``rejected_rows`` for the eight tables. Raises
    :class:`CatalogInUse` if the catalogue contains data other than this crawl, because award ids would
    collide; use :func:`merge_catalog` in that case.
    """
    responses = landing.read()
    is_first_attempt = not Location(catalog.spark, f"{catalog.path}/progress").exists()
    with background_jobs(catalog.spark) as submit:
        # No table can be complete on a first attempt, so decoding need not wait for the crawl's fingerprint.
        checkpoint = submit(
            _get_checkpoint_dir, responses, catalog, f"{rules} {listing_order is None}"
        )
        completed = [] if is_first_attempt else checkpoint.result().names()
        pending = [table for table in CATALOG_TABLES if table.name not in completed]
        load = _RestartableLoad(responses, catalog, rules, listing_order, checkpoint)
        load.run(
            pending,
            lambda table: (checkpoint.result() / table.name).touch(),
            write_after=[checkpoint],
        )

    rejected_counts = catalog.rejects.groupBy("table_name").agg(
        count("*").alias("rejected_rows")
    )
    return (
        catalog.row_counts()
        .join(rejected_counts, "table_name", "left")
        .fillna({"rejected_rows": 0})
    )


def merge_catalog(
    landing: Landing | DecodedCrawl, catalog: Catalog, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Insert a crawl's rows with new keys into all catalogue tables. Existing rows and award ids are unchanged.

    To merge one crawl several times or into several catalogues, pass it as a :class:`DecodedCrawl`.

    Returns ``table_name``, ``stored_rows``, ``added_rows`` and ``total_rows`` for the eight tables.
    """
    return merge_responses(
        landing if isinstance(landing, DecodedCrawl) else landing.read(), catalog, rules
    )


def merge_responses(
    responses: DataFrame | DecodedCrawl,
    catalog: Catalog,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge responses from any source into a catalogue. See :func:`merge_catalog`."""
    for table in CATALOG_TABLES:
        catalog.create(table)
    existing_files = {table: catalog.storage(table).files() for table in CATALOG_TABLES}
    merge_tables(responses, catalog, CATALOG_TABLES, rules)
    return _merge_counts(catalog, existing_files)


def load_tables(
    responses: DataFrame,
    catalog: Catalog,
    tables: Iterable[Table],
    rules: LoadRules = DEFAULT_RULES,
    listing_order: DataFrame | None = None,
) -> None:
    """Load the given tables and their parent tables into an empty catalogue."""
    _InitialLoad(responses, catalog, rules, listing_order).run(_with_parents(tables))


def merge_tables(
    responses: DataFrame | DecodedCrawl,
    catalog: Catalog,
    tables: Iterable[Table],
    rules: LoadRules = DEFAULT_RULES,
) -> None:
    """Insert a crawl's rows with new keys into the given tables and their parent tables."""
    _Merge(responses, catalog, rules).run(_with_parents(tables))


def _with_parents(tables: Iterable[Table]) -> list[Table]:
    return list(
        dict.fromkeys(
            required for table in tables for required in (*table.parents, table)
        )
    )


def _merge_counts(
    catalog: Catalog, existing_files: Mapping[Table, list[str]]
) -> DataFrame:
    """Count existing, added and total rows per table. A merge is append-only, so added rows are those in new files."""
    new_rows = {
        table.name: catalog.storage(table).read_except(files).select()
        for table, files in existing_files.items()
    }
    counts = dict(
        union_labelled(new_rows, "table_name").groupBy("table_name").count().collect()
    )
    ddl = "table_name string, added_rows long"
    added = create_literal_df(
        catalog.spark, [(name, counts.get(name, 0)) for name in new_rows], ddl
    )
    # Spark eliminates a left join to an aggregate whose columns are unused, so selecting only added_rows scans no table.
    totals = (
        catalog.row_counts()
        .groupBy("table_name")
        .agg(F.sum("row_count").alias("total_rows"))
    )
    return added.join(totals, "table_name", "left").selectExpr(
        "table_name",
        "total_rows - added_rows AS stored_rows",
        "added_rows",
        "total_rows",
    )


def _get_checkpoint_dir(
    responses: DataFrame, catalog: Catalog, settings: str
) -> Location:
    """Get or create the directory of completion markers for tables and their rejected rows.

    Its name is a fingerprint of the settings and the distinct responses, so a late duplicate does not change it,
    but a different response body does.
    """
    hashes = responses.select(
        xxhash64(*RESPONSE_ORDER, "kind", "request_key", "body").alias("hash")
    ).distinct()
    fingerprint = hashlib.sha256(
        f"{hashes.agg(bit_xor('hash')).first()[0]} {settings}".encode()
    ).hexdigest()
    checkpoint_dir = Location(
        catalog.spark, f"{catalog.path}/progress/load-{fingerprint[:16]}"
    )
    if not checkpoint_dir.exists():
        if not catalog.is_empty():
            raise CatalogInUse(
                f"{catalog.path} holds other data; merge the crawl instead of loading it"
            )
        checkpoint_dir.make_folder()
    return checkpoint_dir


class _Merge:
    """A single insert-only merge of a crawl into a catalogue."""

    starts_word_index = False

    def __init__(
        self, responses: DataFrame | DecodedCrawl, catalog: Catalog, rules: LoadRules
    ):
        self.responses = responses
        self.catalog = catalog
        self.rules = rules
        self._scratch = Scratch(catalog.spark)
        self._decoding: dict[str, Future] = {}

    def run(
        self,
        tables: list[Table],
        on_finished: Callable[[Table], None] | None = None,
        write_after: Sequence[Future] = (),
    ) -> None:
        """Write ``tables`` once the futures in ``write_after`` have succeeded. Parent tables must be listed first."""

        def load_table(dependencies: list[Future], table: Table) -> None:
            for dependency in dependencies:
                dependency.result()
            self._write(table, crawl)
            log.info("Table %s is written", table.name)
            if on_finished:
                on_finished(table)

        crawl_context = as_decoded(
            self.responses, self.rules, with_descriptions=schema.DESCRIPTIONS in tables
        )
        with (
            crawl_context as crawl,
            self._scratch,
            background_jobs(self.catalog.spark) as submit,
        ):
            kinds = dict.fromkeys(
                kind for table in tables for kind in _RESPONSE_KINDS_BY_TABLE[table]
            )
            self._decoding = {kind: submit(crawl.of, kind) for kind in kinds}
            futures: dict[Table, Future] = {}
            for table in tables:
                parent_futures = [
                    futures[parent] for parent in table.parents if parent in futures
                ]
                futures[table] = submit(
                    load_table, [*write_after, *parent_futures], table
                )
            for future in futures.values():
                future.result()

    def new_awards(self) -> DataFrame:
        """Return the rows to insert into the awards table."""
        self.catalog.create(schema.MOVIE_AWARDS)
        existing = self.catalog.awards
        first_id = loading.get_next_award_id(existing, self.catalog.movie_awards)
        return loading.assign_award_ids(
            filter_accepted(self.award_candidates()), existing, first_id
        )

    def links(self) -> ValidationResult:
        """Build and validate the crawl's movie-award links."""
        return loading.build_movie_award_rows(
            filter_accepted(self.award_candidates()), self.catalog.awards
        )

    def award_candidates(self) -> DataFrame:
        return loading.award_candidates(self._decoded("awards"), self.rules)

    def _decoded(self, kind: str) -> DataFrame:
        return self._decoding[kind].result().drop("settles")

    def _write(self, table: Table, crawl: DecodedCrawl) -> None:
        catalog = self.catalog
        catalog.create(table)
        accepted, rejected = self._rows(table, crawl)
        writes = [
            partial(catalog.append_new, table, accepted),
            partial(self._quarantine, table, rejected),
        ]
        run_concurrently(catalog.spark, writes)
        if (
            table is schema.DESCRIPTIONS
            and self.starts_word_index
            and not catalog.word_index.exists()
        ):
            catalog.index_descriptions()

    def _quarantine(self, table: Table, rejected: DataFrame) -> None:
        self.catalog.quarantine(table, rejected)

    def _rows(self, table: Table, crawl: DecodedCrawl) -> ValidationResult:
        match table:
            case schema.MOVIES:
                return loading.build_movie_rows(self._decoded("movie"), self.rules)
            case schema.PEOPLE:
                return loading.build_people_rows(self._roles(), self.rules)
            case schema.AWARDS:
                return ValidationResult(
                    self.new_awards(), filter_rejected(self.award_candidates())
                )
            case schema.DESCRIPTIONS:
                return loading.build_description_rows(
                    self._decoded("movie"), self.catalog.movies, self.rules
                )
            case schema.ACTORS | schema.DIRECTORS:
                return split_by_reason(crawl.person_verdicts(table))
            case schema.CREDITS:
                validated = loading.validate_credits(
                    self._roles(), self.catalog.movies, self.catalog.people
                )
                return self._with_broken(self._split(validated), "cast")
            case schema.MOVIE_AWARDS:
                return self._with_broken(self.links(), "awards")
        raise ValueError(f"{table.name} is not a catalogue table")

    def _roles(self) -> DataFrame:
        return loading.billed_roles(self._decoded("cast"), self.rules)

    def _split(self, validated: DataFrame) -> ValidationResult:
        """Split into accepted and rejected rows, materializing first so that validation runs only once."""
        return split_by_reason(self._scratch.save(validated))

    def _with_broken(self, result: ValidationResult, kind: str) -> ValidationResult:
        malformed = loading.broken_responses(self._decoded(kind))
        return ValidationResult(result.kept, union_all([result.rejected, malformed]))


class _InitialLoad(_Merge):
    """A load into an empty catalogue. Award ids depend only on the crawl, so they are stable across restarts."""

    starts_word_index = True

    def __init__(
        self,
        responses: DataFrame,
        catalog: Catalog,
        rules: LoadRules,
        listing_order: DataFrame | None,
    ):
        super().__init__(responses, catalog, rules)
        self._turns = listing_order

    def new_awards(self) -> DataFrame:
        return self._numbered_awards.filter(~any_too_long(*schema.AWARD_NATURAL_KEY))

    def links(self) -> ValidationResult:
        return loading.build_movie_award_rows(
            self._award_records(), self._numbered_awards
        )

    def _award_records(self) -> DataFrame:
        return loading.filter_initial_load_awards(self.award_candidates())

    @cached_property
    def _numbered_awards(self) -> DataFrame:
        if self._turns is None:
            return loading.assign_award_ids(self._award_records())
        return loading.assign_award_ids_in_listing_order(
            self._award_records(), self._turns
        )


class _RestartableLoad(_InitialLoad):
    """An initial load that checkpoints each table's rejected rows separately.

    They are written concurrently with the table, so their write may complete even if the table's does not.
    """

    def __init__(
        self,
        responses: DataFrame,
        catalog: Catalog,
        rules: LoadRules,
        listing_order: DataFrame | None,
        checkpoint: Future,
    ):
        super().__init__(responses, catalog, rules, listing_order)
        self._progress = checkpoint

    def _quarantine(self, table: Table, rejected: DataFrame) -> None:
        marker = self._progress.result() / f"{table.name}-rejects"
        if not marker.exists():
            super()._quarantine(table, rejected)
            marker.touch()
