"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from filmlake import rules
from filmlake.jobs import audit, crawl, load, refresh, repair, report, unify
from filmlake.plans import search, summaries
from filmlake.queries.lookup import discover_queries
from filmlake.rules import DEFAULT_RULES, LoadRules
from filmlake.schema import USER_REQUESTS
from filmlake.session import build_session
from filmlake.sources.catalog import CaseInsensitiveCatalog, Catalog
from filmlake.sources.database import Database
from filmlake.sources.landing import FILE_FORMATS, Landing
from filmlake.sources.service import HttpTransport, LiveSource, ReplaySource, Source
from filmlake.sources.sql_dump import describe_dump, write_dump
from filmlake.sources.tables import stream_table
from filmlake.sources.versions import publish, read_published
from filmlake.streaming.base import StreamingJob
from filmlake.streaming.counters import AwardCounts, CrawlHealth
from filmlake.streaming.loading import CreditLoad, MovieLoad
from filmlake.streaming.notifications import KeywordAlerts, RequestResponder
from filmlake.streaming.searches import SearchAnswers

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("filmlake").setLevel(logging.INFO)
    try:
        result = options.run(build_session(options.master), options)
    except (ValueError, load.CatalogInUse) as error:
        parser.exit(2, f"filmlake: {error}\n")
    if result is not None:
        result.show(options.show, truncate=60)


def _crawl(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fetch the movies of a range of years and load them into a catalogue."""
    per_year = None if options.all_pages else options.per_year
    source = _build_source(spark, options)
    years = (options.first_year, options.last_year)
    counts = crawl.crawl_catalog(
        spark,
        source,
        options.output,
        *years,
        per_year,
        _rules(options),
        options.instalments,
    )
    if Landing(spark, f"{options.output}/responses").read().isEmpty():
        causes = (
            read_published(spark, f"{options.output}/unanswered")
            .select("cause")
            .distinct()
            .collect()
        )
        raise ValueError(
            f"no request was answered: {', '.join(sorted(row.cause for row in causes))}"
        )
    return counts


def _validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count responses by status and quarantine the broken ones."""
    return (
        crawl.validate_crawl(_build_landing(spark, options).read(), options.output)
        .groupBy("kind", "status")
        .count()
    )


def _refetch(spark: SparkSession, options: Namespace) -> DataFrame:
    """Save the requests that lack a usable answer and, given a source, ask for them again."""
    landing = _build_landing(spark, options)
    requests = crawl.plan_refetch(landing.read(), options.output, _rules(options))
    if options.base_url or options.replay:
        crawl.refetch(_build_source(spark, options), landing, requests)
    return requests.groupBy("kind").count()


def _repair(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ask again for what responses lack, and merge them and the answers into a catalogue."""
    responses = _build_landing(spark, options).read()
    catalog = Catalog(spark, options.catalog)
    repaired = repair.refetch_and_merge(
        responses,
        _build_source(spark, options),
        catalog,
        options.output,
        _rules(options),
    )
    return repaired.row_counts


def _archive(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add responses to a JSON-lines archive by kind and day."""
    return crawl.archive_crawl(
        _build_landing(spark, options).read(), Landing(spark, options.output, "json")
    )


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load responses into an empty catalogue, or finish a load that stopped."""
    return load.load_catalog(
        _build_landing(spark, options), Catalog(spark, options.catalog), _rules(options)
    )


def _merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add the new keys of responses to a catalogue."""
    return load.merge_catalog(
        _build_landing(spark, options), Catalog(spark, options.catalog), _rules(options)
    )


def _upsert(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh stored movies with the latest values in responses."""
    movies = refresh.upsert_movies(
        _build_landing(spark, options).read(),
        Catalog(spark, options.catalog),
        _rules(options),
    )
    return movies.groupBy("change_type").count()


def _retire(spark: SparkSession, options: Namespace) -> DataFrame:
    """Delete the stored movies that responses rate too low."""
    return refresh.retire_movies(
        _build_landing(spark, options).read(),
        Catalog(spark, options.catalog),
        _rules(options),
    )


def _index(spark: SparkSession, options: Namespace) -> None:
    """Build a catalogue's word index, or bring it up to date."""
    Catalog(spark, options.catalog).index_descriptions()


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Answer some or all of the seven questions and save the answers."""
    parameters = report.ReportParameters(
        options.genre,
        options.event,
        options.min_age,
        options.max_age,
        not options.best_first,
        options.keyword,
    )
    names = options.question or report.QUESTIONS
    catalog = (CaseInsensitiveCatalog if options.ignore_case else Catalog)(
        spark, options.catalog
    )
    answers = report.run_report(catalog, options.output, parameters, names)
    return answers.orderBy("question", "place")


def _search(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the movies whose description holds a keyword."""
    return search.search_descriptions(
        Catalog(spark, options.catalog), options.keyword
    ).orderBy("keyword_pos", "place")


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count a catalogue's dangling ids and unused rows, and save the ids."""
    return audit.audit_catalog(Catalog(spark, options.catalog), options.output)


def _unify(spark: SparkSession, options: Namespace) -> DataFrame:
    """Give each of a catalogue's labels one spelling, and each award one id."""
    return unify.unify_labels(Catalog(spark, options.catalog))


def _export_sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write MySQL scripts that create and fill all tables, with a full-text index on the descriptions."""
    catalog = Catalog(spark, options.catalog)
    return describe_dump(
        spark, write_dump(catalog, options.output, quarantine=catalog)
    ).drop("ddl")


def _export_profiles(spark: SparkSession, options: Namespace) -> None:
    """Write one JSON document per movie."""
    publish(
        summaries.movie_profiles(Catalog(spark, options.catalog)),
        options.output,
        "json",
    )


def _export_jdbc(spark: SparkSession, options: Namespace) -> None:
    """Add a catalogue's rows to a relational database."""
    database = _build_database(spark, options)
    catalog = Catalog(spark, options.catalog)
    if options.full_text:
        # Fails before the long export if the database has no such index.
        database.word_index_definition()
    if options.keys:
        database.export_with_keys(catalog, quarantine=catalog)
    else:
        database.export_catalog(catalog)
    if options.full_text:
        database.index_descriptions()


def _import_jdbc(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add the rows of an exported database to a catalogue."""
    catalog = Catalog(spark, options.catalog)
    _build_database(spark, options).import_catalog(catalog)
    return catalog.row_counts()


def _watch_crawl(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep a table current while responses land."""
    if options.table == "alerts":
        job = KeywordAlerts(
            spark,
            options.output,
            search.keyword_table(spark, options.keyword),
            _rules(options),
        )
    elif options.table == "health":
        job = CrawlHealth(spark, options.output)
    else:
        job_class = {
            "movies": MovieLoad,
            "credits": CreditLoad,
            "award-counts": AwardCounts,
        }[options.table]
        job = job_class(spark, options.output, _rules(options))
    return _run_stream(job, _build_landing(spark, options).stream(), options)


def _answer_requests(spark: SparkSession, options: Namespace) -> DataFrame:
    """Answer genre and event requests as they land."""
    job = RequestResponder(spark, options.output, Catalog(spark, options.catalog))
    return _run_stream(
        job, stream_table(spark, options.requests, USER_REQUESTS), options
    )


def _answer_searches(spark: SparkSession, options: Namespace) -> DataFrame:
    """Answer keyword and age requests as they land."""
    job = SearchAnswers(spark, options.output, Catalog(spark, options.catalog))
    return _run_stream(
        job, stream_table(spark, options.requests, USER_REQUESTS), options
    )


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query on a data folder, which is only read."""
    result = discover_queries()[options.name](spark, options.data)
    return publish(result, options.output) if options.output else result


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="filmlake",
        description="Crawl, load, search and analyse a movie catalogue.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Command, *option_groups: Callable[[ArgumentParser], None], **settings
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        summary = inspect.getdoc(run)
        command = commands.add_parser(
            name, help=summary, description=summary, **settings
        )
        command.set_defaults(run=run)
        for add_options in option_groups:
            add_options(command)
        return command

    add(_crawl, _source_options, _extent_options, _output_option, _rule_options)
    add(_validate, _landing_options, _output_option)
    add(_refetch, _landing_options, _output_option, _source_options, _rule_options)
    add(
        _repair,
        _landing_options,
        _catalog_option,
        _output_option,
        _source_options,
        _rule_options,
    )
    add(_archive, _landing_options, _output_option)
    for job in (_load, _merge, _upsert, _retire):
        add(job, _landing_options, _catalog_option, _rule_options)
    add(_index, _catalog_option)
    add(_report, _catalog_option, _output_option, _question_options, _keyword_option)
    add(_search, _catalog_option, _keyword_option)
    add(_audit, _catalog_option, _output_option)
    add(_unify, _catalog_option)
    add(_export_sql, _catalog_option, _output_option)
    add(_export_profiles, _catalog_option, _output_option)
    export = add(_export_jdbc, _catalog_option, _database_options)
    export.add_argument(
        "--keys",
        action="store_true",
        help="enforce primary and foreign keys, and reject what fails",
    )
    export.add_argument(
        "--full-text",
        action="store_true",
        help="index the descriptions' words in MySQL or MariaDB",
    )
    add(_import_jdbc, _catalog_option, _database_options)

    watch = add(
        _watch_crawl,
        _landing_options,
        _output_option,
        _interval_option,
        _keyword_option,
        _rule_options,
    )
    watch.add_argument(
        "table", choices=["movies", "credits", "award-counts", "health", "alerts"]
    )
    for job in (_answer_requests, _answer_searches):
        answer = add(job, _catalog_option, _output_option, _interval_option)
        answer.add_argument(
            "--requests", required=True, help="the folder where request files land"
        )

    summaries_by_name = {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in discover_queries().items()
    }
    listing = "\n".join(
        f"  {name:30}{summary}" for name, summary in summaries_by_name.items()
    )
    query = add(
        _query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=list(summaries_by_name), metavar="NAME")
    query.add_argument("--data", required=True, help="the folder with the input tables")
    query.add_argument("--output", help="publish the result in this folder")
    return parser


def _catalog_option(command: ArgumentParser) -> None:
    command.add_argument("--catalog", required=True, help="the catalogue's folder")


def _output_option(command: ArgumentParser) -> None:
    command.add_argument("--output", required=True, help="the folder to write to")


def _keyword_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--keyword",
        action="append",
        default=[],
        help="a word to search for; may be repeated",
    )


def _interval_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--interval",
        help="keep running, e.g. every '30 seconds'; by default, catch up and stop",
    )


def _landing_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--responses",
        required=True,
        help="the folder or file with the landed responses",
    )
    command.add_argument(
        "--format", choices=FILE_FORMATS, default="parquet", help="their file format"
    )


def _source_options(command: ArgumentParser) -> None:
    origin = command.add_mutually_exclusive_group()
    origin.add_argument("--base-url", help="the address of the web service")
    origin.add_argument(
        "--replay",
        metavar="RESPONSES",
        help="answer from these recorded Parquet responses instead",
    )
    _add_secret_option(command, "--header", "an HTTP header")
    command.add_argument(
        "--concurrency", type=int, default=8, help="the most requests under way at once"
    )


def _database_options(command: ArgumentParser) -> None:
    command.add_argument("--url", required=True, help="the JDBC URL")
    _add_secret_option(command, "--property", "a connection property")
    command.add_argument(
        "--connections", type=int, default=8, help="the most connections per table"
    )


def _add_secret_option(command: ArgumentParser, flag: str, what: str) -> None:
    description = (
        f"{what}, whose value is read from an environment variable; may be repeated"
    )
    command.add_argument(
        flag,
        action="append",
        default=[],
        type=_secret,
        metavar="NAME=VARIABLE",
        help=description,
    )


def _extent_options(command: ArgumentParser) -> None:
    command.add_argument("--first-year", type=int, default=rules.FIRST_YEAR)
    command.add_argument("--last-year", type=int, default=rules.LAST_YEAR)
    command.add_argument(
        "--per-year",
        type=int,
        default=rules.MOVIES_PER_YEAR,
        help="movies from each first page",
    )
    command.add_argument(
        "--all-pages", action="store_true", help="take every listed movie instead"
    )
    command.add_argument(
        "--instalments",
        type=int,
        default=1,
        help="land each kind of answer in this many parts",
    )


def _rule_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--rating-above", type=float, default=DEFAULT_RULES.rating_above
    )
    command.add_argument(
        "--director-pick",
        choices=rules.DIRECTOR_PICKS,
        default=DEFAULT_RULES.director_pick,
    )
    command.add_argument(
        "--as-of-year",
        type=int,
        default=DEFAULT_RULES.as_of_year,
        help="the year that ages refer to",
    )


def _question_options(command: ArgumentParser) -> None:
    usual = report.ReportParameters()
    command.add_argument(
        "--question",
        action="append",
        choices=report.QUESTIONS,
        help="by default, all of them",
    )
    command.add_argument("--genre", choices=rules.GENRES, default=usual.genre)
    command.add_argument("--event", choices=rules.EVENTS, default=usual.event)
    command.add_argument("--min-age", type=float, default=usual.min_age)
    command.add_argument("--max-age", type=float, default=usual.max_age)
    command.add_argument(
        "--best-first",
        action="store_true",
        help="rank directors from the highest rating down",
    )
    command.add_argument(
        "--ignore-case",
        action="store_true",
        help="let labels match whatever their case and accents",
    )


def _secret(argument: str) -> tuple[str, str]:
    """Secrets come from the environment, because command lines show up in process lists and logs."""
    name, _, variable = argument.partition("=")
    if variable not in os.environ:
        raise argparse.ArgumentTypeError(
            f"the environment variable for {name} is not set"
        )
    return name, os.environ[variable]


def _build_landing(spark: SparkSession, options: Namespace) -> Landing:
    return Landing(spark, options.responses, options.format)


def _rules(options: Namespace) -> LoadRules:
    return LoadRules(
        rating_above=options.rating_above,
        director_pick=options.director_pick,
        as_of_year=options.as_of_year,
    )


def _build_source(spark: SparkSession, options: Namespace) -> Source:
    if options.replay:
        return ReplaySource(Landing(spark, options.replay).read())
    if not options.base_url:
        raise ValueError("give either --base-url or --replay")
    return LiveSource(
        HttpTransport(options.base_url, dict(options.header)), options.concurrency
    )


def _build_database(spark: SparkSession, options: Namespace) -> Database:
    return Database(spark, options.url, dict(options.property), options.connections)


def _run_stream(job: StreamingJob, stream: DataFrame, options: Namespace) -> DataFrame:
    if options.interval:
        job.start(stream, options.interval).awaitTermination()
    else:
        job.catch_up(stream)
    return job.result()
