"""Traversal of the pagination links in awards responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    when,
)

from filmlake.operators.frames import union_all
from filmlake.sources import payloads
from filmlake.sources.service import NEXT_PAGE_PATTERN
from filmlake.workspace import Scratch, materialize

_CHAIN_KEY = ["seq", "movie_id"]
_PAGE_KEY = [*_CHAIN_KEY, "page"]


def follow_page_chains(responses: DataFrame) -> DataFrame:
    """Return the pages reachable from each request's page 0 by following next-page links.

    Each row is one page, with its ``records`` count, whether it was received (``landed``) and is valid
    (``is_good``), and a ``stop_reason`` if pagination ends there.
    """
    pages = materialize(
        payloads.deduplicate_responses(_extract_page_metadata(responses))
    )
    first_pages = pages.filter(col("page") == 0)
    later_pages = _find_reachable_pages(pages.dropna(subset="next_page")).join(
        pages, _PAGE_KEY, "left"
    )
    was_received = isnotnull("is_good")
    return union_all([first_pages, later_pages]).withColumns(
        {
            "landed": was_received,
            "stop_reason": when(was_received, col("stop_reason")).otherwise("missing"),
        }
    )


def summarize_chains(visited_pages: DataFrame) -> DataFrame:
    """Return the valid page count, record count and pagination stop reason for each request.

    ``done``: the last page has no next link. ``failed``: a page has no record list. ``missing``: a link does
    not resolve to a page. ``loop``: every page has a next link, so the chain contains a cycle.
    """
    return visited_pages.groupBy(*_CHAIN_KEY).agg(
        count_if("is_good").cast("int").alias("pages_read"),
        F.sum("records").alias("records"),
        coalesce(F.max("stop_reason"), lit("loop")).alias("stop_reason"),
    )


def _extract_page_metadata(responses: DataFrame) -> DataFrame:
    is_valid = isnotnull("records")
    has_no_awards = (col("page") == 0) & col("count_is_zero")
    linked_page = regexp_extract("next_link", rf"{NEXT_PAGE_PATTERN}\z", 1).try_cast(
        "int"
    )
    stop_reason = (
        when(~is_valid, "failed")
        .when(has_no_awards | isnull("next_link"), "done")
        .when(linked_page.isNull(), "missing")
    )
    return payloads.award_pages(responses).select(
        *_PAGE_KEY,
        is_valid.alias("is_good"),
        when(is_valid & ~has_no_awards, array_size("records"))
        .otherwise(0)
        .alias("records"),
        stop_reason.alias("stop_reason"),
        when(stop_reason.isNull(), linked_page).alias("next_page"),
    )


def _find_reachable_pages(links: DataFrame) -> DataFrame:
    """Find the pages reachable from page 0, excluding page 0 itself, by pointer doubling.

    Each iteration marks the targets of reached pages as reached and replaces every pointer with its target's.
    This doubles the number of links a pointer spans, so a chain of n pages takes about log2(n) iterations.
    """
    state = links.select(*_PAGE_KEY, "next_page", (col("page") == 0).alias("reached"))
    with Scratch(links.sparkSession) as scratch:
        prev_reached_count = None
        while True:
            targets = state.select(
                *_CHAIN_KEY,
                col("page").alias("next_page"),
                col("next_page").alias("beyond"),
            )
            doubled = state.join(targets, [*_CHAIN_KEY, "next_page"], "left")
            doubled = doubled.select(
                *_PAGE_KEY, col("beyond").alias("next_page"), "reached"
            )
            marked = state.filter("reached AND next_page IS NOT NULL")
            marked = marked.select(
                *_CHAIN_KEY, col("next_page").alias("page"), "reached"
            )
            merged = union_all([doubled, marked]).groupBy(*_PAGE_KEY)
            state = scratch.save(
                merged.agg(F.max("next_page"), bool_or("reached")).toDF(*state.columns)
            )
            reached_count, pointer_count = (
                state.filter("reached").agg(count("*"), count("next_page")).first()
            )
            if not pointer_count or reached_count == prev_reached_count:
                return materialize(
                    state.filter("reached AND page != 0").select(*_PAGE_KEY)
                )
            prev_reached_count = reached_count
