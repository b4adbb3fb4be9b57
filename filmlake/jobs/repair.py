"""Repair an incomplete crawl by refetching missing or unusable responses."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from filmlake.jobs.crawl import refetch
from filmlake.jobs.decoding import DecodedCrawl, as_decoded
from filmlake.jobs.load import merge_responses
from filmlake.operators.frames import union_all
from filmlake.plans.crawl import (
    ledger_of,
    build_request_ledger,
    get_completed_requests,
    find_pending_in_ledgers,
    get_required_requests,
)
from filmlake.rules import DEFAULT_RULES, LoadRules
from filmlake.sources.catalog import Catalog
from filmlake.sources.landing import Landing
from filmlake.sources.service import MOVIE_KINDS, Source
from filmlake.sources.versions import publish
from filmlake.workspace import Scratch, run_concurrently

_REQUEST = ["kind", "request_key"]


class RepairResult(NamedTuple):
    """The merge's row counts, the number of ``requests`` sent, and the number still pending (``unsettled``)."""

    row_counts: DataFrame
    requests: int
    unsettled: int


def refetch_and_merge(
    crawl: DataFrame | DecodedCrawl,
    source: Source,
    catalog: Catalog,
    output_path: str,
    rules: LoadRules = DEFAULT_RULES,
) -> RepairResult:
    """Refetch each request without a usable response once, then merge the original and new responses together.

    A recovered cast may reference new people, who are then fetched too. Under ``output_path``, new responses land in
    ``answers`` and requests that are still pending are published to ``unsettled``. A rerun retries only those. The
    crawl is parsed once, both to find the pending requests and to merge.
    """
    landing = Landing(catalog.spark, f"{output_path}/answers")
    landing.create()
    with as_decoded(crawl, rules) as decoded, Scratch(catalog.spark) as scratch:
        responses = decoded.responses
        kinds = (*MOVIE_KINDS, "person")
        last_seq = responses.agg(F.max("seq")).first()[0]
        by_kind = dict(
            zip(
                kinds,
                run_concurrently(
                    catalog.spark, (partial(decoded.of, kind) for kind in kinds)
                ),
            )
        )
        required = get_required_requests(responses, by_kind["cast"], rules)
        completed = get_completed_requests(by_kind)
        missing = scratch.save(required.join(completed, _REQUEST, "left_anti"))
        checked, sent = [missing], []

        def build_refetch_ledger() -> DataFrame:
            return scratch.save(
                build_request_ledger(_shift_seq_after(last_seq, landing.read()), rules)
            )

        def find_new_pending(ledger: DataFrame) -> DataFrame:
            """Return newly required requests without a usable response. Each is checked against the crawl only once."""
            candidates = ledger.filter("wanted AND settled IS NOT TRUE").select(
                *_REQUEST
            )
            unseen = scratch.save(
                candidates.join(union_all(checked), _REQUEST, "left_anti")
            )
            if unseen.isEmpty():
                return unseen
            checked.append(unseen)
            # The semi join lets Spark broadcast a few requests instead of shuffling all completed ones.
            return scratch.save(
                unseen.join(
                    completed.join(unseen, _REQUEST, "left_semi"), _REQUEST, "left_anti"
                )
            )

        refetch_ledger = build_refetch_ledger()
        still_missing = missing.join(
            refetch_ledger.filter("settled"), _REQUEST, "left_anti"
        )
        to_fetch = scratch.save(still_missing.union(find_new_pending(refetch_ledger)))
        while not to_fetch.isEmpty():
            refetch(source, landing, to_fetch)
            sent.append(to_fetch)
            refetch_ledger = build_refetch_ledger()
            to_fetch = find_new_pending(refetch_ledger)
        # Every request still pending was sent in this run, so attempts only need to be counted for the sent requests.
        requests = scratch.save(union_all(sent)) if sent else to_fetch
        pending = find_pending_in_ledgers(
            ledger_of(requests, responses), refetch_ledger.drop("wanted")
        )
        totals = requests.count(), publish(pending, f"{output_path}/unsettled").count()
        with decoded.joined_by(_shift_seq_after(last_seq, landing.read())) as repaired:
            return RepairResult(merge_responses(repaired, catalog, rules), *totals)


def _shift_seq_after(last_seq: int | None, responses: DataFrame) -> DataFrame:
    """Offset ``seq``, if necessary, so that all responses come after ``last_seq``."""
    min_seq = responses.agg(F.min("seq")).first()[0]
    offset = 0 if None in (last_seq, min_seq) else max(0, last_seq + 1 - min_seq)
    return responses.withColumn("seq", col("seq") + offset)
