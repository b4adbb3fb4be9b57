"""Cache a crawl's decoded responses so that its JSON is parsed once and shared across jobs."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col

from filmlake.plans import loading
from filmlake.rules import DEFAULT_RULES, LoadRules
from filmlake.schema import ACTORS, DIRECTORS, Table
from filmlake.sources import payloads
from filmlake.workspace import Scratch


class DecodedCrawl:
    """Lazily decodes each response kind and caches the result until the ``with`` block exits."""

    def __init__(
        self,
        responses: DataFrame,
        rules: LoadRules = DEFAULT_RULES,
        with_descriptions: bool = True,
    ):
        self.responses = responses
        self.rules = rules
        self._with_descriptions = with_descriptions
        self._scratch = Scratch(responses.sparkSession)
        self._locks = {
            key: Lock() for key in (*payloads.RESULT_SCHEMAS, ACTORS, DIRECTORS)
        }
        self._decoded: dict[str, DataFrame] = {}
        self._verdicts: dict[Table, DataFrame] = {}

    def __enter__(self) -> "DecodedCrawl":
        return self

    def __exit__(self, *exc_info) -> None:
        self._decoded.clear()
        self._verdicts.clear()
        self._scratch.__exit__(*exc_info)

    def of(self, kind: str) -> DataFrame:
        """Return the decoded responses of one kind, limited to the data the tables need.

        For persons, this is the best response per person, with ``settles`` indicating whether a first page exists.
        """
        with self._locks[kind]:
            if kind not in self._decoded:
                self._decoded[kind] = self._decode(kind)
            return self._decoded[kind]

    def person_verdicts(self, table: Table) -> DataFrame:
        """Return the validation results for the actors or directors table.

        They do not depend on stored rows, so they can be reused across merges.
        """
        with self._locks[table]:
            if table not in self._verdicts:
                validate = (
                    loading.actor_verdicts
                    if table is ACTORS
                    else loading.director_verdicts
                )
                roles = loading.billed_roles(self.of("cast"), self.rules)
                persons = self.of("person").drop("settles")
                self._verdicts[table] = self._scratch.save(
                    validate(roles, persons, self.rules)
                )
            return self._verdicts[table]

    @contextmanager
    def joined_by(self, responses: DataFrame) -> Iterator["DecodedCrawl"]:
        """Yield this crawl combined with additional responses, parsing only the additional ones."""
        with (
            DecodedCrawl(responses, self.rules, self._with_descriptions) as extra,
            _CombinedCrawl(self, extra) as combined,
        ):
            yield combined

    def _decode(self, kind: str) -> DataFrame:
        match kind:
            case "movie":
                decoded = payloads.movie_details(self.responses)
                decoded = (
                    decoded if self._with_descriptions else decoded.drop("description")
                )
            case "cast":
                decoded = loading.truncate_casts(
                    payloads.casts(self.responses), self.rules
                )
            case "awards":
                decoded = payloads.award_pages(self.responses).drop(
                    "next_link", "count_is_zero"
                )
            case "person":
                has_first_page = bool_or(col("page") == 0).alias("settles")
                decoded = loading.select_best_person_responses(
                    payloads.persons(self.responses), has_first_page
                )
            case _:
                raise ValueError(f"no table is loaded from {kind} responses")
        return self._scratch.save(decoded)


class _CombinedCrawl(DecodedCrawl):
    def __init__(self, crawl: DecodedCrawl, extra: DecodedCrawl):
        super().__init__(crawl.responses.unionByName(extra.responses), crawl.rules)
        self._parts = crawl, extra

    def _decode(self, kind: str) -> DataFrame:
        base, extra = (part.of(kind) for part in self._parts)
        if kind != "person":
            return base.unionByName(extra)
        candidates = base.join(extra, "person_id", "left_semi").unionByName(extra)
        best = self._scratch.save(
            loading.deduplicate_person_responses(candidates.drop("settles"))
        )
        completion_flags = candidates.groupBy("person_id").agg(
            bool_or("settles").alias("settles")
        )
        return base.join(extra, "person_id", "left_anti").unionByName(
            best.join(completion_flags, "person_id", "left")
        )


def as_decoded(
    crawl: DataFrame | DecodedCrawl, rules: LoadRules, with_descriptions: bool = True
) -> AbstractContextManager[DecodedCrawl]:
    """Return a context manager for the decoded crawl. A caller-supplied ``DecodedCrawl`` stays open on exit."""
    if isinstance(crawl, DataFrame):
        return DecodedCrawl(crawl, rules, with_descriptions)
    if crawl.rules != rules:
        raise ValueError("the crawl was decoded under other rules")
    return nullcontext(crawl)
