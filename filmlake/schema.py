"""Table definitions: columns, keys, dependencies and clustering columns."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

MAX_TEXT_CHARACTERS = 255
MAX_DESCRIPTION_BYTES = 65_535

# Role and outcome values with special meaning in the API data.
DIRECTOR = "Director"
WRITER = "Writer"
WINNER = "Winner"

# Sort keys that define crawl order for responses and their list entries. "First" always means lowest in this order.
RESPONSE_ORDER = ("seq", "page")
ENTRY_ORDER = ("seq", "page", "pos")

# Columns that uniquely identify an award. Awards have no year or recipient.
AWARD_NATURAL_KEY = ("event_name", "award", "outcome")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, keys and file layout.

    ``parents`` must be loaded before the table. ``layout`` lists the clustering columns that its files are sorted by,
    which enables data skipping for filters on them. ``foreign_keys`` pairs each foreign key column with the parent
    table whose primary key it references.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    parents: tuple["Table", ...] = ()
    layout: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, "Table"], ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def text_columns(self) -> list[str]:
        return [
            column
            for column, data_type in self.columns.items()
            if data_type == "string"
        ]

    @property
    def value_columns(self) -> list[str]:
        return [column for column in self.columns if column not in self.key]


MOVIES = Table(
    "movies",
    {
        "movie_id": "string",
        "title": "string",
        "genre": "string",
        "release_year": "int",
        "movie_length": "int",
        "rating": "double",
    },
    key=("movie_id",),
    layout=("rating",),
)
PEOPLE = Table("people", {"person_id": "string"}, key=("person_id",))
AWARDS = Table(
    "awards",
    {
        "award_id": "bigint",
        "event_name": "string",
        "award": "string",
        "outcome": "string",
    },
    key=("award_id",),
    layout=("outcome", "event_name"),
)
DESCRIPTIONS = Table(
    "descriptions",
    {"movie_id": "string", "description": "string"},
    key=("movie_id",),
    parents=(MOVIES,),
    foreign_keys=(("movie_id", MOVIES),),
)
MOVIE_AWARDS = Table(
    "movie_awards",
    {"movie_id": "string", "award_id": "bigint"},
    key=("movie_id", "award_id"),
    parents=(AWARDS,),
)
ACTORS = Table(
    "actors",
    {"actor_id": "string", "full_name": "string", "age": "int"},
    key=("actor_id",),
    parents=(PEOPLE,),
    layout=("age",),
    foreign_keys=(("actor_id", PEOPLE),),
)
DIRECTORS = Table(
    "directors",
    {"director_id": "string", "full_name": "string"},
    key=("director_id",),
    parents=(PEOPLE,),
    foreign_keys=(("director_id", PEOPLE),),
)
CREDITS = Table(
    "credits",
    {"person_id": "string", "movie_id": "string", "role_name": "string"},
    key=("person_id", "movie_id"),
    parents=(MOVIES, PEOPLE),
    layout=("role_name",),
    foreign_keys=(("movie_id", MOVIES), ("person_id", PEOPLE)),
)
CATALOG_TABLES = (
    MOVIES,
    PEOPLE,
    AWARDS,
    DESCRIPTIONS,
    MOVIE_AWARDS,
    ACTORS,
    DIRECTORS,
    CREDITS,
)

# Categorical columns that queries filter and group by, mapped to their tables.
LABEL_COLUMNS = {
    "genre": MOVIES,
    "event_name": AWARDS,
    "outcome": AWARDS,
    "role_name": CREDITS,
}

REJECTS = Table(
    "rejects",
    {
        "record_key": "array<string>",
        "reason": "string",
        "seq": "bigint",
        "page": "int",
        "pos": "int",
        "table_name": "string",
    },
    key=("table_name", "seq", "page", "pos", "record_key", "reason"),
)
RESPONSES = Table(
    "api_responses",
    {
        "seq": "bigint",
        "page": "int",
        "request_key": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
        "kind": "string",
    },
    key=RESPONSE_ORDER,
)
REFETCHED_RESPONSES = Table("refetch_responses", RESPONSES.columns, key=RESPONSE_ORDER)
KEYWORDS = Table(
    "search_keywords",
    {"keyword_pos": "bigint", "keyword": "string"},
    key=("keyword_pos",),
)
USER_REQUESTS = Table(
    "user_requests",
    {
        "request_id": "bigint",
        "asked_at": "timestamp_ntz",
        "question": "string",
        "first_input": "string",
        "second_input": "string",
    },
    key=("request_id",),
)


def split_by_dependency(tables: Iterable[Table]) -> tuple[list[Table], list[Table]]:
    """Split tables into those without parents and those with. Tables within a group do not depend on each other."""
    tables = list(tables)
    return [table for table in tables if not table.parents], [
        table for table in tables if table.parents
    ]
