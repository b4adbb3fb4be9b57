"""Edge-case data for all input tables. All values, including the malformed text, are synthetic."""

import json
import random

from tests.building import (
    START_TIME,
    awards_body,
    cast_body,
    make_responses,
    listing_body,
    movie_body,
    person_body,
    make_response,
)

FITS, TOO_LONG = "🎬" * 255, "x" * 256
BAFTA_WIN = ("BAFTA Awards", "Film", "Winner")
BAFTA_NOMINATION = ("BAFTA Awards", "Film", "Nominee")

MALFORMED_BODIES = [
    None,
    "",
    "  \n",
    "null",
    "7",
    "[]",
    '[{"results": {"title": "Listed"}}]',
    "<html>Bad gateway</html>",
    '{"results": {"title": "Cut',
    '{"results": [{"imdb_id": "m1"}',
    '{"results": {"name": "Trailing", "rating": 9}} text',
    '{"results": [{"imdb_id": "m1", "award": "Twice"}]}{"results": []}',
    "{'results': {'name': 'Quoted'}}",
    "{}",
    '{"detail": "No such record"}',
    '{"Results": {"name": "Capital"}}',
    '{"results": null, "count": 0}',
    '{"results": "unavailable"}',
    '{"results": "unavailable", "count": 0}',
    '{"results": "{}"}',
    '{"results": 0}',
    '{"results": [ ]}',
    '{"results": {\n}}',
    '{"results": {"roles": []}}',
    '{"results": {"roles": {"role": "Director"}}}',
    '{"results": {"unknown": 1}}',
    '{"results": [null, 1, "text", [], {"imdb_id": "m2", "award": "Odd company"}]}',
]

LISTINGS = [
    ("year", "2009", listing_body("m-early")),
    ("year", "2010", listing_body()),
    ("year", "2010", listing_body("m1", None, "m1", "m2", "never fetched", "100%")),
    ("year", "2010", listing_body("m3")),
    (
        "year",
        "2011",
        listing_body(*(f"m{number}" for number in range(52))),
        listing_body("m-page-1"),
    ),
    ("year", "02012", listing_body("m4")),
    ("year", "99999999999", listing_body("m5")),
    ("year", "soon", listing_body(TOO_LONG)),
]
MOVIES = [
    ("movie", "m1", movie_body("Too low at first", rating=6)),
    (
        "movie",
        "m1",
        movie_body(
            "No genre yet", genres=[], description="Robot love, from another response."
        ),
    ),
    (
        "movie",
        "m1",
        movie_body("Accepted", ["Drama", None, "Crime", "Drama"], imdb_id="m-other"),
    ),
    ("movie", "m1", movie_body("Later", ["Comedy"], rating=9.9, description="STRASSE")),
    (
        "movie",
        "m2",
        json.dumps(
            movie_body(FITS, ["Crime", "drama"], "2017", "0095", 7),
            indent=1,
            ensure_ascii=False,
        ),
    ),
    ("movie", "m3", movie_body(TOO_LONG)),
    (
        "movie",
        "m4",
        movie_body(None, [None, "Épopée", "Drama"], "TBA", "95 min", 6.000001, None),
    ),
    ("movie", "m5", movie_body("", [TOO_LONG], description="")),
    ("movie", "m6", movie_body(year=2017.0, length=-5, description="é" * 32768)),
    ("movie", "m6", movie_body(year="-5", length=2**31, description="é" * 32767 + ".")),
    ("movie", "m7", movie_body(year=" 2017", length=True, rating="7.5")),
    ("movie", "m8", movie_body(year=[2017], length={"minutes": 1}, rating=True)),
    ("movie", "m9", movie_body(rating=None)),
    ("movie", "m10", movie_body(gen="Drama")),
    ("movie", "m11", movie_body(gen={"genre": "Drama"})),
    ("movie", "m12", movie_body(gen=["Drama", {"genre": "Crime"}, {}], year="2017\n")),
    ("movie", "s1", movie_body("Fell", rating=5.5)),
    (
        "movie",
        "s2",
        movie_body(
            "Zebra", year=2018, length=100, rating=7.0, description="Never replaces"
        ),
    ),
    ("movie", "s9", movie_body(genres=[], description="A new café for a stored movie")),
    ("movie", TOO_LONG, movie_body(description="love")),
    ("movie", "", movie_body("Empty id")),
]
CASTS = [
    (
        "cast",
        "m1",
        cast_body(
            ("w1", "Writer"), ("d1", "Director"), ("d2", "Director"), ("d3", "Director")
        ),
    ),
    (
        "cast",
        "m1",
        cast_body(
            ("a1", TOO_LONG),
            ("a1", FITS),
            ("a1", "Again"),
            (None, "Nobody"),
            (TOO_LONG, None),
        ),
    ),
    (
        "cast",
        "m2",
        cast_body(
            (None, "Director"),
            ("d2", "director"),
            ("a2", "Writer "),
            ("a3", None),
            ("", ""),
        ),
    ),
    ("cast", "m3", cast_body(*((f"a{number}", "Crowd") for number in range(12)))),
    (
        "cast",
        "m4",
        {
            "results": {
                "roles": [
                    None,
                    "text",
                    {"role": "Director", "actor": "d9"},
                    {"actor": {}},
                ]
            }
        },
    ),
    (
        "cast",
        "s1",
        cast_body(("p1", "Would overwrite"), ("p9", "Director"), ("a1", "New")),
    ),
    ("cast", TOO_LONG, cast_body(("a20", "Director"))),
]
AWARDS = [
    (
        "awards",
        "m1",
        awards_body(
            BAFTA_NOMINATION, (TOO_LONG, "Film", "Winner"), BAFTA_WIN, BAFTA_WIN
        ),
    ),
    (
        "awards",
        "m2",
        awards_body(
            (None, "Film", None),
            ("Worst Fest", "Film", "Winner"),
            ("Fair", "BratWORST", None),
        ),
    ),
    (
        "awards",
        "m3",
        awards_body(
            (None, "Film", None), ("Fair", None, "Winner"), ("", "", ""), count=None
        ),
    ),
    (
        "awards",
        "m4",
        awards_body(("Uncounted", "Film", "Winner"), count=0, next_page=1),
        awards_body(BAFTA_WIN),
    ),
    ("awards", "m5", awards_body(BAFTA_WIN, next_page=0)),
    (
        "awards",
        "m6",
        awards_body(BAFTA_WIN, next_page=2),
        awards_body(next_page=2),
        awards_body(next_page=1),
    ),
    (
        "awards",
        "m7",
        awards_body(BAFTA_WIN, next_page=1),
        "<html>",
        awards_body(BAFTA_WIN),
    ),
    ("awards", "m8", awards_body(BAFTA_WIN, next_page=5)),
    (
        "awards",
        "m9",
        awards_body(BAFTA_WIN, next_page="1&size=50"),
        awards_body(BAFTA_WIN),
    ),
    ("awards", "m10", awards_body(BAFTA_WIN, next_page=10**12)),
    (
        "awards",
        "m11",
        *(awards_body(BAFTA_WIN, next_page=page + 1) for page in range(9)),
        awards_body(count=0),
    ),
    ("awards", "s1", awards_body(BAFTA_WIN, ("BAFTA Awards", "Film", "winner"))),
    ("awards", TOO_LONG, awards_body(("Only here", "Film", "Winner"))),
]
BIRTH_DATES = [None, "", "-", "7", "19", "1990", "19xx-01-01", "0000-00-00"]
PERSONS = [
    ("person", "w1", person_body(TOO_LONG)),
    ("person", "w1", person_body(FITS, "-123")),
    ("person", "d2", person_body(TOO_LONG)),
    ("person", "", person_body(None, " 1990")),
    *(
        ("person", f"a{number}", person_body("Namesake", date))
        for number, date in enumerate(BIRTH_DATES)
    ),
    ("person", "a0", '{"results": {"name": "\\u004eamesake"}}'),
    ("person", "a1", person_body("Renamed")),
]
MALFORMED_RESPONSES = [
    (kind, "2013" if kind == "year" else "m13", body)
    for kind in ("year", "movie", "cast", "awards", "person", "other/kind=1")
    for body in MALFORMED_BODIES
]


def _build_responses() -> list[tuple]:
    rows = make_responses(
        [*LISTINGS, *MOVIES, *CASTS, *AWARDS, *PERSONS, *MALFORMED_RESPONSES]
    )
    rows.append(make_response(900, "awards", "m12", awards_body(BAFTA_WIN), page=1))
    rows += rows[::3]
    random.Random(1).shuffle(rows)
    return rows


TITLES = [
    None,
    "",
    "Zebra",
    "zebra",
    " Zebra",
    "Élan",
    "elan",
    "10",
    "9",
    "a-b",
    "a b",
    "ab",
    "Straße",
    "Øre",
    FITS,
]
GENRES = ["Drama", "Drama", "Drama", "drama", "Dráma", "Drama ", None, "Crime"]
PLOTS = [
    None,
    "",
    "The and a.",
    "Love, LOVE and lovely war in a Café.",
    "robot's sci-fi\nunit_9 1987 straße ßx",
    f"{'r' * 84} {'o' * 85} {'ß' * 43} sørvel МИРЕЛЬ 星の森 cafés",
    "war",
    "war",
]
INVALID_KEYWORDS = ["", None, "two words", "war\n"]
KEYWORDS = [
    "love",
    "love",
    "CAFÉ",
    "love-war",
    "the",
    "AI",
    "-",
    "r" * 84,
    "星の森",
    "ssx",
    *INVALID_KEYWORDS,
]
REQUEST_PARAMS = [
    *(
        ("genre", genre, None)
        for genre in ("Drama", "Crime", "Family", "drama", "Horror", None)
    ),
    *(
        ("event", event, "ignored")
        for event in ("BAFTA Awards", "Kids' Choice Awards, USA", "BAFTA Awards ")
    ),
    *(
        ("keyword", text, None)
        for text in (*KEYWORDS, "war love robot", "robot, WAR; love", "war nothing")
    ),
    *(
        ("age", "1", max_age)
        for max_age in (
            "120",
            "120.0",
            "120.5",
            " 30 ",
            "30\t",
            "30.",
            ".5",
            "1e1",
            "+30",
            "",
            None,
        )
    ),
    *(
        ("age", min_age, max_age)
        for min_age, max_age in (
            ("29.5", "30.5"),
            ("30.2", "30.8"),
            ("50", "30"),
            ("0", "030"),
        )
    ),
    ("Genre", "Drama", None),
    (None, "Drama", None),
]
ROLES = ["Director", "Director", None, "director", "", "Hero", "Héro", "Hero "]
REQUESTS = [
    (request_id, START_TIME, *params)
    for request_id, params in enumerate(REQUEST_PARAMS)
]

TABLES = {
    "api_responses": _build_responses(),
    "movies": [
        (
            f"s{number}",
            TITLES[number % len(TITLES)],
            GENRES[number % len(GENRES)],
            (2016, 2017, 2018, None, 2021)[number % 5],
            (None, 0, 100, 2**31 - 1, 2**31 - 1, -3)[number % 6],
            (7.0004, 8.1, 7.0, None, 10.0, 6.9999, 7.3)[number % 7],
        )
        for number in range(45)
    ],
    "descriptions": [(f"s{number}", plot) for number, plot in enumerate(PLOTS)]
    + [("gone", "love without a movie")],
    "awards": [
        (0, *BAFTA_WIN),
        (2, *BAFTA_WIN),
        (3, None, "Film", "Winner"),
        (4, "bafta awards", "Film", "Winner"),
        (5, None, "Film", None),
        (6, "Unused", None, "Nominee"),
    ],
    "movie_awards": [
        (movie_id, award_id)
        for index, movie_id in enumerate(
            [*(f"s{number}" for number in range(42)), "gone"]
        )
        for award_id in (0, 2, 3, 4, 5, 40)
        if (index + award_id) % 5
    ],
    "people": [(f"p{number}",) for number in range(1, 11)],
    "actors": [
        (
            f"p{number}",
            (None, "Namesake", 'Quote"s ')[number % 3],
            (30, 50, None, -9, 51, 1, 120, 2022)[number],
        )
        for number in range(8)
    ],
    "directors": [
        (f"p{number}", "Namesake" if number else None) for number in (0, 1, 2, 3, 8, 11)
    ],
    "credits": [
        (f"p{person_index}", movie_id, ROLES[(movie_index + person_index) % len(ROLES)])
        for movie_index, movie_id in enumerate(
            [*(f"s{number}" for number in range(40)), "gone"]
        )
        for person_index in range(9)
        if movie_index % (person_index + 1) == 0 or movie_index == person_index
    ],
    "search_keywords": [
        (10 * number, keyword) for number, keyword in enumerate(KEYWORDS)
    ],
    "user_requests": REQUESTS + REQUESTS[::2],
}
