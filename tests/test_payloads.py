"""Fuzz-test the payload decoders against Python's JSON parser using randomly mutated response bodies."""

import json
import random
import re

import pytest

from filmlake.schema import RESPONSES
from filmlake.sources import payloads
from tests import small_crawl
from tests.building import make_df, movie_body, make_response
from tests.comparing import collect_sorted_rows

EDGE_CASE_VALUES = [
    None,
    True,
    0,
    0.0,
    0.5,
    -7,
    10**30,
    1e300,
    "",
    "0",
    "7",
    "é\n",
    [],
    {},
    [None],
    [[]],
    {"roles": []},
]


def mutate_json_value(value, rng: random.Random):
    """Return a copy of a JSON value with one random node, at any depth, replaced by an edge-case value."""
    if not value or not isinstance(value, (dict, list)) or rng.random() < 0.15:
        return rng.choice(EDGE_CASE_VALUES)
    mutated = value.copy()
    key = rng.choice(
        list(mutated) if isinstance(mutated, dict) else range(len(mutated))
    )
    mutated[key] = mutate_json_value(mutated[key], rng)
    return mutated


def mutate_text(text: str, rng: random.Random) -> str:
    index = rng.randrange(len(text) + 1)
    inserted = text[:index] + rng.choice('{}[],:"\\ \n0x') + text[index:]
    return rng.choice(
        [
            text[:index],
            text[index:],
            text[:index] + text[index + 1 :],
            inserted,
            inserted,
        ]
    )


@pytest.fixture(scope="module")
def damaged() -> list[tuple[str, str]]:
    rng, bodies = random.Random(0), []
    for kind, _, body, *_ in small_crawl.REQUESTS * 100:
        bodies.append((kind, json.dumps(mutate_json_value(body, rng))))
        bodies.append((kind, mutate_text(json.dumps(body), rng)))
    return bodies


@pytest.fixture(scope="module")
def responses(spark, damaged):
    return make_df(
        spark,
        RESPONSES.ddl,
        [
            make_response(seq, kind, "key", body)
            for seq, (kind, body) in enumerate(damaged)
        ],
    )


def to_float(value) -> float | None:
    return float(value) if type(value) in (int, float) else None


def to_int(value) -> int | None:
    is_integer = type(value) is int or (
        type(value) is str and re.fullmatch("[0-9]+", value)
    )
    return int(value) if is_integer and abs(int(value)) < 2**31 else None


def expected_status(kind: str, body: str) -> str:
    try:
        document = json.loads(body)
        results = document.get("results")
    except (ValueError, AttributeError):
        return "unreadable"
    content = (
        results.get("roles")
        if kind == "cast" and isinstance(results, dict)
        else results
    )
    if results is None:
        return "no_results"
    if (
        results in ([], {})
        or content == []
        or (kind == "awards" and to_float(document.get("count")) == 0)
    ):
        return "empty"
    expected_types = {
        "year": (list, list),
        "awards": (list, list),
        "cast": (dict, list),
    }.get(kind, (dict, dict))
    return "ok" if (type(results), type(content)) == expected_types else "wrong_shape"


def test_decoders_return_expected_status(responses, damaged):
    expected = [
        (seq, expected_status(kind, body)) for seq, (kind, body) in enumerate(damaged)
    ]
    assert len({status for _, status in expected}) == 5
    assert (
        collect_sorted_rows(payloads.with_status(responses), "seq", "status")
        == expected
    )

    decoders = (
        payloads.listings,
        payloads.movie_details,
        payloads.casts,
        payloads.award_pages,
        payloads.persons,
    )
    assert (
        sorted(
            (row.seq, row.status)
            for decode in decoders
            for row in decode(responses).collect()
        )
        == expected
    )


def test_malformed_field_does_not_affect_other_fields(responses, damaged):
    movies = {
        seq: json.loads(body)["results"]
        for seq, (kind, body) in enumerate(damaged)
        if kind == "movie" and expected_status(kind, body) == "ok"
    }
    details = payloads.movie_details(responses).filter(payloads.has_ok_status())
    assert collect_sorted_rows(
        details, "seq", "release_year", "movie_length", "rating"
    ) == [
        (
            seq,
            to_int(movie.get("year")),
            to_int(movie.get("movie_length")),
            to_float(movie.get("rating")),
        )
        for seq, movie in movies.items()
    ]


def test_accepts_duplicate_keys_and_rejects_trailing_text_in_new_session(spark):
    valid_body = json.dumps(movie_body("Last"))
    bodies = [
        f'{{"x": 1, "x": 2, "results": null, {valid_body[1:]}',
        f'{valid_body},"end of document"] junk',
        f"{valid_body}]",
    ]
    raw_df = make_df(
        spark.newSession(),
        RESPONSES.ddl,
        [make_response(seq, "movie", "m", body) for seq, body in enumerate(bodies)],
    )
    expected = [(0, "ok", "Last"), (1, "unreadable", None), (2, "unreadable", None)]
    assert (
        collect_sorted_rows(payloads.movie_details(raw_df), "seq", "status", "title")
        == expected
    )


def test_string_exceeding_parser_limit_is_not_truncated(spark):
    description = "a" * 8_999_999 + '🎬"\\\n' + "b" * 12_000_000
    body = json.dumps(
        movie_body('Long "one"', description=description, after=["", "\\"])
    )
    raw_df = make_df(
        spark,
        RESPONSES.ddl,
        [
            make_response(0, "movie", "m", body),
            make_response(1, "movie", "m", body[:-90]),
        ],
    )
    complete, truncated = sorted(payloads.movie_details(raw_df).collect())
    assert (complete.status, complete.title, complete.genres, truncated.status) == (
        "ok",
        'Long "one"',
        ["Drama"],
        "unreadable",
    )
    assert hash(complete.description) == hash(description)
