"""A synthetic crawl of seven movies, small enough to compute every table and query result by hand."""

from tests.building import (
    awards_body,
    cast_body,
    make_responses,
    listing_body,
    movie_body,
    person_body,
)

GLOBES = "Golden Globes, USA"
BAFTA = "BAFTA Awards"
GLOBES_FILM = (GLOBES, "Film", "Winner")
GLOBES_SCORE = (GLOBES, "Score", "Winner")
BAFTA_FILM = (BAFTA, "Film", "Winner")
BAFTA_SOUND = (BAFTA, "Sound", "Winner")
BAFTA_NOMINATION = (BAFTA, "Film", "Nominee")
MOCK_PRIZE = (BAFTA, "WORST Sequel", "Winner")

MOVIES = {
    "m1": ("Zephyr", ["Drama", "Crime"], 2017, 100, 7.0, "A lonely robot finds love."),
    "m2": ("amber Road", ["Drama"], 2018, 121, 8.0, "Love and war in a café."),
    "m3": ("Élan", ["Drama"], 2016, None, 9.0, "A lovely sci-fi tale."),
    "m4": ("Big Laugh", ["Comedy", "Drama"], 2019, 90, 7.5, "The ROBOT war."),
    "m5": ("Quiet", ["Comedy"], 2020, 95, 6.1, None),
    "m6": ("Borderline", ["Crime"], 2021, 80, 6.0, "A robot heist."),
    "m7": ("Heist", ["Crime"], 2021, 110, 10.0, "An AI is on the run."),
}
FIVE_WRITERS = [(f"w{number}", "Writer") for number in range(1, 6)]
CASTS = {
    "m1": [
        ("d1", "Director"),
        ("a1", "Hero"),
        ("w1", "Writer"),
        ("a2", "Friend"),
        ("d1", "Cameo"),
    ],
    "m2": [("d1", "Director"), ("a1", "Hero"), ("d2", "Extra"), ("a3", None)],
    "m3": [("d1", "Director"), ("d3", "Director"), ("d2", "Extra")],
    "m4": [
        ("d2", "Director"),
        ("d1", "Cameo"),
        ("a2", "Clown"),
        *FIVE_WRITERS,
        ("a4", "Ninth"),
    ],
    "m5": [("d2", "Director"), ("d1", "Cameo"), ("a1", "Lead")],
    "m6": [("d2", "Director"), ("a5", "Thief"), ("w1", "Writer")],
    "m7": [("a2", "Lead"), ("d2", "Director"), ("a1", "Cop")],
}
AWARD_PAGES = {
    "m1": [
        awards_body(GLOBES_FILM, GLOBES_SCORE, next_page=1),
        awards_body(BAFTA_FILM, GLOBES_FILM),
    ],
    "m2": [
        awards_body(GLOBES_FILM, GLOBES_SCORE, next_page=1),
        awards_body(BAFTA_FILM),
    ],
    "m3": [
        awards_body(GLOBES_FILM, GLOBES_SCORE, next_page=1),
        awards_body(BAFTA_SOUND),
    ],
    "m4": [
        awards_body(GLOBES_FILM, GLOBES_FILM, next_page=1),
        awards_body(GLOBES_SCORE, BAFTA_NOMINATION, next_page=2),
        awards_body(MOCK_PRIZE),
    ],
    "m5": [awards_body()],
    "m6": [awards_body(BAFTA_FILM)],
    "m7": [awards_body()],
}
PEOPLE = {
    "a1": ("Ada", "1992-12-31"),
    "a2": ("Bo", "1972-01-01"),
    "a3": ("Cy", None),
    "a4": ("Dee", "1985-02-02"),
    "a5": ("Eli", "1980-05-05"),
    "d1": ("Fen", "-"),
    "d2": ("Gil", "1971-03-03"),
    "d3": ("Hal", "1960-07-07"),
}

REQUESTS = [
    ("year", "2017", listing_body("m1", "m2", "m3")),
    ("year", "2021", listing_body("m4", "m5", "m6", "m7")),
    *(("movie", movie_id, movie_body(*values)) for movie_id, values in MOVIES.items()),
    *(("cast", movie_id, cast_body(*roles)) for movie_id, roles in CASTS.items()),
    *(("awards", movie_id, *pages) for movie_id, pages in AWARD_PAGES.items()),
    *(
        ("person", person_id, person_body(*values))
        for person_id, values in PEOPLE.items()
    ),
]
RESPONSES = make_responses(REQUESTS)
