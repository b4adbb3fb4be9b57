"""Business rules for filtering loaded records and validating user input."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

# Allowed values for query parameters.
GENRES = ("Adventure", "Family", "Fantasy", "Crime", "Drama", "Comedy", "Thriller")
EVENTS = (
    "Golden Globes, USA",
    "BAFTA Awards",
    "Academy Awards, USA",
    "Kids' Choice Awards, USA",
)
MIN_AGE = 1
MAX_AGE = 120

# Default crawl scope within the yearly listings.
FIRST_YEAR = 2010
LAST_YEAR = 2021
MOVIES_PER_YEAR = 50

DIRECTOR_PICKS = ("first", "matched")


@dataclass(frozen=True)
class LoadRules:
    """Rules that determine which records are loaded into the catalog.

    Attributes:
        rating_above: Exclusive minimum rating for loading a movie and its description.
        billed_roles: Number of top-billed roles per cast used to populate actors and credits.
        director_places: Number of top-billed roles searched for a director.
        director_pick: ``"first"`` stores the first-listed person of a cast that has a director, regardless of
            that person's role; ``"matched"`` stores the people with the director role.
        blocked_word: Awards whose name contains this word (case-insensitive) are excluded.
        as_of_year: Reference year for computing ages.
    """

    rating_above: float = 6.0
    billed_roles: int = 8
    director_places: int = 3
    director_pick: str = "first"
    blocked_word: str = "worst"
    as_of_year: int = 2022

    def __post_init__(self):
        require_choice("director_pick", self.director_pick, DIRECTOR_PICKS)
        if not 0 <= self.director_places <= self.billed_roles:
            raise ValueError("director_places must lie between 0 and billed_roles")


def require_choice(name: str, value: str, choices: tuple[str, ...]) -> None:
    """Raise ``ValueError`` unless ``value`` exactly matches one of ``choices``."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {list(choices)}, not {value!r}")


def require_ages(*ages: float) -> None:
    """Raise ``ValueError`` unless every age is a number within the allowed range."""
    for age in ages:
        if not isinstance(age, (int, float)) or not MIN_AGE <= age <= MAX_AGE:
            raise ValueError(
                f"an age must be a number from {MIN_AGE} to {MAX_AGE}, not {age!r}"
            )


def require_keywords(keywords: Sequence[str]) -> None:
    """Raise ``ValueError`` unless every keyword is a single word, possibly hyphenated."""
    if isinstance(keywords, str):
        raise ValueError(f"keywords must be a list of words, not the text {keywords!r}")
    for keyword in keywords:
        if not isinstance(keyword, str) or not re.fullmatch(r"[\w-]+", keyword):
            raise ValueError(f"a keyword must be a single word, not {keyword!r}")


DEFAULT_RULES = LoadRules()
