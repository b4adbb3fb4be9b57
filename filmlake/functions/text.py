"""Text expressions for tokenization, keyword matching, length checks and collation."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collate,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    transform,
    translate,
    when,
)

from filmlake.schema import MAX_TEXT_CHARACTERS

# Words too common to search for.
STOPWORDS = tuple(
    "about are com for from how that the this und was what when where who will with www".split()
)

# Accent-folding map: accented letters and the ASCII equivalents used for search.
ACCENTED_LETTERS = "áàâäçéèêëíìîïñóòôöúùûü"
PLAIN_LETTERS = "aaaaceeeeiiiinoooouuuu"

_WORD_CHARACTERS = r"\p{L}\p{N}_"


@dataclass(frozen=True)
class Tokenizer:
    """Splits text into search terms. Descriptions and keywords must use the same tokenizer.

    A term is a sequence of letters, numbers and underscores, lowercased and stripped of common accents.
    No stemming is applied.
    """

    min_length: int = 3
    max_length: int = 84
    stopwords: tuple[str, ...] = STOPWORDS

    def occurrences(self, text: Column) -> Column:
        """Return all terms in order, including duplicates. Returns null for null input."""
        words = regexp_extract_all(lower(text), lit(f"[{_WORD_CHARACTERS}]+"), 0)
        return F.filter(transform(words, _strip_accents), self._is_term)

    def terms(self, text: Column) -> Column:
        """Return the distinct terms in the text."""
        return array_distinct(self.occurrences(text))

    def _is_term(self, word: Column) -> Column:
        return length(word).between(self.min_length, self.max_length) & ~word.isin(
            *self.stopwords
        )


DEFAULT_TOKENIZER = Tokenizer()


def _strip_accents(word: Column) -> Column:
    # translate() is slow, so skip it for the common case of ASCII words (one byte per character).
    unaccented = replace(
        translate(word, ACCENTED_LETTERS, PLAIN_LETTERS), lit("ß"), lit("ss")
    )
    return when(octet_length(word) == length(word), word).otherwise(unaccented)


def is_single_word(text: Column) -> Column:
    """Return whether the text consists only of letters, numbers, underscores and hyphens. Never null."""
    return text.rlike(rf"\A[{_WORD_CHARACTERS}-]+\z").eqNullSafe(True)


def contains_ignoring_case(text: Column, substring: str) -> Column:
    """Return whether the text contains ``substring``, ignoring case. Never null."""
    return lower(text).contains(substring.lower()).eqNullSafe(True)


def is_none_of(text: Column, *values: str) -> Column:
    """Return whether the text is not in ``values``. Unlike ``NOT IN``, this is true for null."""
    return text.isNull() | ~text.isin(*values)


def any_too_long(*columns: str) -> Column:
    """Return whether any of the columns exceeds the catalogue's character limit. Never null."""
    return reduce(
        or_, (length(column) > MAX_TEXT_CHARACTERS for column in columns)
    ).eqNullSafe(True)


def collate_alphabetically(column: str) -> Column:
    """Apply the case- and accent-insensitive Unicode root collation to the column."""
    return collate(column, "UNICODE_CI_AI")
