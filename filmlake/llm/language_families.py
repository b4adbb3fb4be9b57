"""The language family tree, built from known families, with oversized nodes clustered by spelling similarity."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from filmlake.llm.arrays import principal_coordinates

# ISO 639-1 language codes, grouped by family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
    "austronesian": ("id", "ms", "tl"),
}

# A node with n children needs n (n - 1) / 2 SVMs, so capping n keeps the total linear in the number of languages.
MAX_BRANCHING_FACTOR = 12


class Family(NamedTuple):
    """A node in the family tree. A leaf, which has no ``members``, is a language."""

    name: str
    members: tuple["Family", ...] = ()

    def languages(self) -> list[str]:
        return [
            language
            for child in self.members
            for language in child.languages() or [child.name]
        ]

    def choices(self) -> Iterator["Family"]:
        """Yield the internal nodes of this subtree in pre-order."""
        if self.members:
            yield self
        for child in self.members:
            yield from child.choices()


def build_family_tree(
    languages: Iterable[str],
    families: Mapping[str, Sequence[str]],
    get_profile: Callable[[str], np.ndarray],
) -> Family:
    """Build a tree that groups languages into ``families``. An unlisted language forms its own family.

    If a node has more than ``MAX_BRANCHING_FACTOR`` children, they are clustered by profile similarity.
    """
    family_by_language = {
        code: family for family, codes in families.items() for code in codes
    }
    members_by_family = {}
    for family, language in sorted(
        (family_by_language.get(language, language), language) for language in languages
    ):
        members_by_family.setdefault(family, []).append(Family(language))
    return Family(
        "",
        _cluster_families(
            [
                Family(name, _cluster_families(members, get_profile))
                for name, members in members_by_family.items()
            ],
            get_profile,
        ),
    )


def _cluster_families(
    members: list[Family], get_profile: Callable[[str], np.ndarray]
) -> tuple[Family, ...]:
    if len(members) <= MAX_BRANCHING_FACTOR:
        return tuple(members)
    vectors = np.array(
        [
            sum(map(get_profile, member.languages() or [member.name]))
            for member in members
        ]
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    clusters = [np.arange(len(members))]
    while (
        len(clusters) < MAX_BRANCHING_FACTOR
        and len(clusters[-1]) > MAX_BRANCHING_FACTOR
    ):
        clusters = sorted(
            [*clusters[:-1], *_bisect_cluster(vectors, clusters[-1])], key=len
        )
    # A language that formed its own family becomes a leaf, since its cluster now serves as its family.
    members = [
        Family(member.name) if member.languages() == [member.name] else member
        for member in members
    ]
    member_groups = [
        [members[row] for row in rows] for rows in sorted(clusters, key=min)
    ]
    return tuple(
        Family(f"like {group[0].name}", _cluster_families(group, get_profile))
        for group in member_groups
    )


def _bisect_cluster(vectors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Split rows along their first principal component, maximising between-cluster variance.

    Each side gets at least a fifth of the rows, rounded down, to avoid very unbalanced splits.
    """
    coordinates = principal_coordinates(vectors[rows])
    order = np.argsort(coordinates, kind="stable")
    left_sizes = np.arange(len(rows) // 5, len(rows) - len(rows) // 5 + 1)
    separation = np.cumsum(coordinates[order])[left_sizes - 1] ** 2 / (
        left_sizes * (len(rows) - left_sizes)
    )
    return map(np.sort, np.split(rows[order], [left_sizes[separation.argmax()]]))
