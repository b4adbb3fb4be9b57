"""Versioned datasets that are replaced atomically, without ever overwriting a file.

Every write goes to a new numbered directory, which is committed by writing a completion marker. A reader sees
either the old version or the new one, even if a writer fails midway. Superseded directories are left to the
owner's retention policy, because a reader may still be using them.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from filmlake.files import Location
from filmlake.workspace import ManagedFolder

_VERSION_NAME_PATTERN = re.compile(r"v(?P<last>\d{8})(-from(?P<first>\d+)|-\w+)?")
_COMPLETE_MARKER = "_COMPLETE"


class VersionStore:
    """Manages the numbered, write-once version directories under a path. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)
        self._own: dict[str, ManagedFolder] = {}

    def add(self, writer: DataFrameWriter, supersedes: Sequence[str] = ()) -> str:
        """Save the writer's rows as the next version, and return its path.

        It replaces the versions in ``supersedes``, which must be a suffix of :meth:`current`.
        """
        with self.adding(supersedes) as version_dir:
            writer.save(version_dir.path)
        return version_dir.path

    @contextmanager
    def adding(self, supersedes: Sequence[str] = ()) -> Iterator[Location]:
        """Yield the next version's directory, and commit it if the block exits without an error."""
        names = self._names()
        next_version = _parse_version_range(names[-1]).stop if names else 0
        version_dir = self._root / (
            f"v{next_version:08d}"
            + (
                f"-from{_parse_version_range(supersedes[0]).start}"
                if supersedes
                else ""
            )
        )
        yield version_dir
        (version_dir / _COMPLETE_MARKER).touch()
        self._own[version_dir.path] = ManagedFolder(version_dir.spark, version_dir.path)

    def remove_own(self, paths: Iterable[str]) -> None:
        """Delete the given versions if this instance wrote them. Other paths are ignored."""
        for path in self._own.keys() & set(paths):
            self._own.pop(path).remove()

    def current(self) -> list[str]:
        """Return the paths of the committed versions that have not been superseded, oldest first."""
        return list(self._newest_first())[::-1]

    def latest(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        return next(self._newest_first(), None)

    def generation(self) -> int:
        """Return a counter that is 0 before the first commit and increases with each commit."""
        latest = self.latest()
        return _parse_version_range(latest).stop if latest else 0

    def _newest_first(self) -> Iterator[str]:
        superseded_from = math.inf
        for name in reversed(self._names()):
            if (
                _parse_version_range(name).stop <= superseded_from
                and (self._root / f"{name}/{_COMPLETE_MARKER}").exists()
            ):
                superseded_from = _parse_version_range(name).start
                yield f"{self._root.path}/{name}"

    def _names(self) -> list[str]:
        return [
            name for name in self._root.names() if _VERSION_NAME_PATTERN.fullmatch(name)
        ]


def _parse_version_range(path: str) -> range:
    """Return the version numbers that a directory covers: those it supersedes, followed by its own."""
    name_match = _VERSION_NAME_PATTERN.fullmatch(path.rpartition("/")[2])
    return range(
        int(name_match["first"] or name_match["last"]), int(name_match["last"]) + 1
    )


def publish(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write ``df`` as the latest version at ``path``, and return a DataFrame that reads it back."""
    spark = df.sparkSession
    version = VersionStore(spark, path).add(df.write.format(file_format))
    return spark.read.schema(df.schema).format(file_format).load(version)


def read_published(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the latest version published at ``path``."""
    version = VersionStore(spark, path).latest()
    if version is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.format(file_format).load(version)
