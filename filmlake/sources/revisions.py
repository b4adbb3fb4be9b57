"""Copy-on-write updates for a Parquet table: only the files containing affected rows are rewritten."""

import json
from collections.abc import Callable, Sequence
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filmlake.files import Location
from filmlake.operators.frames import create_literal_df
from filmlake.sources.versions import VersionStore

Transform = Callable[[DataFrame], DataFrame]

_MANIFEST_FILE = "_superseded.json"
_FILE_COLUMN = "_file"


class RevisedTable:
    """A table made up of the base files at ``path`` and the revisions under ``revisions_path``.

    A revision contains new data files and a manifest naming all superseded files. Revisions commit atomically and
    files are immutable, so a reader sees the snapshot either before or after a revision.
    """

    def __init__(self, spark: SparkSession, path: str, revisions_path: str, ddl: str):
        self._spark = spark
        self._path = path
        self._ddl = ddl
        self._revisions = VersionStore(spark, revisions_path)

    def read(self) -> DataFrame:
        return self._scan(self.files() if self._revisions.latest() else [self._path])

    def read_except(self, excluded_files: Sequence[str]) -> DataFrame:
        """Read all :meth:`files` but the given ones. Passing an earlier file list returns the rows appended since."""
        return self._scan(sorted(set(self.files()) - set(excluded_files)))

    def folder_for_appends(self) -> str:
        """Return the directory where appended files are immediately visible.

        A revision without a manifest is a full snapshot, so it receives the appends while it is the latest.
        """
        latest = self._revisions.latest()
        return (
            latest
            if latest and not (Location(self._spark, latest) / _MANIFEST_FILE).exists()
            else self._path
        )

    def files(self) -> list[str]:
        """Return the data files in the current snapshot."""
        return self._current_and_superseded()[0]

    def superseded_files(self) -> list[str]:
        """Return the files that only readers of an earlier snapshot may still need."""
        return self._current_and_superseded()[1]

    def revise(
        self, filter_affected: Transform, transform: Transform, always: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Rewrite the files containing affected rows, applying ``transform`` to all rows in those files.

        ``filter_affected`` must preserve all columns. If it matches no rows, nothing is written unless ``always``
        is set. Returns the rows of the superseded files and those of the new files.
        """
        affected_rows = filter_affected(
            self.read().withColumn(_FILE_COLUMN, col("_metadata.file_path"))
        )
        affected_files = {
            basename(unquote(path))
            for path, in affected_rows.select(_FILE_COLUMN).distinct().collect()
        }
        if not affected_files and not always:
            return self._scan([]), self._scan([])
        current, superseded = self._current_and_superseded()
        old_rows = self._scan(
            [path for path in current if basename(path) in affected_files]
        )
        with self._revisions.adding() as revision_dir:
            transform(old_rows).write.parquet(revision_dir.path)
            (revision_dir / _MANIFEST_FILE).write_bytes(
                json.dumps(
                    sorted(affected_files.union(map(basename, superseded)))
                ).encode()
            )
        return old_rows, self._scan([revision_dir.path])

    def _current_and_superseded(self) -> tuple[list[str], list[str]]:
        revisions = self._revisions.current()
        append_dir = self.folder_for_appends()
        files, superseded_names = self._listing([self._path, *revisions]), set()
        if append_dir != self._path:
            superseded_names = set(
                map(basename, set(files) - set(self._listing([append_dir])))
            )
        elif revisions:
            superseded_names = set(
                json.loads(
                    (Location(self._spark, revisions[-1]) / _MANIFEST_FILE).read_bytes()
                )
            )
        superseded = {path for path in files if basename(path) in superseded_names}
        return sorted(set(files) - superseded), sorted(superseded)

    def _listing(self, directories: Sequence[str]) -> list[str]:
        return sorted(map(unquote, self._scan(directories).inputFiles()))

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return (
            self._spark.read.schema(self._ddl).parquet(*paths)
            if paths
            else create_literal_df(self._spark, [], self._ddl)
        )
