"""Landing zone for raw responses, stored exactly as the web service returned them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, to_date

from filmlake.files import Location
from filmlake.operators.frames import create_literal_df
from filmlake.rules import require_choice
from filmlake.schema import RESPONSES
from filmlake.sources.tables import create_append_writer, filter_new_rows
from filmlake.workspace import Scratch

FILE_FORMATS = ("parquet", "json")

_FAILURES_SCHEMA = "kind string, request_key string, page int, fetched_at timestamp_ntz, failure string"

# Spark writes rows with an empty kind to this partition and reads the kind back as null. No response has a null kind.
_DEFAULT_KIND_PARTITION = "kind=__HIVE_DEFAULT_PARTITION__"


class Landing:
    """A directory of responses partitioned by kind, so that a job reads only the kinds it needs.

    Parquet is the working format. JSON Lines suits an archive read by other tools; it lacks Parquet's
    statistics, so it is also partitioned by UTC day. Both formats store bodies as unparsed text.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        require_choice("file_format", file_format, FILE_FORMATS)
        self.spark = spark
        self.path = str(path)
        self._failure_log = Location(spark, f"{self.path}/_log/failures")
        self._format = file_format
        self._by_day = file_format == "json"
        self._ddl = (
            f"{RESPONSES.ddl}, fetch_day date" if self._by_day else RESPONSES.ddl
        )

    def create(self) -> None:
        """Create the landing directory if it does not exist."""
        Location(self.spark, self.path).make_folder()

    def lacks(self, kind: str) -> bool:
        """Return True if :meth:`add` has never written a partition for ``kind``, one of the service's kinds."""
        return not Location(self.spark, f"{self.path}/kind={kind}").exists()

    def add(self, responses: DataFrame) -> None:
        """Append new responses, deduplicated on ``(seq, page)``. Rows with a ``failure`` are only logged."""
        if "failure" in responses.columns:
            with Scratch(self.spark) as scratch:
                self.add(self.note_failures(scratch.save(responses)))
            return
        self.create()
        deduplicated = responses.select(*RESPONSES.columns).dropDuplicates(
            list(RESPONSES.key)
        )
        new_rows = filter_new_rows(deduplicated, self.read(), RESPONSES.key)
        partition_cols = ["kind"]
        if self._by_day:
            new_rows = new_rows.withColumn("fetch_day", to_date("fetched_at"))
            partition_cols = ["kind", "fetch_day"]
            # Rebalance, or every task would write a small file to every partition.
            new_rows = new_rows.hint("rebalance", *partition_cols)
        writer = create_append_writer(new_rows).option(
            "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        )
        writer.format(self._format).partitionBy(*partition_cols).save(self.path)

    def note_failures(self, fetch_results: DataFrame) -> DataFrame:
        """Log the failed requests in a source's materialized results, and return the successful responses."""
        if "failure" not in fetch_results.columns:
            return fetch_results
        create_append_writer(
            fetch_results.dropna(subset="failure").drop("seq", "body")
        ).parquet(self._failure_log.path)
        return fetch_results.filter(isnull("failure")).drop("failure")

    def failures(self) -> DataFrame:
        """Return all logged failed requests, with the cause in ``failure``."""
        if not self._failure_log.exists():
            return create_literal_df(self.spark, [], _FAILURES_SCHEMA)
        return self.spark.read.schema(_FAILURES_SCHEMA).parquet(self._failure_log.path)

    def read(self) -> DataFrame:
        """Read all responses that have landed so far."""
        return self._load(self.spark.read)

    def stream(self, files_per_batch: int = 1_000) -> DataFrame:
        """Read existing and future responses as a stream."""
        return self._load(
            self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        )

    def _load(self, reader) -> DataFrame:
        df = (
            reader.schema(self._ddl)
            .format(self._format)
            .option("mode", "FAILFAST")
            .load(self.path)
        )
        if Location(self.spark, f"{self.path}/{_DEFAULT_KIND_PARTITION}").exists():
            df = df.fillna({"kind": ""})
        return df.select(*RESPONSES.columns)
