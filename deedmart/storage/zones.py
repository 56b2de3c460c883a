"""Raw zones that store each feed pull as gzipped JSON Lines, partitioned by process date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from deedmart.feeds import Feed, to_ddl, source_name
from deedmart.storage import files

# The landing zone archives every pull. The working zone is the copy that load jobs read.
LANDING = "Landing_Zone"
WORKING = "Working_Zone"

# Marker file written once all records of a pull are stored.
COMPLETE = "_COMPLETE"

# Every line repeats the field names, so uncompressed files would be ten times as large. Gzip isn't splittable,
# so cap the records per file to keep read tasks bounded as the feed grows.
_FILE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 250_000,
}


class IncompletePullError(LookupError):
    """A pull is missing from the zone or was only partially written."""


@dataclass(frozen=True)
class Zone:
    """A folder of ``<dataset>/process_date=<day>`` partitions. Records keep the source's field names."""

    spark: SparkSession
    folder: str

    def path(self, feed: Feed, process_date: date) -> str:
        """Return the partition path of a pull."""
        return f"{self.folder}/{feed.dataset}/process_date={process_date.isoformat()}"

    def write(self, feed: Feed, process_date: date, records_df: DataFrame) -> None:
        """Write a pull, overwriting only the partition for this feed and date."""
        folder = self.path(feed, process_date)
        renamed_df = records_df.select(
            *[col(name).alias(source_name(name)) for name in feed.record_fields]
        )
        renamed_df.write.options(**_FILE_OPTIONS).json(
            folder, mode="overwrite", ignoreNullFields=False
        )
        files.create_text(self.spark, f"{folder}/{COMPLETE}")

    def read(self, feed: Feed, process_date: date) -> DataFrame:
        """Read a pull. A malformed record fails the job instead of being parsed as nulls."""
        schema = to_ddl(
            {source_name(name): dtype for name, dtype in feed.record_fields.items()}
        )
        records_df = self.spark.read.json(
            self._complete_path(feed, process_date), schema, mode="FAILFAST"
        )
        return records_df.toDF(*feed.record_fields)

    def copy_to(self, target: Zone, feed: Feed, process_date: date) -> None:
        """Copy a pull to another zone line by line, without parsing the JSON."""
        folder = target.path(feed, process_date)
        lines_df = self.spark.read.text(self._complete_path(feed, process_date))
        lines_df.write.options(**_FILE_OPTIONS).mode("overwrite").text(folder)
        files.create_text(self.spark, f"{folder}/{COMPLETE}")

    def restore_from(self, archive: Zone, feed: Feed, process_date: date) -> bool:
        """Restore a pull from ``archive`` unless this zone's copy has the same checksum. Return whether it was restored."""

        def compute_checksum(zone: Zone) -> Row:
            reader = self.spark.read.option("ignoreCorruptFiles", False)
            lines_df = reader.text(zone._complete_path(feed, process_date))
            return lines_df.agg(
                count("*"), F.sum(xxhash64("value").cast("decimal(38,0)"))
            ).first()

        archive_checksum = compute_checksum(archive)
        try:
            if (
                files.exists(self.spark, f"{self.path(feed, process_date)}/{COMPLETE}")
                and compute_checksum(self) == archive_checksum
            ):
                return False
        except (Py4JJavaError, PySparkException) as error:
            # A file with a corrupt trailer can yield all its lines and still fail every load.
            if "FAILED_READ_FILE" not in str(error):
                raise
        archive.copy_to(self, feed, process_date)
        return True

    def _complete_path(self, feed: Feed, process_date: date) -> str:
        """Return a pull's path, requiring its completion marker. An interrupted write would read as an empty feed."""
        folder = self.path(feed, process_date)
        if not files.exists(self.spark, f"{folder}/{COMPLETE}"):
            raise IncompletePullError(f"{folder} holds no complete pull")
        return folder
