"""File-based outbox for JSON batches sent from the stores to the server."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, localtimestamp

from tillbook.schema import get_table_ddl
from tillbook.sources import folders

_SCHEMA = f"{get_table_ddl('sync_batches')}, row_keys array<string>"
_COMMIT_MARKER = "_finished"
# Each delivery gets its own range of batch numbers, so they increase across deliveries.
NUMBERS_PER_DELIVERY = 10**13


@dataclass(frozen=True)
class Outbox:
    """A JSON Lines outbox with one versioned directory per delivery and one sync request per line."""

    spark: SparkSession
    folder: str

    def deliver(self, batches: DataFrame) -> DataFrame:
        """Write `batches` (numbered from 1) as a new delivery and return the rows as read back."""
        version = folders.get_next_version(self.spark, self.folder)
        path = f"{self.folder}/{folders.format_version_dir(version)}"
        metadata_cols = {
            "batch_no": col("batch_no") + version * NUMBERS_PER_DELIVERY,
            "received_at": localtimestamp(),
        }
        batches.withColumns(metadata_cols).write.json(path)
        folders.create_text(self.spark, f"{path}/{_COMMIT_MARKER}", "")
        return self.spark.read.json(path, _SCHEMA)

    def delivered(self) -> DataFrame:
        """Read the batches from all committed deliveries."""
        versions = folders.list_versions(self.spark, self.folder)
        paths = [
            f"{self.folder}/{folders.format_version_dir(version)}"
            for version in versions
        ]
        committed_paths = [
            path
            for path in paths
            if folders.exists(self.spark, f"{path}/{_COMMIT_MARKER}")
        ]
        return self.spark.read.json(committed_paths, _SCHEMA)
