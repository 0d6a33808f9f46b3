"""What streaming jobs share: their source, and state by truck bucket that each micro-batch adds to exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prognos.sources import buckets, stages
from prognos.sources.tables import table_path

#: Trucks' states are small, so few buckets do; choose more for millions of trucks.
BUCKETS = 32


def followed_source(spark: SparkSession, source_dir: str, name: str, root: str) -> tuple[str, str]:
    """(path to stream from, folder for the stream's state) of a source table.

    A folder of files is followed: later runs read the files added since.  A table stored as one file can only be replaced
    as a whole, so each state of that file has a stream of its own.
    """
    source = table_path(source_dir, name)
    p, fs = stages._fs(spark, source)
    if fs.getFileStatus(p).isDirectory():
        return source, root
    # The stream reads a single file through a pattern.
    return source[:-1] + "[" + source[-1] + "]", f"{root}/{stages.inputs_tag(spark, [source])}"


class BatchState:
    """The stored tables of the buckets that one micro-batch touches.

    ``renew`` writes a table's new rows for these buckets; ``commit`` makes all of them visible at once and records the
    batch, so that a replayed one finds itself ``done``.  ``bucket_count`` counts for a new state only.
    """

    def __init__(self, rows: DataFrame, batch_id: int, root: str, bucket_count: int = BUCKETS, entity: str = "vehicle_id"):
        self.spark, self.entity = rows.sparkSession, entity
        self.listing = buckets.open_listing(self.spark, root, bucket_count)
        self.done = any(int(e.state) >= batch_id for e in self.listing.entries)
        found = [] if self.done else rows.select(buckets.bucket_of(entity, self.listing.buckets)).distinct().collect()
        self.states = {r[0]: str(batch_id) for r in found}

    def known(self, table: str, schema) -> DataFrame:
        return buckets.read(self.spark, self.listing.folders(table, list(self.states)), schema)

    def renew(self, table: str, schema, rows: DataFrame) -> DataFrame:
        """Stores ``rows`` as the touched buckets' part of ``table`` and returns the stored copy."""
        self.listing = self.listing.with_entries(buckets.write(rows, self.listing, table, self.entity, self.states))
        return self.known(table, schema)

    def commit(self) -> None:
        buckets.commit(self.spark, self.listing)


def stored(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """A whole table of the state, as of the last completed batch."""
    return buckets.read(spark, buckets.open_listing(spark, root).folders(table), schema)
