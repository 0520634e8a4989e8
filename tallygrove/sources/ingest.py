"""Idempotent ingestion of files from a landing directory into a table of raw lines."""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from tallygrove.sources.readers import (
    file_name_from_url,
    read_delimited,
    read_numbered_lines,
)
from tallygrove.sources.stored import StoredTable

RAW_LINES_SCHEMA = (
    "feed string, file_name string, line_no bigint, line string, fields array<string>"
)


class LineStore:
    """Stores raw lines with their feed, file name and line number. Files must arrive complete."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.lines = StoredTable(spark, path, RAW_LINES_SCHEMA)

    def ingest(self, feed: str, landing_dir: str, separator: str | None = None) -> int:
        """Append the files not yet ingested for this feed and return the file count.

        If `separator` is set, lines are also split into `fields`. Each run commits atomically.
        """
        paths = self._new_files(feed, landing_dir)
        if paths:
            if separator:
                lines_df = read_delimited(self._spark, paths, separator, numbered=True)
            else:
                lines_df = read_numbered_lines(self._spark, paths)
            source_cols = {
                "feed": lit(feed),
                "file_name": file_name_from_url("file_name"),
            }
            self.lines.append(lines_df.withColumns(source_cols), uuid4().hex)
        return len(paths)

    def files(self) -> DataFrame:
        """Return the `feed` and `file_name` of each ingested file."""
        return self.lines.read().filter("line_no = 1").select("feed", "file_name")

    def _new_files(self, feed: str, landing_dir: str) -> list[str]:
        """Return the glob-escaped paths of new, non-empty files without opening them."""
        listing_df = (
            self._spark.read.format("binaryFile").load(landing_dir).filter("length > 0")
        )
        files_df = listing_df.select(
            "path", substring_index("path", "/", -1).alias("file_name")
        )
        new_df = files_df.join(
            self.files().filter(col("feed") == feed), "file_name", "left_anti"
        )
        return [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in new_df.collect()
        ]
