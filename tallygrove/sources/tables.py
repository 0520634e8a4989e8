"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, arrived_on date"
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"
LINES_SCHEMA = "line_id bigint, file_name string, line string"
CLOCK_ENTRIES_SCHEMA = (
    "entry_id bigint, device_id bigint, sent_at timestamp_ntz, clock string"
)
DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_csv_lines": LINES_SCHEMA,
    "movie_csv_lines": LINES_SCHEMA,
    "tree_lines": LINES_SCHEMA,
    "text_lines": LINES_SCHEMA,
    "clock_entries": CLOCK_ENTRIES_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
