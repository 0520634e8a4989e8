"""Derive each tree's latest state, history and growth rate from its visits."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    expr,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallygrove.operators.ranking import greatest_per_key
from tallygrove.operators.records import all_present
from tallygrove.plans.trees.inventory import parse_valid_visits
from tallygrove.sources.readers import read_numbered_lines
from tallygrove.sources.stored import StoredTable, compute_batch_names
from tallygrove.sources.tables import LINES_SCHEMA
from tallygrove.sources.workspace import materialize
from tallygrove.sources.writers import run_concurrently


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return lines.distinct()


def get_current_trees(lines: DataFrame, *columns: str) -> DataFrame:
    """Return the latest visit per `tree_no`, with its `line_id`, `surveyed_on` and `columns`."""
    keyed_visits = parse_valid_visits(lines).filter(all_present("tree_no"))
    visits = keyed_visits.select("tree_no", "line_id", "surveyed_on", *columns)
    return greatest_per_key(visits, ["tree_no"], "surveyed_on", "line_id")


class SurveyStore:
    """A persisted `trees` table that handles out-of-order, late and duplicate inventory batches.

    A higher `line_id` means the line was ingested later. Raw files have no stable line IDs, so
    their lines are ordered by file name and then by position within the file.
    """

    schema: str
    # Visits missing any of these columns are quarantined.
    required: tuple[str, ...]
    combine: Callable[[DataFrame], DataFrame]

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.trees = StoredTable(
            spark, f"{path}/trees", self.schema, "tree_no", self.combine
        )
        self.quarantine = StoredTable(
            spark, f"{path}/quarantine", LINES_SCHEMA, "line_id", _deduplicate_lines
        )

    def merge_lines(self, lines: DataFrame, batches: int = 2) -> None:
        """Merge a table of lines in batches of whole files, resuming any interrupted run."""
        self._merge(parse_valid_visits(lines).withColumn("raw_file", lit("")), batches)

    def merge_raw_files(self, path: str) -> None:
        """Merge raw inventory files. The result does not depend on how the files are batched."""
        lines = read_numbered_lines(self._spark, path).withColumn(
            "line_id", col("line_no")
        )
        self._merge(
            parse_valid_visits(lines).withColumn("raw_file", col("file_name")),
            batches=1,
        )

    def _merge(self, visits: DataFrame, batches: int) -> None:
        is_valid = all_present(*self.required)
        batch_expr = pmod(F.hash("file_name"), batches)
        visits = visits.withColumns(
            {"line": when(~is_valid, col("line")), "batch": batch_expr}
        )
        visits = materialize(visits, partition_by=["batch"])
        for batch_id, batch_name in compute_batch_names(visits, col("batch")).items():
            batch = visits.filter(col("batch") == batch_id)
            run_concurrently(
                self._spark,
                partial(
                    self.trees.merge, self._entries(batch.filter(is_valid)), batch_name
                ),
                partial(self.quarantine.merge, batch.filter(~is_valid), batch_name),
            )

    def _entries(self, valid_visits: DataFrame) -> DataFrame:
        return valid_visits


class TreeRegister(SurveyStore):
    """The latest record for each tree: a persisted equivalent of `get_current_trees`."""

    schema = (
        "tree_no string, line_id bigint, district int, lat double, lon double, address string, "
        "circumference double, height_m double, genus string, species string, surveyed_on date, "
        "raw_file string"
    )
    required = ("tree_no",)

    @staticmethod
    def combine(visits: DataFrame) -> DataFrame:
        return greatest_per_key(
            visits, ["tree_no"], "surveyed_on", "raw_file", "line_id"
        )

    def result(self) -> DataFrame:
        """Return the latest record for each tree."""
        return self.trees.read().drop("raw_file")


class TreeHistory(SurveyStore):
    """SCD Type 2 history, with one version per period in which a tree's state was unchanged.

    Each version stores the dates and line IDs of its `surveys`, so a late-arriving survey can
    split a version or merge two.
    """

    STATE = ("district", "genus", "species", "circumference", "height_m")
    schema = (
        "tree_no string, valid_from date, valid_to date, district int, genus string, "
        "species string, circumference double, height_m double, "
        "surveys array<struct<surveyed_on: date, raw_file: string, line_id: bigint>>"
    )
    required = ("tree_no", "surveyed_on")

    @classmethod
    def combine(cls, versions: DataFrame) -> DataFrame:
        surveys = versions.select(
            "tree_no", struct(*cls.STATE).alias("state"), inline("surveys")
        )
        # Deduplicating to one row per tree and day bounds the size of each window partition.
        daily = greatest_per_key(
            surveys, ["tree_no", "surveyed_on"], "raw_file", "line_id"
        )
        tree_window = Window.partitionBy("tree_no")
        date_window = tree_window.orderBy("surveyed_on")
        return (
            daily.withColumn(
                "opens", ~col("state").eqNullSafe(lag("state").over(date_window))
            )
            .withColumn(
                "valid_from",
                F.max(expr("if(opens, surveyed_on, NULL)")).over(date_window),
            )
            .groupBy("tree_no", "valid_from", "state")
            .agg(sort_array(collect_list(_survey_struct())).alias("surveys"))
            .withColumn(
                "valid_to", lead("valid_from").over(tree_window.orderBy("valid_from"))
            )
            .select("tree_no", "valid_from", "valid_to", "state.*", "surveys")
        )

    def _entries(self, valid_visits: DataFrame) -> DataFrame:
        return valid_visits.withColumn("surveys", array(_survey_struct()))

    def result(self) -> DataFrame:
        """Return all versions with their survey date counts. `valid_to` is null if current."""
        versions = self.trees.read()
        return versions.withColumn("n_surveys", size("surveys").cast("bigint")).drop(
            "surveys"
        )

    def as_of(self, as_of_date: date) -> DataFrame:
        """Return an inventory snapshot based on surveys up to and including `as_of_date`."""
        is_expired = coalesce(col("valid_to") <= as_of_date, lit(False))
        return self.result().filter((col("valid_from") <= as_of_date) & ~is_expired)


def _survey_struct() -> Column:
    return struct("surveyed_on", "raw_file", "line_id")


def compute_growth_rates(lines: DataFrame, min_days: int = 365) -> DataFrame:
    """Compute annual circumference growth per tree from first to last visit; count decreases."""
    daily = (
        parse_valid_visits(lines)
        .filter(all_present("tree_no", "surveyed_on") & (col("circumference") > 0))
        .groupBy("tree_no", "surveyed_on")
        .agg(max_by("circumference", "line_id").alias("cm"))
    )
    # Deduplicating to one row per tree and day bounds the size of each window partition.
    previous_cm = lag("cm").over(Window.partitionBy("tree_no").orderBy("surveyed_on"))
    growth_stats = (
        daily.withColumn("shrank", col("cm") < previous_cm)
        .groupBy("tree_no")
        .agg(
            count("*").alias("n_surveys"),
            F.min("surveyed_on").alias("first_on"),
            F.max("surveyed_on").alias("last_on"),
            (max_by("cm", "surveyed_on") - min_by("cm", "surveyed_on")).alias("grown"),
            count_if("shrank").alias("n_shrinks"),
        )
    )
    elapsed_days = datediff("last_on", "first_on")
    rate = try_divide(col("grown") * 365.25, elapsed_days)
    return growth_stats.filter(elapsed_days >= min_days).select(
        "tree_no",
        "n_surveys",
        "first_on",
        "last_on",
        rate.alias("cm_per_year"),
        "n_shrinks",
    )
