"""Streaming jobs that track maximum tree sizes and new species in inventory files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, greatest, min_by

from tallygrove.operators.joins import lookup
from tallygrove.operators.ordering import max_before
from tallygrove.plans.trees.inventory import (
    filter_with_district,
    parse_measurements,
    filter_with_species,
    parse_records,
)
from tallygrove.plans.trees.reports import filter_district_max
from tallygrove.sources.tables import LINES_SCHEMA
from tallygrove.sources.workspace import checkpoint
from tallygrove.streaming.job import StatefulJob, StreamJob, sum_by_keys


class HeightRecords(StreamJob):
    """Appends an alert for each line that exceeds its district's previous maximum height.

    Files must arrive in `line_id` order.
    """

    source_schema = LINES_SCHEMA
    arrival_order = "line_id"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.alerts = self.table(
            "alerts",
            "line_id bigint, district int, height_m double, previous_height double, "
            "gps string, address string",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        heights = filter_with_district(parse_measurements(stream, "height_m"))
        return heights.select("line_id", "district", "height_m", "gps", "address")

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        previous_alerts = self.alerts.read(before=batch_id)
        # Safe to broadcast: there is at most one row for each of the 20 districts.
        max_heights = broadcast(
            previous_alerts.groupBy("district").agg(F.max("height_m").alias("record"))
        )
        candidates = rows.join(max_heights, "district", "left").filter(
            "record IS NULL OR height_m > record"
        )
        alerts = (
            max_before(
                candidates, ["district"], ["line_id"], "height_m", "batch_record"
            )
            .withColumn("previous_height", greatest("record", "batch_record"))
            .filter("previous_height IS NULL OR height_m > previous_height")
        )
        self.alerts.append(alerts, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def _merge_thickest_trees(rows: DataFrame) -> DataFrame:
    return sum_by_keys("district", "gps", "circumference")(filter_district_max(rows))


class ThickestTrees(StreamJob):
    """Maintains the trees with the largest circumference in each district, including ties."""

    source_schema = LINES_SCHEMA
    arrival_order = "line_id"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "district int, gps string, circumference double, n_lines bigint"
        self.standings = self.table(
            "standings", schema, "district", _merge_thickest_trees
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        circumferences = filter_with_district(
            parse_measurements(stream, "circumference")
        )
        return circumferences.selectExpr(
            "district", "gps", "circumference", "1 AS n_lines"
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.standings.merge(rows, batch_id)

    def result(self) -> DataFrame:
        return self.standings.read()


class NewSpecies(StatefulJob):
    """Appends the first occurrence of each (genus, species) pair.

    Files must arrive in `line_id` order.
    """

    source_schema = LINES_SCHEMA
    arrival_order = "line_id"

    def __init__(
        self, spark: SparkSession, output: str, state_partitions: int | None = None
    ):
        super().__init__(spark, output, state_partitions)
        self.announcements = self.table(
            "announcements",
            "genus string, species string, line_id bigint, file_name string, new_genus boolean",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.first_arrivals(
            filter_with_species(parse_records(stream)),
            ["genus", "species"],
            F.min("line_id").alias("line_id"),
            min_by("file_name", "line_id").alias("file_name"),
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        new_species = checkpoint(rows)
        genus_stats = (
            new_species.unionByName(
                self.announcements.read(before=batch_id).drop("new_genus")
            )
            .groupBy("genus")
            .agg(F.min("line_id").alias("first_line"), count("*").alias("n_species"))
        )
        joined = lookup(new_species, genus_stats, ["genus"], size="n_species")
        self.announcements.append(
            joined.selectExpr("*", "line_id = first_line new_genus"), batch_id
        )

    def result(self) -> DataFrame:
        return self.announcements.read()
