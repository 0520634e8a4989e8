"""Tree inventory statistics by genus, species and district."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    ln,
    lower,
    min_by,
    struct,
)

from tallygrove.functions.numbers import snap_to_zero
from tallygrove.operators.joins import join_null_safe
from tallygrove.operators.ordering import median_by
from tallygrove.operators.ranking import rows_at_group_max, top_n_per_group
from tallygrove.operators.records import all_present
from tallygrove.plans.trees.inventory import parse_measurements, filter_with_species
from tallygrove.plans.trees.register import get_current_trees
from tallygrove.sources.workspace import checkpoint


def tallest_per_genus(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` tallest trees per genus, based on each tree's latest visit."""
    output_columns = ["species", "height_m", "district", "address"]
    trees = get_current_trees(lines, "genus", *output_columns).filter(
        all_present("genus", "height_m")
    )
    tallest = top_n_per_group(trees, ["genus"], [desc("height_m"), "line_id"], k)
    return tallest.select("genus", "rk", "tree_no", *output_columns)


def thickest_per_species(lines: DataFrame) -> DataFrame:
    """Return all lines tied for the largest circumference of their species."""
    output_columns = ["line_id", "genus", "species", "circumference", "gps"]
    candidates = filter_with_species(parse_measurements(lines, "circumference")).select(
        output_columns
    )
    thickest = rows_at_group_max(candidates, ["genus", "species"], "circumference")
    return thickest.withColumnRenamed("n_rows", "n_lines")


def district_genus_rollup(lines: DataFrame) -> DataFrame:
    """Aggregate tree counts and sizes at three levels: genus within district, district, city."""
    trees = get_current_trees(
        lines, "district", "genus", "species", "height_m", "circumference"
    )
    trees = checkpoint(
        trees.selectExpr(
            "district",
            "genus",
            "if(genus IS NOT NULL AND species IS NOT NULL, (genus, species), NULL) AS name",
            "if(height_m > 0, height_m, NULL) AS height",
            "if(circumference > 0, circumference, NULL) AS circumference",
        )
    )
    group_keys = ["level", "district", "genus"]
    trees_by_level = trees.selectExpr(
        "stack(3, 'genus', district, genus, 'district', district, NULL, 'city', NULL, NULL)"
        " AS (level, district, genus)",
        "name",
        "height",
        "circumference",
    )
    aggregates = trees_by_level.groupBy(group_keys).agg(
        count("*").alias("n_trees"),
        count_distinct("name").alias("n_species"),
        avg("height").alias("mean_height"),
        F.max("height").alias("max_height"),
    )
    medians = median_by(
        trees_by_level, group_keys, "circumference", "median_circumference"
    )
    return join_null_safe(aggregates, medians, group_keys, "left")


def compute_district_diversity(lines: DataFrame) -> DataFrame:
    """Compute Shannon index, exclusive species and dominant genus per district, ignoring case."""
    key_columns = ["district", "genus", "species"]
    species_counts = (
        get_current_trees(lines, *key_columns)
        .filter(all_present(*key_columns))
        .groupBy(
            "district", lower("genus").alias("genus"), lower("species").alias("species")
        )
        .count()
    )
    # A species has at most one row per district here.
    n_districts = count("*").over(Window.partitionBy("genus", "species"))
    genus_stats = (
        species_counts.withColumn("exclusive", n_districts == 1)
        .groupBy("district", "genus")
        .agg(
            F.sum("count").alias("trees"),
            count("*").alias("species"),
            F.sum(col("count") * ln("count")).alias("n_log_n"),
            count_if("exclusive").alias("exclusive"),
        )
    )
    n_trees = F.sum("trees")
    return genus_stats.groupBy("district").agg(
        n_trees.alias("n_trees"),
        F.sum("species").alias("n_species"),
        snap_to_zero(ln(n_trees) - F.sum("n_log_n") / n_trees).alias("shannon"),
        F.sum("exclusive").alias("n_exclusive"),
        min_by("genus", struct(-col("trees"), "genus")).alias("top_genus"),
        (F.max("trees") / n_trees).alias("top_share"),
    )
