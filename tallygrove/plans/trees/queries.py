"""Tree job entry points. Jobs read tables from `data_dir` and write to the shared workspace."""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.plans.trees import (
    audits,
    district_model,
    heights,
    inventory,
    neighbours,
    register,
    reports,
    spelling,
    stock,
)
from tallygrove.sources.tables import read_table
from tallygrove.sources.workspace import new_scratch_path


def _read_tree_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_lines")


def tallest_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and save a one-line report with the location of the tallest tree."""
    return reports.publish_report(
        reports.tallest_tree(_read_tree_lines(spark, data_dir)), new_scratch_path(spark)
    )


def thickest_by_district_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and save the locations of the trees with the largest circumference per district."""
    return reports.publish_report(
        reports.thickest_by_district(_read_tree_lines(spark, data_dir)),
        new_scratch_path(spark),
    )


def species_by_genus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and save an alphabetical list of all genera and their species."""
    return reports.publish_report(
        reports.species_by_genus(_read_tree_lines(spark, data_dir)),
        new_scratch_path(spark),
    )


def tree_inventory_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid visits, quarantine headers and truncated lines, and return all parsed rows."""
    return inventory.load_inventory(
        _read_tree_lines(spark, data_dir), new_scratch_path(spark)
    )


def tree_reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count used and rejected lines for each of the three reports, so none is dropped silently."""
    return audits.audit_rejected_lines(_read_tree_lines(spark, data_dir))


def commune_district_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct commune value to its parsed district, for validating the parsing rules."""
    return audits.build_commune_map(_read_tree_lines(spark, data_dir))


def tree_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values at each field position to detect shifted or extra columns."""
    return audits.profile_fields(_read_tree_lines(spark, data_dir))


def tree_register_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert files into the register in any order and return the latest record for each tree."""
    store = register.TreeRegister(spark, new_scratch_path(spark))
    store.merge_lines(_read_tree_lines(spark, data_dir))
    return store.result()


def tree_survey_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each tree's SCD Type 2 history for point-in-time inventory queries."""
    store = register.TreeHistory(spark, new_scratch_path(spark))
    store.merge_lines(_read_tree_lines(spark, data_dir))
    return store.result()


def tree_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute circumference growth in cm per year for trees measured at least a year apart."""
    return register.compute_growth_rates(_read_tree_lines(spark, data_dir))


def tallest_trees_per_genus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five trees by current height in each genus."""
    return stock.tallest_per_genus(_read_tree_lines(spark, data_dir))


def species_record_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines with the largest circumference per species, and how many are tied."""
    return stock.thickest_per_species(_read_tree_lines(spark, data_dir))


def district_genus_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tree counts and sizes by city, district, and genus within district."""
    return stock.district_genus_rollup(_read_tree_lines(spark, data_dir))


def district_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's species diversity and the share of its dominant genus."""
    return stock.compute_district_diversity(_read_tree_lines(spark, data_dir))


def species_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings: rare names within one edit of a much more frequent name."""
    return spelling.find_spelling_variants(_read_tree_lines(spark, data_dir))


def district_position_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trees whose recorded district is probably wrong, based on all trees within 30 m."""
    return neighbours.find_district_mismatches(_read_tree_lines(spark, data_dir))


def tree_groves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tree to a grove using single-linkage clustering with a 10 m radius."""
    return neighbours.cluster_groves(_read_tree_lines(spark, data_dir))


def clipped_species_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and max height per species, excluding outliers such as decimal point errors."""
    return heights.compute_clipped_height_stats(_read_tree_lines(spark, data_dir))


def tree_height_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose height is an outlier for the species, and suggest corrected values."""
    return heights.suggest_height_corrections(_read_tree_lines(spark, data_dir))


def tree_height_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing and recent heights from circumference and species, using pre-2024 data."""
    return heights.impute_heights(_read_tree_lines(spark, data_dir))


def district_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict districts for unlabelled and recent visits from pre-2024 tree coordinates."""
    return district_model.impute_districts(_read_tree_lines(spark, data_dir))
