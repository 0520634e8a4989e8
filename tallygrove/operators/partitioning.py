"""Task counts for stages whose cost Spark cannot estimate from input size."""

import math

from pyspark.sql import SparkSession

MAX_TASKS_PER_CORE = 32


def task_count(spark: SparkSession, requested_tasks: float) -> int:
    """Round up and clamp `requested_tasks` to use every core while limiting scheduling overhead."""
    cores = spark.sparkContext.defaultParallelism
    return min(max(math.ceil(requested_tasks), cores), cores * MAX_TASKS_PER_CORE)
