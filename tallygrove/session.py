"""SparkSession setup shared by the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide a skewed join.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs reuse more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Settings from `spark-submit`, the cluster defaults or the caller override these.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Both AQE thresholds apply to runtime sizes and avoid sorting the large side of a join.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A recomputed mean can differ in its last bit. If rows change partition, retry the whole stage.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def build_session(
    app_name: str = "tallygrove",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. `master` falls back to `spark-submit` or Spark's defaults."""
    settings = settings or {}
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **settings}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in settings and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
