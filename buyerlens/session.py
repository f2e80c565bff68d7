"""SparkSession setup with defaults tuned for the library. Any other session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share their cleaning stages, so a larger cache lets them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression often takes longer than running a stage.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    # Invoice lines compress about 15x in Parquet, so the default 128 MB split would give a
    # task far more rows than its hash tables can hold without spilling.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "buyerlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying the SQL defaults only to configs that are unset."""
    startup_conf = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=startup_conf).getOrCreate()
    )
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
