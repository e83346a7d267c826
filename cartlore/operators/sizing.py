"""Read partition sizing settings and optimizer size estimates without running a job."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _get_sql_conf(spark: SparkSession) -> JavaObject:
    """Return the session's JVM ``SQLConf``, which parses units such as "10MB" and applies fallbacks."""
    return spark._jsparkSession.sessionState().conf()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces them."""
    return _get_sql_conf(spark).numShufflePartitions()


def is_aqe_coalesce_enabled(spark: SparkSession) -> bool:
    """Return whether AQE is configured to coalesce small shuffle partitions."""
    conf = _get_sql_conf(spark)
    return conf.adaptiveExecutionEnabled() and conf.coalesceShufflePartitionsEnabled()


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the target size in bytes that AQE uses when coalescing shuffle partitions."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return _get_sql_conf(spark).filesMaxPartitionBytes()


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of the plan's sources, before filters and joins. Unknown sizes count as zero."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    unknown_size = _get_sql_conf(rows.sparkSession).defaultSizeInBytes()
    return sum(size for size in sizes if size < unknown_size)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for file scans but far too high for joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the auto broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= _get_sql_conf(rows.sparkSession).autoBroadcastJoinThreshold()
    )
