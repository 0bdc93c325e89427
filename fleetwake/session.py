"""SparkSession helpers. The library works with any session; the CLI builds its own."""

from pyspark.sql import SparkSession


def build_session(master: str | None = None, **spark_conf: str) -> SparkSession:
    """Get or create a session, leaving resources and the shared directory to ``spark-submit``."""
    builder = SparkSession.builder.appName("fleetwake").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Recording the Python call site of every column triples the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **spark_conf,
        }
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = int(
        aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
