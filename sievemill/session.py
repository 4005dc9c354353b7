"""SparkSession setup for the CLI. Library callers supply their own session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile methods above this size, so very wide stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """The session. Its master, its sizes and `spark.checkpoint.dir` come from `settings` or from Spark's own."""
    spark = (
        SparkSession.builder.appName("sievemill")
        .config(map=DEFAULT_SPARK_CONF | dict(settings or {}))
        .getOrCreate()
    )
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None
    ):
        # Each state store partition commits a file per micro-batch, and AQE cannot coalesce these partitions.
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark
