"""SparkSession builders. Library functions work with any session passed to them."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The jobs share far more generated code than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every column expression doubles the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str) -> SparkSession:
    """Build a session configured entirely by ``spark-submit`` and the cluster defaults."""
    return SparkSession.builder.appName(app_name).getOrCreate()


def build_local_session(
    app_name: str, cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local session with one shuffle partition per core."""
    conf = {
        **LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(settings or {}),
    }
    return (
        SparkSession.builder.appName(app_name)
        .master(f"local[{cores}]")
        .config(map=conf)
        .getOrCreate()
    )
