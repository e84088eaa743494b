"""Spark session setup for the CLI and the tests."""

import os
from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Query plans contain noise keys, which the Spark UI would expose.
    "spark.ui.enabled": "false",
    # Checkpoints contain private rows, so Spark should delete them as soon as they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    # Longer jobs have more distinct stages than the default cache size of 100, which causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``.

    The library works in any session; its results do not depend on ``DEFAULT_SETTINGS``.
    """
    conf = (
        SparkConf()
        .setAppName("veilframe")
        .setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    if master and master.startswith("local") and os.name == "posix":
        # Loopback TCP adds about 40 ms per Python task. Local mode only: cluster paths may be too long for Unix sockets.
        conf.setIfMissing("spark.python.unix.domain.socket.enabled", "true")
    return SparkSession.builder.config(conf=conf).getOrCreate()
