"""Spark session setup and recommended settings for the library's jobs.

These settings do not affect results; every job also runs on a caller-provided session.
"""

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Executor, Future
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with a hot key compress well, so a skewed partition looks smaller than it is.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Each row fans out into about ten facts, so use smaller input splits, down to single row groups.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "128k",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording a Python call site per expression makes wide mappings several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


class UsageError(ValueError):
    """Raised when a job is called with an unknown option or without a required setting."""


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("casegraph").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> str | None:
    """Return the Spark config ``spark.casegraph.<name>``, falling back to the ``CASEGRAPH_<NAME>`` env variable."""
    env_var = "CASEGRAPH_" + name.upper().replace(".", "_")
    return spark.conf.get(f"spark.casegraph.{name}", None) or os.environ.get(env_var)


@contextmanager
def short_generated_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap codegen method size so Spark splits wide projections, unless the session already sets a limit.

    The JVM does not JIT-compile methods over 8,000 bytes, and a stage that parses dozens of columns exceeds that.
    """
    config_key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(config_key, None) is not None:
        yield
        return
    spark.conf.set(config_key, "8000")
    try:
        yield
    finally:
        spark.conf.unset(config_key)


def submit(
    pool: Executor, spark: SparkSession, action: Callable[..., Any], *args: Any
) -> Future:
    """Run a Spark action on another thread, inheriting the caller's job group so that cancellation propagates."""
    return pool.submit(inheritable_thread_target(spark)(action), *args)
