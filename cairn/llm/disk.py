"""Keep the disk that long jobs use on executors small."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from cairn.session import session_conf


def freed_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of every query in the block when that query ends, not when the driver next collects garbage.

    For blocks whose queries write what they find; a query that runs again makes its shuffle files again.
    """
    return session_conf(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})
