"""Seeded hash keys for reproducible splits and samples, and content ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(key: Column | str, seed: int) -> Column:
    """Integer value of the first 8 hex digits of MD5('<seed>:' || key).

    The same key and seed give the same number on every engine and run, so
    splits and samples built on it are reproducible and independent of
    partitioning.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def content_id(*parts: Column) -> Column:
    """SHA-256 hex of the parts joined by '|'."""
    return F.sha2(F.concat_ws("|", *parts), 256)
