"""Array (tensor) Column helpers for labelled vectors and images stored as flat arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tensor_scale(c: Column | str, divisor: float = 255.0) -> Column:
    """Divide every element."""
    return F.transform(_col(c), lambda x: x / divisor)


def tensor_flatten(c: Column | str) -> Column:
    """Row-major flatten of a nested array."""
    return F.flatten(_col(c))


def tensor_reshape(c: Column | str, width: int) -> Column:
    """Rows of ``width`` elements from a flat array (the inverse of :func:`tensor_flatten`)."""
    arr = _col(c)
    rows = F.sequence(F.lit(0), (F.size(arr) / width).cast("int") - 1)
    return F.transform(rows, lambda i: F.slice(arr, i * width + 1, width))


def valid_tensor(c: Column | str, length: int) -> Column:
    """Non-NULL, exactly ``length`` elements, none NULL."""
    arr = _col(c)
    return arr.isNotNull() & (F.size(arr) == length) & F.forall(arr, lambda x: x.isNotNull())


def argmax_label(c: Column | str, names: Sequence[str] | None = None) -> Column:
    """Zero-based position of the first largest element, or its class name."""
    arr = _col(c)
    pos = F.array_position(arr, F.array_max(arr)) - 1
    if names is None:
        return pos.cast("int")
    return F.get(F.array(*[F.lit(n) for n in names]), pos.cast("int"))
