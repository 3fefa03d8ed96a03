"""Keyed pseudo-random draws that do not depend on partitioning.

``F.rand(seed)`` draws per partition, so the same row can get another value when
the input is split differently.  A draw here is a 64-bit hash of (seed, a tag
naming the draw, the row's key columns): the same inputs give the same draw on
any cluster layout, and each tag gives an independent stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = 1 << 53


def keyed_hash(seed: int, tag: str, *cols) -> Column:
    """Signed 64-bit hash of the seed, the draw's tag and the key columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols)


def uniform_unit(seed: int, tag: str, *cols) -> Column:
    """A draw in [0, 1) with 53 bits of resolution."""
    h = keyed_hash(seed, tag, *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(_UNIT))


def uniform_int(seed: int, tag: str, low: int, high: int, *cols) -> Column:
    """A whole number drawn uniformly from low..high inclusive."""
    span = high - low + 1
    return (F.floor(uniform_unit(seed, tag, *cols) * span) + low).cast("long")


def bernoulli(seed: int, tag: str, p: float, *cols) -> Column:
    """True with probability p."""
    return uniform_unit(seed, tag, *cols) < F.lit(float(p))


def pick(seed: int, tag: str, values: list, *cols) -> Column:
    """One of ``values``, each with equal probability."""
    idx = uniform_int(seed, tag, 1, len(values), *cols).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)
