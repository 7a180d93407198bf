"""Reproducible per-row random draws.

Spark's ``rand``/``randn`` depend on the partitioning of their input, so a rerun on a
different cluster would draw differently. These draws depend only on a key and a seed:
the MD5 digest of ``"<seed>:<key>"`` supplies two 32-bit integers, which become uniforms
in (0, 1) and, through the Box-Muller transform, a normal draw. The same expression is
easy to state in plain SQL (``md5``, hex parsing), so results can be checked elsewhere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = float(2**32)


def _digest(key: Column, salt: str) -> Column:
    return F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))


def _uniform_from_hex(digest: Column, start: int) -> Column:
    word = F.conv(F.substring(digest, start, 8), 16, 10).cast("double")
    return (word + F.lit(0.5)) / F.lit(_TWO_POW_32)


def seeded_uniform(key: Column, salt: str) -> Column:
    """A uniform draw in (0, 1) fixed by ``key`` and ``salt``."""
    return _uniform_from_hex(_digest(key, salt), 1)


def seeded_normal(key: Column, seed: int = 42, sigma: float = 1.0) -> Column:
    """A normal draw with mean 0 and deviation ``sigma``, fixed by ``key`` and ``seed``."""
    digest = _digest(key, str(seed))
    u1 = _uniform_from_hex(digest, 1)
    u2 = _uniform_from_hex(digest, 9)
    return F.lit(sigma) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
