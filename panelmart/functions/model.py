"""Column expressions of the what-if scenario model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trend(base: Column | str, slope: Column | str, t: Column | str) -> Column:
    """Level plus a linear trend per month: base + trend * t."""
    return _c(base) + _c(slope) * _c(t)


def seasonal(amplitude: Column | str, t: Column | str) -> Column:
    """amp * sin(2 pi t / 12 - pi / 2): lowest in the origin's month, highest six months later."""
    return _c(amplitude) * F.sin(F.lit(2 * math.pi) * _c(t) / 12 - F.lit(math.pi / 2))


def shock_effect(magnitude: Column | str, decay: Column | str, t: Column | str,
                 start: Column | str) -> Column:
    """magnitude * exp(-decay * (t - start)) from the start month on, else 0; decay 0 is a step."""
    m, d, tt, s = _c(magnitude), _c(decay), _c(t), _c(start)
    return F.when(s <= tt, m * F.exp(-d * (tt - s))).otherwise(F.lit(0.0))


def _uniform(seed: int, key: list[Column], stream: int) -> Column:
    """A uniform draw in (0, 1) from a 64-bit hash of the seed, the key and a stream number."""
    h = F.xxhash64(F.lit(seed), *key, F.lit(stream))
    return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / _TWO_POW_53


def gaussian_noise(seed: int, key: list[Column], scale: Column | str) -> Column:
    """Zero-mean normal draw with the given standard deviation, fixed by (seed, key).

    Box-Muller on two hash-derived uniforms, so the value depends only on the seed and
    the row's key, never on partitioning or row order. A scale of 0 gives exactly 0.
    """
    u1 = _uniform(seed, key, 1)
    u2 = _uniform(seed, key, 2)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    s = _c(scale)
    return F.when(s == 0, F.lit(0.0)).otherwise(z * s)
