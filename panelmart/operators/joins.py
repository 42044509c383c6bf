"""Joins against lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def join_lookup(big: DataFrame, lookup: DataFrame, on: str | Sequence[str] | Column,
                how: str = "left") -> DataFrame:
    """Join a lookup table. Spark broadcasts it if its bytes are few enough, and otherwise
    shuffles both sides, splitting skewed partitions as it runs."""
    return big.join(lookup, on, how)
