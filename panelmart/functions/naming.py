"""Attributes derived from a series name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trade direction rules, tried in order; the match is a case-sensitive substring test.
DEFAULT_DIRECTION_RULES: list[tuple[str, str]] = [
    ("imports", "import"),
    ("exports", "export"),
]


def trade_direction(col: Column | str,
                    rules: Sequence[tuple[str, str]] = DEFAULT_DIRECTION_RULES) -> Column:
    """'import' when the name contains 'imports', else 'export' for 'exports', else null."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for needle, label in rules:
        cond = c.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
