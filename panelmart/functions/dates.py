"""Month parsing, month arithmetic, calendar attributes and disruption eras."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

# Disruption eras: (label, exclusive upper bound); a date takes the first label whose
# bound lies after it, and dates on or after the last bound take the final label.
DEFAULT_ERAS: list[tuple[str, dt.date | None]] = [
    ("pre_covid", dt.date(2020, 3, 1)),
    ("covid_disruption", dt.date(2021, 1, 1)),
    ("brexit_transition", dt.date(2021, 7, 1)),
    ("post_brexit_adjustment", dt.date(2022, 6, 1)),
    ("energy_crisis", dt.date(2023, 1, 1)),
    ("stabilisation", None),
]

# Month numbering origin of the scenario model: t = 0 at this month.
DEFAULT_ORIGIN = dt.date(2016, 1, 1)
DEFAULT_LAST_MONTH = dt.date(2025, 12, 1)

_MONTH_TEXT = r"^[0-9]{4} [A-Za-z]{3}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_month_text(col: Column | str) -> Column:
    """'2019 JAN' (month in any case) to 2019-01-01; any other text gives null."""
    c = _c(col)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                             F.upper(F.substring(c, 6, 3)))
    ok = F.coalesce(c.rlike(_MONTH_TEXT), F.lit(False)) & (month > 0)
    return F.when(ok, F.make_date(F.substring(c, 1, 4).cast("int"), month.cast("int"), F.lit(1)))


def month_start(col: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_c(col), "month")


def months_between_starts(origin: dt.date | Column, col: Column | str) -> Column:
    """Whole calendar months from origin's month to the date's month; negative before it."""
    o = F.lit(origin) if isinstance(origin, dt.date) else origin
    c = _c(col)
    return ((F.year(c) - F.year(o)) * 12 + (F.month(c) - F.month(o))).cast("int")


def era_label(col: Column | str, eras: Sequence[tuple[str, dt.date | None]] = DEFAULT_ERAS) -> Column:
    """Label of the first era whose exclusive upper bound lies after the date."""
    c = _c(col)
    expr = None
    for label, bound in eras:
        if bound is None:
            return expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
        cond = c < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def calendar_attributes(col: Column | str) -> dict[str, Column]:
    """Year, month number, month abbreviation, quarter and 'Q1 2019' style label."""
    c = _c(col)
    return {
        "year": F.year(c).cast("long"),
        "month_num": F.month(c).cast("long"),
        "month_name": F.date_format(c, "MMM"),
        "quarter": F.quarter(c).cast("long"),
        "quarter_label": F.concat(F.lit("Q"), F.quarter(c).cast("string"), F.lit(" "),
                                  F.year(c).cast("string")),
    }
