"""Staging: drop incomplete raw rows, cast strictly, trim text and key every row.

The key orders rows by period, then the untrimmed series text by code point, then value,
unit, source and landing time, nulls first. No deduplication: repeated landings stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.functions.text import trim_zs
from panelmart.operators.sequence import dense_sequence, tasks_for

STAGE_COLUMNS = ["trade_id", "trade_date", "series_name", "value_gbp_m", "unit", "source",
                 "ingested_at"]

# Staging key order: period, untrimmed series, then the remaining raw columns.
STAGE_ORDER = ["period", "series", "value", "unit", "source", "ingested_at"]


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Keep rows whose value, period and series are present; other columns may be null."""
    return raw.filter(F.col("value").isNotNull() & F.col("period").isNotNull()
                      & F.col("series").isNotNull())


def typed_raw(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bind the six raw columns by name and cast them strictly (bad text fails the job)."""
    return raw.select(
        F.col("period").cast("date").alias("period"),
        F.col("value").cast("double").alias("value"),
        F.col("series").cast("string").alias("series"),
        F.col("unit").cast("string").alias("unit"),
        F.col("source").cast("string").alias("source"),
        F.col("ingested_at").cast("string").alias("ingested_at"),
        *keep,
    )


def clean_raw(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The staging filter without the key: complete rows, NaN values dropped, still untrimmed."""
    typed = typed_raw(drop_incomplete(raw), keep)
    return typed.filter(~F.isnan("value"))


def standard_columns() -> dict[str, Column]:
    """Staging columns from clean raw ones; Unicode space separators are trimmed from text."""
    return {
        "trade_date": F.col("period").alias("trade_date"),
        "series_name": trim_zs("series").alias("series_name"),
        "value_gbp_m": F.col("value").alias("value_gbp_m"),
        "unit": trim_zs("unit").alias("unit"),
        "source": trim_zs("source").alias("source"),
        "ingested_at": F.col("ingested_at"),
    }


def keyed_rows(clean: DataFrame, rows: int | None, columns: Sequence[str] = STAGE_COLUMNS) -> DataFrame:
    """Clean raw rows numbered in staging order, with the given staging columns.

    Text is trimmed once, as the sorted rows are written, and columns that nobody asked for
    aren't written at all.
    """
    standard = standard_columns()
    keyed = dense_sequence(clean, STAGE_ORDER, "trade_id", None if rows is None else tasks_for(rows),
                           [standard[c] for c in columns if c != "trade_id"])
    return keyed.select(*columns)


def stage(raw: DataFrame, rows: int | None = None, columns: Sequence[str] = STAGE_COLUMNS) -> DataFrame:
    """Build the staging table from a raw panel in either layout (columns bound by name).

    rows, when given, is the number of raw rows; the sort behind the key is then cut into tasks of
    few enough rows, however large the panel. Stored panels are counted from their file footers.
    """
    return keyed_rows(clean_raw(raw), rows, columns)


def stage_unkeyed(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Staging rows without the global key, for streams and per-row work; ``keep`` stays as it is."""
    return clean_raw(raw, keep).select(*standard_columns().values(), *keep)


def stack_layouts(*panels: DataFrame) -> DataFrame:
    """Stack raw panels by column name, whatever their column order; repeats are kept."""
    first, *rest = [p.select(*sorted(p.columns)) for p in panels]
    out = first
    for p in rest:
        out = out.unionByName(p)
    return out
