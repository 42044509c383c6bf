"""Disruption events as date intervals: which dates they cover and where they overlap.

Interval matching is an equi-join on calendar month followed by the exact test, so its
cost follows the number of matching pairs, not dates times events. An event covers a
date when start <= date and (end is null or date <= end); an event ending before it
starts covers nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.functions.dates import month_start
from panelmart.operators.joins import join_lookup


def _valid(events: DataFrame) -> DataFrame:
    return events.filter(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))


def event_months(events: DataFrame, open_until: Column) -> DataFrame:
    """One row per event and calendar month it touches, up to the month of open_until.

    Months after open_until cannot match anything, so every interval is cut there; this
    also gives open-ended events a finite run.
    """
    last = F.least(F.coalesce(F.col("end_date"), open_until), open_until)
    months = F.sequence(month_start("start_date"), month_start(last), F.expr("INTERVAL 1 MONTH"))
    return (_valid(events).filter(month_start("start_date") <= month_start(last))
            .select("event_id", "start_date", "end_date", F.explode(months).alias("_month")))


def covers(date: Column) -> Column:
    return (F.col("start_date") <= date) & (F.col("end_date").isNull() | (date <= F.col("end_date")))


def _latest(df: DataFrame, col: str):
    """One aggregate value: the latest date of a column (bounds open-ended events)."""
    return df.agg(F.max(col).alias("_max")).first()["_max"]


def _bounded_months(events: DataFrame, open_until) -> DataFrame:
    return event_months(events, F.lit(open_until).cast("date"))


def date_event_bridge(dates: DataFrame, events: DataFrame, date_col: str = "date_id") -> DataFrame:
    """(date, event_id) for every observed date and every event covering it."""
    d = dates.select(F.col(date_col).alias("date_id")).distinct()
    ev = _bounded_months(events, _latest(d, "date_id"))
    keyed = d.withColumn("_month", month_start("date_id"))
    pairs = join_lookup(keyed, ev, "_month", "inner").filter(covers(F.col("date_id")))
    return pairs.select("date_id", "event_id")


def event_overlay(fact: DataFrame, events: DataFrame, open_until=None) -> DataFrame:
    """Each fact row paired with every event covering its date.

    open_until, when given, is the last date any fact row can have (such as the latest
    staged date); it saves a pass over the fact to find it.
    """
    last = _latest(fact, "date_id") if open_until is None else open_until
    names = events.select("event_id", "event_name")
    ev = join_lookup(_bounded_months(events, last), names, "event_id", "inner")
    pairs = join_lookup(fact.withColumn("_month", month_start("date_id")), ev, "_month", "inner")
    return pairs.filter(covers(F.col("date_id"))).select(
        "trade_id", "event_id", "series_id", "date_id", "event_name", "value_gbp_m",
        "deviation_from_12m_avg_pct")


def event_impact(fact: DataFrame, events: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Rows and deviation statistics per (event, series) over the covered fact rows.

    The fact is first reduced to one row per (series, date), then matched with the
    bridge, so the join carries partial sums instead of every fact row. dates, when given,
    holds every date_id of the fact; it saves working out the fact again to find them.
    """
    dev = F.col("deviation_from_12m_avg_pct")
    per_date = fact.groupBy("series_id", "date_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(dev).alias("_dev_sum"),
        F.count(dev).alias("_dev_n"), F.min(dev).alias("_dev_min"), F.max(dev).alias("_dev_max"),
        F.sum("value_gbp_m").alias("_value_sum"))
    bridge = date_event_bridge(fact if dates is None else dates, events)
    joined = join_lookup(per_date, bridge, "date_id", "inner")
    agg = joined.groupBy("event_id", "series_id").agg(
        F.sum("_rows").alias("rows"), F.sum("_dev_sum").alias("_ds"), F.sum("_dev_n").alias("_dn"),
        F.min("_dev_min").alias("min_deviation"), F.max("_dev_max").alias("max_deviation"),
        F.sum("_value_sum").alias("_vs"))
    return agg.select(
        "event_id", "series_id", F.col("rows").cast("long"),
        F.when(F.col("_dn") > 0, F.col("_ds") / F.col("_dn")).alias("mean_deviation"),
        "min_deviation", "max_deviation", (F.col("_vs") / F.col("rows")).alias("mean_value"))


def event_overlaps(events: DataFrame) -> DataFrame:
    """Unordered pairs of events sharing at least one day, with the shared span.

    Each event stands at its start month only and meets the events that run in that month,
    so a pair is found where the later of its two starts lies; of two events that start on
    the same day the one with the greater id counts as the later.
    """
    columns = ("event_id", "start_date", "end_date")
    running = _bounded_months(events, _latest(events, "start_date")).select(
        "_month", *[F.col(c).alias(f"{c}_1") for c in columns])
    starting = _valid(events).select(month_start("start_date").alias("_month"),
                                     *[F.col(c).alias(f"{c}_2") for c in columns])
    earlier = (F.struct("start_date_1", "event_id_1") < F.struct("start_date_2", "event_id_2"))
    pairs = running.join(starting, "_month").filter(
        earlier & (F.col("event_id_1") != F.col("event_id_2"))
        & (F.col("end_date_1").isNull() | (F.col("start_date_2") <= F.col("end_date_1"))))
    return pairs.select(F.least("event_id_1", "event_id_2").alias("event_id_a"),
                        F.greatest("event_id_1", "event_id_2").alias("event_id_b"),
                        F.col("start_date_2").alias("overlap_start"),
                        F.least("end_date_1", "end_date_2").alias("overlap_end"))


DEFAULT_BEFORE_MONTHS = 6


def event_window_comparison(levels: DataFrame, events: DataFrame,
                            before_months: int = DEFAULT_BEFORE_MONTHS,
                            open_until=None) -> DataFrame:
    """Per event and series: mean level before the event against the mean while it runs.

    levels holds one value per (series_name, trade_date), such as the latest vintages.
    The before window runs from the first day of the month before_months ahead of the
    start month up to the day before the start; the during window is the event's own
    interval (open-ended events run to the last observed date). Events are expanded to
    the months they and their before window touch and equi-joined on month, then the
    exact bounds pick the phase, so the cost follows the matching rows. open_until, when
    given, is the last date any level can have (such as the latest staged date); it
    saves a pass over levels to find it.
    """
    last = _latest(levels, "trade_date") if open_until is None else open_until
    valid = _valid(events).withColumn("_from", F.add_months(month_start("start_date"),
                                                            -before_months))
    until = F.lit(last).cast("date")
    stop = F.least(F.coalesce(F.col("end_date"), until), until)
    stop = F.greatest(stop, F.col("start_date"))
    months = F.sequence(F.col("_from"), month_start(stop), F.expr("INTERVAL 1 MONTH"))
    ev = valid.select("event_id", "start_date", "end_date", "_from",
                      F.explode(months).alias("_month"))
    keyed = levels.select("series_name", "trade_date", "value_gbp_m",
                          month_start("trade_date").alias("_month"))
    pairs = join_lookup(keyed, ev, "_month", "inner")
    d = F.col("trade_date")
    during = covers(d)
    before = (d >= F.col("_from")) & (d < F.col("start_date"))
    v = F.col("value_gbp_m")
    agg = pairs.filter(during | before).groupBy("event_id", "series_name").agg(
        F.count_if(before).cast("long").alias("before_rows"),
        F.avg(F.when(before, v)).alias("before_mean"),
        F.count_if(during).cast("long").alias("during_rows"),
        F.avg(F.when(during, v)).alias("during_mean"))
    change = F.try_divide(F.col("during_mean") - F.col("before_mean"), F.col("before_mean"))
    return agg.select("event_id", "series_name", "before_rows", "before_mean", "during_rows",
                      "during_mean", (F.round(change * 100 * 100) / 100).alias("change_pct"))
