"""Calendar-month levels: one latest value per series and month, and what can be told from them.

Levels are few: a series has one per month, however often it was landed. So a series fits in one
window partition. All frames count calendar months, not rows; a missing month stays missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions.dates import DEFAULT_ORIGIN, month_start, months_between_starts
from panelmart.functions.model import seasonal
from panelmart.functions.naming import trade_direction
from panelmart.functions.numeric import r2
from panelmart.operators.events import event_months
from panelmart.operators.vintages import latest_vintage

#: Percent off the trend from which a month counts as disrupted.
DEFAULT_THRESHOLD = 15.0
DEFAULT_FIRST_SCORED = dt.date(2024, 1, 1)


def month_levels(stg: DataFrame, origin: dt.date = DEFAULT_ORIGIN) -> DataFrame:
    """(series_name, month, t, level): the latest vintage of each calendar month, whatever day its
    rows are dated. t counts months from ``origin``."""
    latest = latest_vintage(stg.withColumn("trade_date", month_start("trade_date")))
    return latest.select("series_name", F.col("trade_date").alias("month"), months_between_starts(origin, "trade_date").alias("t"),
                         F.col("value_gbp_m").alias("level"))


def _months(first: int, last: int):
    """Window over a series' months from ``first`` to ``last`` relative to each row's own."""
    return Window.partitionBy("series_name").orderBy("t").rangeBetween(first, last)


def at_month(col: str, offset: int) -> Column:
    """The column's value in another calendar month of the same series; null if that has no row."""
    return F.max(col).over(_months(offset, offset))


def with_deviation(levels: DataFrame) -> DataFrame:
    """Levels with ``deviation``: percent off the mean of this month and the 11 before it."""
    trend = F.avg("level").over(_months(-11, 0))
    return levels.withColumn("_trend", trend).withColumn(
        "deviation", r2(F.try_divide(F.col("level") - F.col("_trend"), F.col("_trend")) * 100)).drop("_trend")


def disruption_episodes(levels: DataFrame, events: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Runs of consecutive months in which a series is off its trend in one direction, with the
    events active in them."""
    direction = F.when(F.col("deviation") > threshold, "above").when(F.col("deviation") < -threshold, "below")
    months = with_deviation(levels).withColumn("direction", direction).where("direction is not null")
    place = F.row_number().over(Window.partitionBy("series_name", "direction").orderBy("t"))
    episodes = months.withColumn("_run", F.col("t") - place).groupBy("series_name", "direction", "_run").agg(
        F.min("month").alias("start_month"), F.max("month").alias("end_month"), F.count("*").alias("months"),
        F.max(F.struct(F.abs("deviation"), "deviation")).getField("deviation").alias("peak_deviation_pct"))
    last = F.lit(levels.agg(F.max("month")).first()[0]).cast("date")  # bounds events without an end
    active = event_months(events, last).select("event_id", F.col("_month").alias("month")).distinct()
    episode = ["series_name", "start_month"]
    named = (episodes.select(*episode, F.explode(F.sequence("start_month", "end_month", F.expr("INTERVAL 1 MONTH"))).alias("month"))
             .join(active, "month").groupBy(*episode).agg(F.sort_array(F.collect_set("event_id")).alias("event_ids")))
    return episodes.join(named, episode, "left").select(
        *episode, "end_month", "months", "direction", "peak_deviation_pct",
        F.coalesce("event_ids", F.array().cast("array<string>")).alias("event_ids"))


def _traits(deviation: Column | str) -> Column:
    """How far off the trend a month is, in seven steps; 7 if that isn't known."""
    size = F.abs(deviation)
    return F.when(size.isNull(), 7).otherwise(sum((size > edge).cast("int") for edge in (5, 10, 15, 20, 30, 50)))


def early_warning(levels: DataFrame, first_scored: dt.date = DEFAULT_FIRST_SCORED,
                  threshold: float = DEFAULT_THRESHOLD, trust: float = 10.0) -> DataFrame:
    """How likely each series is to be disrupted in the month after each month since ``first_scored``.

    Past months are grouped by three traits: how far the series is off its trend, how far it was a
    year before the month in question, and how often it was disrupted in the last 12 months. The
    chance is the share of a group's months that a disruption followed. A small group leans on the
    wider one without the last trait, and that on all months, as if each had ``trust`` more months
    of its own. Only whole counts are learned, so row order can't matter.
    """
    rows = with_deviation(levels).withColumn("disrupted", F.abs("deviation") > threshold)
    rows = rows.select(
        "series_name", "month", "deviation", at_month("disrupted", 1).alias("disrupted_next"), _traits("deviation").alias("now"),
        _traits(at_month("deviation", -11)).alias("year_ago"),
        F.ceil(4 * F.avg(F.col("disrupted").cast("int")).over(_months(-11, 0))).alias("often")).where("deviation is not null")
    start = month_start(F.lit(first_scored))
    known = rows.where((F.add_months("month", 1) < start) & F.col("disrupted_next").isNotNull())
    hits = F.count_if("disrupted_next")
    groups = known.groupBy("now", "year_ago", "often").agg(F.count("*").alias("n"), hits.alias("hits"))  # 320 at most
    wide = groups.groupBy("now", "year_ago").agg(F.sum("n").alias("wide_n"), F.sum("hits").alias("wide_hits"))
    total = groups.agg(F.coalesce(F.sum("hits") / F.sum("n"), F.lit(0.0))).first()[0]
    scored = (rows.where(F.col("month") >= start).join(F.broadcast(wide), ["now", "year_ago"], "left")
              .join(F.broadcast(groups), ["now", "year_ago", "often"], "left").fillna(0, ["n", "hits", "wide_n", "wide_hits"]))
    chance = (F.col("wide_hits") + trust * total) / (F.col("wide_n") + trust)
    return scored.select("series_name", "month", ((F.col("hits") + trust * chance) / (F.col("n") + trust)).alias("probability"),
                         "disrupted_next")


def forecast_backtest(levels: DataFrame, min_levels: int = 36, horizons: int = 12, tolerance: float = 1e-9) -> DataFrame:
    """Errors of the scenario model and of repeating last year's month, per series and horizon.

    The model is fitted anew at every month from the ``min_levels``-th level on, with what was known
    by then. Running sums give all fits of a series in one pass. They are taken from the series' first
    level and month, which keeps them small. Fits whose terms depend on each other are left out.
    """
    order = Window.partitionBy("series_name").orderBy("t")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = levels.where("t >= 0").select(
        "series_name", "t", "level", F.row_number().over(order).alias("n"), F.first("t").over(upto).alias("t0"),
        F.first("level").over(upto).alias("y0"), seasonal(F.lit(1.0), "t").alias("x2"),
        F.array([F.struct(F.lit(h).alias("horizon"), at_month("level", h).alias("actual"), at_month("level", h - 12).alias("naive"))
                 for h in range(1, horizons + 1)]).alias("targets"))
    x1, x2, y = F.col("t") - F.col("t0"), F.col("x2"), F.col("level") - F.col("y0")
    sums = {"s1": x1, "s2": x2, "sy": y, "s11": x1 * x1, "s22": x2 * x2, "s12": x1 * x2, "s1y": x1 * y, "s2y": x2 * y}
    rows = rows.withColumns({name: F.sum(term.cast("double")).over(upto) for name, term in sums.items()}).where(F.col("n") >= min_levels)

    def centred(ab: str, a: str, b: str) -> Column:
        return F.col(ab) - F.col(a) * F.col(b) / F.col("n")

    rows = rows.withColumns({"c11": centred("s11", "s1", "s1"), "c22": centred("s22", "s2", "s2"), "c12": centred("s12", "s1", "s2"),
                             "c1y": centred("s1y", "s1", "sy"), "c2y": centred("s2y", "s2", "sy")})
    rows = rows.withColumn("det", F.col("c11") * F.col("c22") - F.col("c12") * F.col("c12")).where(
        (F.col("c11") > tolerance * F.col("n")) & (F.col("c22") > tolerance * F.col("n"))
        & (F.col("det") > tolerance * F.col("c11") * F.col("c22")))
    rows = rows.withColumns({"trend": (F.col("c1y") * F.col("c22") - F.col("c2y") * F.col("c12")) / F.col("det"),
                             "seasonal_amp": (F.col("c2y") * F.col("c11") - F.col("c1y") * F.col("c12")) / F.col("det")})
    base = F.col("y0") + (F.col("sy") - F.col("trend") * F.col("s1") - F.col("seasonal_amp") * F.col("s2")) / F.col("n")
    cases = rows.select("series_name", "t", "t0", base.alias("base"), "trend", "seasonal_amp", F.explode("targets").alias("x")).select(
        "*", "x.*").where("actual is not null and naive is not null")
    target = F.col("t") + F.col("horizon")
    model = F.col("base") + F.col("trend") * (target - F.col("t0")) + seasonal("seasonal_amp", target)
    errors = cases.groupBy("series_name", "horizon").agg(
        F.count("*").alias("forecasts"), F.avg(F.abs(F.col("actual") - model)).alias("model_mae"),
        F.avg(F.abs(F.col("actual") - F.col("naive"))).alias("naive_mae"))
    return errors.withColumn("skill", 1 - F.try_divide("model_mae", "naive_mae"))


def exposed_event_effect(levels: DataFrame, catalogue: DataFrame, events: DataFrame, exposure: DataFrame,
                         before_months: int = 6) -> DataFrame:
    """Median change of exposed series in each event against that of the other series."""
    series = (catalogue.where("commodity_category != 'headline'")
              .select(F.col("series_id").alias("series_name"), F.col("commodity_category").alias("category")))
    last = F.lit(levels.agg(F.max("month")).first()[0]).cast("date")
    during = event_months(events, last).select("event_id", F.col("_month").alias("month"), F.lit(True).alias("in_event")).distinct()
    first = during.groupBy("event_id").agg(F.min("month").alias("first"))
    before = first.select("event_id", F.explode(F.transform(
        F.sequence(F.lit(-before_months), F.lit(-1)), lambda k: F.add_months("first", k))).alias("month"), F.lit(False).alias("in_event"))
    level, inside = F.col("level"), F.col("in_event")
    means = (levels.join(series, "series_name").join(during.unionByName(before), "month").groupBy("event_id", "series_name", "category")
             .agg(F.avg(F.when(~inside, level)).alias("before"), F.avg(F.when(inside, level)).alias("during"))
             .where("before > 0 and during is not null"))
    exposed = exposure.select("event_id", F.col("commodity_category").alias("category")).distinct().withColumn("exposed", F.lit(True))
    change = (F.col("during") - F.col("before")) / F.col("before") * 100
    cases = means.join(exposed, ["event_id", "category"], "left").select("event_id", change.alias("change"), F.col("exposed").isNotNull().alias("exposed"))
    split = cases.groupBy("event_id").agg(
        F.count_if("exposed").alias("exposed_series"), F.count_if(~F.col("exposed")).alias("peer_series"),
        F.median(F.when(F.col("exposed"), F.col("change"))).alias("exposed_change_pct"),
        F.median(F.when(~F.col("exposed"), F.col("change"))).alias("peer_change_pct"))
    return split.where("exposed_series > 0 and peer_series > 0").withColumn(
        "effect_pct", F.col("exposed_change_pct") - F.col("peer_change_pct"))


def partner_diversification(levels: DataFrame, catalogue: DataFrame, category: str = "partner") -> DataFrame:
    """How concentrated imports are on few partners each month, and how much moved within a year."""
    partners = catalogue.where(F.col("commodity_category") == category).select(F.col("series_id").alias("series_name"))
    rows = (levels.where((trade_direction("series_name") == "import") & (F.col("level") > 0))
            .join(partners, "series_name", "left_semi").select("series_name", "month", "level"))
    totals = rows.groupBy("month").agg(F.count("*").alias("partners"), F.sum("level").alias("total_value"))
    shares = rows.join(totals, "month").select("month", "series_name", (F.col("level") / F.col("total_value")).alias("share"))
    # struct order: the greatest share, then the first name
    top = F.min(F.struct((-F.col("share")).alias("s"), "series_name"))
    held = shares.groupBy("month").agg(F.sum(F.col("share") * F.col("share")).alias("concentration"), top.alias("top"))
    later = shares.select(F.add_months("month", 12).alias("month"), "series_name", (-F.col("share")).alias("share"))
    moved = (shares.unionByName(later).groupBy("month", "series_name").agg(F.sum("share").alias("change"))
             .groupBy("month").agg((F.sum(F.abs("change")) / 2).alias("moved")))
    year_ago = totals.select(F.add_months("month", 12).alias("month"), F.lit(True).alias("compared"))
    return (totals.join(held, "month").join(moved, "month").join(year_ago, "month", "left").select(
        "month", "partners", "total_value", "concentration", F.col("top.series_name").alias("top_series"),
        (-F.col("top.s")).alias("top_share"), F.when(F.col("compared"), F.least("moved", F.lit(1.0))).alias("moved_share")))


def stand_in_fidelity(observed: DataFrame, stand_in: DataFrame) -> DataFrame:
    """How closely the levels of a stand-in panel follow the observed ones, for each of its series.

    Both sides have one row per series and month, so they meet in one aggregation, without a join.
    """
    rows = (observed.select("series_name", "month", F.col("level").alias("seen"), F.lit(None).cast("double").alias("made"))
            .unionByName(stand_in.select("series_name", "month", F.lit(None).cast("double").alias("seen"), F.col("level").alias("made")))
            .groupBy("series_name", "month").agg(F.max("seen").alias("seen"), F.max("made").alias("made")).where("made is not null"))
    both = F.col("seen").isNotNull()
    apart = F.col("made") - F.col("seen")
    seen, made = F.when(both, F.col("seen")), F.when(both, F.col("made"))
    size = F.sum(F.abs("seen"))
    varied = (F.min(seen) < F.max(seen)) & (F.min(made) < F.max(made))
    return rows.groupBy("series_name").agg(
        F.count("*").alias("stand_in_months"), F.count("seen").alias("common_months"),
        F.round(F.try_divide(F.sum(apart), size) * 100, 6).alias("bias_pct"),
        F.round(F.try_divide(F.sum(F.abs(apart)), size) * 100, 6).alias("error_pct"),
        F.when(varied, F.try_divide(F.covar_pop(seen, made), F.stddev_pop(seen) * F.stddev_pop(made))).alias("correlation"))
