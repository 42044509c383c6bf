"""Category-level totals over the latest vintages: per month, rolled up by era, and as
shares of the headline total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions.dates import DEFAULT_ERAS, era_label, month_start
from panelmart.functions.naming import trade_direction
from panelmart.operators.joins import join_lookup


def with_category(latest: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Attach commodity_category by exact series name; null when absent or null."""
    cats = catalogue.select(F.col("series_id").alias("series_name"), "commodity_category")
    return join_lookup(latest, cats, "series_name", "left")


def category_monthly_totals(latest: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Sum of latest values and distinct series per category and calendar month."""
    rows = with_category(latest, catalogue)
    return rows.groupBy("commodity_category", month_start("trade_date").alias("month")).agg(
        F.sum("value_gbp_m").alias("total_value"),
        F.count_distinct("series_name").cast("long").alias("series"))


def era_category_rollup(latest: DataFrame, catalogue: DataFrame, eras=DEFAULT_ERAS) -> DataFrame:
    """Totals by (category, era), by category and overall, via one ROLLUP aggregation."""
    rows = with_category(latest, catalogue).withColumn("period_label",
                                                       era_label("trade_date", eras))
    agg = rows.rollup("commodity_category", "period_label").agg(
        F.sum("value_gbp_m").alias("total_value"), F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "category_era")
             .when(F.col("_gid") == 1, "category").otherwise("all"))
    return agg.select(level.alias("level"), "commodity_category", "period_label", "total_value",
                      F.col("rows").cast("long"),
                      (F.col("total_value") / F.col("rows")).alias("mean_value"))


HEADLINE_CATEGORY = "headline"


def category_share_of_headline(latest: DataFrame, catalogue: DataFrame,
                               headline: str = HEADLINE_CATEGORY) -> DataFrame:
    """Each category's share of the headline total per trade direction and month.

    Categories come from the catalogue; direction and month from the series name and
    date. Components are the non-headline categories of the same direction, so import
    categories are measured against the import headline. components_exceed flags months
    whose components together sum to more than the headline. Every input is first summed
    to one row per (direction, category, month); a window over each (direction, month),
    which holds one row per category, then adds the headline and the components' sum.
    """
    rows = with_category(latest, catalogue).withColumn("trade_direction",
                                                       trade_direction("series_name"))
    monthly = rows.filter(F.col("commodity_category").isNotNull()
                          & F.col("trade_direction").isNotNull()).groupBy(
        "trade_direction", "commodity_category", month_start("trade_date").alias("month")).agg(
        F.sum("value_gbp_m").alias("category_value"),
        F.count_distinct("series_name").cast("long").alias("series"))
    is_head = F.col("commodity_category") == headline
    per_month = Window.partitionBy("trade_direction", "month")
    framed = monthly.select(
        "*", F.max(F.when(is_head, F.col("category_value"))).over(per_month)
        .alias("headline_value"),
        F.sum(F.when(~is_head, F.col("category_value"))).over(per_month)
        .alias("components_value"))
    share = F.try_divide(F.col("category_value"), F.col("headline_value")) * 100
    return framed.filter(~is_head).select(
        "trade_direction", "month", "commodity_category", "series", "category_value",
        "headline_value", (F.round(share * 100) / 100).alias("share_pct"), "components_value",
        (F.col("components_value") > F.col("headline_value")).alias("components_exceed"))


def trade_balance_by_category(latest: DataFrame, catalogue: DataFrame,
                              headline: str = HEADLINE_CATEGORY) -> DataFrame:
    """Exports minus imports per commodity category and calendar month.

    Direction follows the series name as in the fact, so re-exports count as exports.
    Headline totals are left out, since they would count their components twice; a
    side with no series that month counts as zero in the balance and its value is null.
    Values are summed per (category, month, direction) first, so the second step sees
    at most two rows per category-month.
    """
    rows = with_category(latest, catalogue).withColumn("trade_direction",
                                                       trade_direction("series_name"))
    per_side = rows.filter(F.col("commodity_category").isNotNull()
                           & (F.col("commodity_category") != headline)
                           & F.col("trade_direction").isNotNull()).groupBy(
        "commodity_category", month_start("trade_date").alias("month"), "trade_direction").agg(
        F.sum("value_gbp_m").alias("_value"), F.count_distinct("series_name").alias("_series"))
    side = {d: F.col("trade_direction") == d for d in ("export", "import")}
    agg = per_side.groupBy("commodity_category", "month").agg(
        F.max(F.when(side["export"], F.col("_value"))).alias("exports_value"),
        F.max(F.when(side["import"], F.col("_value"))).alias("imports_value"),
        F.coalesce(F.max(F.when(side["export"], F.col("_series"))), F.lit(0)).cast("long")
        .alias("export_series"),
        F.coalesce(F.max(F.when(side["import"], F.col("_series"))), F.lit(0)).cast("long")
        .alias("import_series"))
    balance = (F.coalesce(F.col("exports_value"), F.lit(0.0))
               - F.coalesce(F.col("imports_value"), F.lit(0.0)))
    return agg.select("commodity_category", "month", "exports_value", "imports_value",
                      balance.alias("balance"), "export_series", "import_series")
