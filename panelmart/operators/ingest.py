"""Ingestion of landed series payloads into the raw long panel.

A payload is one fetched JSON document; its `months` array holds {date, value} text
elements. Bodies are parsed with a declared element schema; anything that is not one
JSON object (null bodies, HTML, truncated text) yields no rows and never fails the job.
Configured codes are matched first, so only payloads that will land are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.functions.dates import months_between_starts, parse_month_text
from panelmart.functions.numeric import coerce_number, is_number_text
from panelmart.functions.text import strip_upper
from panelmart.operators.joins import join_lookup

# Declared element schema: only date and value are read; other keys are ignored.
ELEMENT_SCHEMA = "struct<date: string, value: string>"
# A whole JSON number after either key; quoted before parsing, so that its text stays as written.
BARE_NUMBER = (r'("(?:date|value)"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
               r'(?=\s*[,}])')
# Spark's reader accepts more than JSON unless told otherwise.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Stands behind a body to show where reading it ended.
END_OF_BODY = "end of body"

DEFAULT_UNIT = "GBP_million"
DEFAULT_SOURCE = "FEED_MTS"
INGESTED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

RAW_COLUMNS = ["payload_id", "period", "value", "series", "unit", "source", "ingested_at"]


def parse_payloads(payloads: DataFrame, arrays: tuple[str, ...] = ("months",)) -> DataFrame:
    """Add _object (body is one JSON object) and _<name> for each of its arrays (null if it has none).

    The body is read once, between brackets and with a mark behind it. Exactly one value stands
    before the mark only if the body is one value; text after it, or a bracket that closes too
    early, moves or hides the mark. Array elements are parsed one by one: one that is no object
    becomes an element of nulls.
    """
    fields = ", ".join(f"{name}: array<string>" for name in arrays)
    body = F.regexp_replace("body", BARE_NUMBER, '$1"$2"')
    mark = F.lit(f',{{"{arrays[0]}":["{END_OF_BODY}"]}}]')
    values = F.from_json(F.concat(F.lit("["), body, mark), f"array<struct<{fields}>>", STRICT_JSON)
    read = payloads.withColumn("_values", values)
    first, last = F.get("_values", F.lit(0)), F.get(F.get("_values", F.lit(1))[arrays[0]], F.lit(0))
    obj = (F.size("_values") == 2) & first.isNotNull() & (last == END_OF_BODY)
    return read.withColumns({"_object": F.coalesce(obj, F.lit(False))} | {
        f"_{name}": F.when(obj, F.transform(first[name], lambda x: F.from_json(x, ELEMENT_SCHEMA)))
        for name in arrays}).drop("_values")


def flatten_months(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per months element with its 0-based position and raw date and value text."""
    return _elements(parse_payloads(payloads), "_months", keep)


def _elements(parsed: DataFrame, array: str, keep: tuple[str, ...]) -> DataFrame:
    # outer, as a plain explode would first parse all bodies to drop those without elements
    return parsed.select(
        "payload_id", "series_code", *keep,
        F.posexplode_outer(array).alias("element_index", "_el")).where("element_index is not null").select(
        "payload_id", "series_code", *keep, F.col("element_index").cast("int"),
        F.col("_el.date").alias("date_text"), F.col("_el.value").alias("value_text"))


def configured(payloads: DataFrame, codes: DataFrame) -> DataFrame:
    """Payloads whose series_code equals a configured code exactly, with its series name."""
    lookup = codes.select(F.col("code").alias("series_code"), F.col("series"))
    return join_lookup(payloads, lookup, "series_code", "inner")


def ingest(payloads: DataFrame, codes: DataFrame, unit: str = DEFAULT_UNIT,
           source: str = DEFAULT_SOURCE, keep: tuple[str, ...] = ()) -> DataFrame:
    """The raw long panel: coerced period and value per element, audit columns stamped.

    ``keep`` names payload columns to add at the end.
    """
    elements = flatten_months(configured(payloads, codes), keep=("series", "fetched_at", *keep))
    return elements.select(
        "payload_id",
        parse_month_text("date_text").alias("period"),
        coerce_number("value_text").alias("value"),
        "series",
        F.lit(unit).alias("unit"),
        F.lit(source).alias("source"),
        F.date_format("fetched_at", INGESTED_AT_FORMAT).alias("ingested_at"), *keep)


def ingest_status(payloads: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows each configured code produced over all its payloads; no_data when none.

    Counting array sizes per payload gives the row counts without exploding anything.
    """
    parsed = parse_payloads(payloads.select("series_code", "body"))
    per_code = parsed.groupBy(F.col("series_code").alias("code")).agg(
        F.sum(F.coalesce(F.size("_months"), F.lit(0))).alias("_rows"))
    out = codes.select("code", "series").join(per_code, "code", "left")
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("long")
    return out.select("code", "series", rows.alias("rows"), (rows == 0).alias("no_data"))


def invalid_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads yielding no months element, with the first reason that applies."""
    parsed = parse_payloads(payloads)
    n = F.size("_months")
    reason = (F.when(F.col("body").isNull(), "null_body")
              .when(~F.col("_object"), "not_json")
              .when(F.col("_months").isNull(), "no_months")
              .otherwise("empty_months"))
    bad = parsed.filter(F.col("_months").isNull() | (n == 0))
    return bad.select("payload_id", "series_code", "http_status", reason.alias("reason"))


def parse_failures(payloads: DataFrame, codes: DataFrame) -> DataFrame:
    """Elements of configured payloads whose date or value text does not coerce."""
    elements = flatten_months(configured(payloads, codes))
    date_bad = parse_month_text("date_text").isNull()
    value_bad = ~is_number_text("value_text")
    reason = (F.when(date_bad & value_bad, "both").when(date_bad, "date").otherwise("value"))
    return elements.filter(date_bad | value_bad).select(
        "payload_id", "element_index", "series_code", "date_text", "value_text",
        reason.alias("reason"))


def unconfigured_codes(payloads: DataFrame, codes: DataFrame) -> DataFrame:
    """Fetched codes matching no configured code exactly, with a near match if any."""
    parsed = parse_payloads(payloads.select("series_code", "body"))
    usable = F.col("_months").isNotNull() & (F.size("_months") > 0)
    per_code = parsed.groupBy("series_code").agg(
        F.count(F.lit(1)).alias("payloads"), F.count_if(usable).alias("usable_payloads"))
    exact = codes.select(F.col("code").alias("series_code"))
    stray = per_code.join(exact, "series_code", "left_anti")
    near = codes.select(F.col("code").alias("near_code"))
    matched = join_lookup(stray.withColumn("_norm", strip_upper("series_code")),
                          near.withColumn("_norm", F.col("near_code")), "_norm", "left")
    return matched.select("series_code", F.col("payloads").cast("long"), "near_code",
                          F.col("usable_payloads").cast("long"))


DEFAULT_MAX_AGE_DAYS = 45


def stale_series(payloads: DataFrame, codes: DataFrame,
                 max_age_days: int = DEFAULT_MAX_AGE_DAYS) -> DataFrame:
    """Configured codes whose last usable payload is older than max_age_days.

    Age is measured in calendar days from the newest fetch anywhere in the landing, so a
    feed that silently stopped (or only returns empty bodies) stands out against feeds
    that kept landing. A code with no usable payload at all is stale. Per-code maxima
    combine before the shuffle; the newest fetch is one scalar aggregate.
    """
    parsed = parse_payloads(payloads.select("series_code", "fetched_at", "body"))
    usable = F.col("_months").isNotNull() & (F.size("_months") > 0)
    per_code = parsed.groupBy(F.col("series_code").alias("code")).agg(
        F.count(F.lit(1)).alias("payloads"), F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(usable, F.col("fetched_at"))).alias("last_usable_at"))
    newest = payloads.agg(F.max("fetched_at").cast("string").alias("m")).first()["m"]
    as_of = F.lit(newest).cast(payloads.schema["fetched_at"].dataType)
    out = codes.select("code", "series").join(per_code, "code", "left")
    age = F.datediff(F.to_date(as_of), F.to_date("last_usable_at"))
    return out.select(
        "code", "series", F.coalesce(F.col("payloads"), F.lit(0)).cast("long").alias("payloads"),
        "last_fetched_at", "last_usable_at", as_of.alias("as_of"), age.alias("days_since_usable"),
        (F.col("last_usable_at").isNull() | (age > max_age_days)).alias("stale"))


def element_counts(payloads: DataFrame) -> DataFrame:
    """Payloads with ``elements``, how many rows flatten_months makes of each; 0 if it can't use one."""
    parsed = parse_payloads(payloads)
    return parsed.select(*payloads.columns, F.coalesce(F.size("_months"), F.lit(0)).cast("long").alias("elements"))


QUARTER_TEXT = r"^[0-9]{4} Q[1-4]\z"


def reconcile_quarters(payloads: DataFrame) -> DataFrame:
    """Each published quarter total beside the sum of the quarter's months in the same body.

    A month that is repeated counts with its last valid value. Everything a total needs is in its own
    row, so nothing is shuffled.
    """
    valid = F.filter(F.transform("_months", lambda x: F.struct(
        parse_month_text(x["date"]).alias("month"), coerce_number(x["value"]).alias("value"))), lambda x: x["value"].isNotNull())
    rows = (parse_payloads(payloads, ("months", "quarters")).withColumn("_valid", valid).where("_valid is not null")
            .select("payload_id", "series_code", "_valid", F.posexplode("_quarters").alias("element_index", "_q")))
    date, value = F.col("_q.date"), coerce_number("_q.value")
    start = F.when(date.rlike(QUARTER_TEXT), F.make_date(F.substring(date, 1, 4).cast("int"),
                                                         3 * F.substring(date, 7, 1).cast("int") - 2, F.lit(1)))
    rows = rows.withColumns({"quarter_start": start, "quarter_value": value}).where("quarter_start is not null and quarter_value is not null")
    values = F.filter(F.transform(F.sequence(F.lit(0), F.lit(2)), lambda k: F.try_element_at(
        F.filter("_valid", lambda x: x["month"] == F.add_months("quarter_start", k)), F.lit(-1))["value"]), lambda v: v.isNotNull())
    rows = rows.withColumn("_values", values)
    total = F.when(F.size("_values") > 0, F.aggregate("_values", F.lit(0.0), lambda a, v: a + v))
    return rows.select("payload_id", "element_index", "series_code", "quarter_start", "quarter_value",
                       F.size("_values").alias("months"), total.alias("months_total")).withColumn(
        "difference", F.when(F.col("months") == 3, F.round(F.col("quarter_value") - F.col("months_total"), 6)))


def release_punctuality(schedule: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every due date of every scheduled code, with the first usable response before the next one.

    A response knows its due date from the schedule, so responses and due dates meet by an equal key.
    """
    newest = payloads.agg(F.to_date(F.max("fetched_at"))).first()[0]
    as_of, every, first = F.lit(newest).cast("date"), F.greatest("every_months", F.lit(0)), F.col("first_due")
    due = F.add_months(first, F.col("_k") * every)  # the schedule's day, or the last one of a shorter month
    span = F.when(every > 0, F.floor(months_between_starts(first, as_of) / every)).otherwise(0).cast("int")
    dues = (schedule.where(first <= as_of).select("code", "grace_days", first, every.alias("every_months"),
                                                  F.explode(F.sequence(F.lit(0), span)).alias("_k"))
            .withColumn("due_date", due).where(F.col("due_date") <= as_of))
    usable = (element_counts(payloads.select("series_code", "fetched_at", "body")).where("elements > 0")
              .groupBy(F.col("series_code").alias("code"), F.to_date("fetched_at").alias("landed_on")).agg(F.first("elements").alias("_n")))
    landed = usable.join(schedule.select("code", "first_due", every.alias("every_months")), "code").where("landed_on >= first_due")
    months = months_between_starts(first, F.col("landed_on"))
    landed = landed.withColumn("_k", F.when(F.col("every_months") > 0, F.floor(months / F.col("every_months"))).otherwise(0).cast("int"))
    # a response early in a due month still belongs to the due date before
    landed = landed.withColumn("_k", F.when(F.col("landed_on") < due, F.col("_k") - 1).otherwise(F.col("_k")))
    firsts = landed.groupBy("code", "_k").agg(F.min("landed_on").alias("landed_on"))
    late = F.datediff("landed_on", "due_date")
    status = (F.when(late <= F.col("grace_days"), "on_time").when(late.isNotNull(), "late")
              .when(F.datediff(as_of, "due_date") <= F.col("grace_days"), "pending").otherwise("missed"))
    return dues.join(firsts, ["code", "_k"], "left").select("code", "due_date", "landed_on", late.alias("days_late"), status.alias("status"))
