"""The landing table: one row per API response, with its request context and body text.

Each body is parsed once into a VARIANT.  A response is usable when the body is a JSON
object holding its resource's record array (or, for single-record resources, the fields
that make it a record); anything else is routed to the rejects with a reason.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.schemas import API_RESPONSES
from pitchside.sources.tables import read_table

# Record array of each list resource, by the resource name of the landing table.
RECORD_ARRAYS = {
    "areas": "areas",
    "competitions": "competitions",
    "matches": "matches",
    "teams": "teams",
    "standings": "standings",
    "top_scorers": "scorers",
}
# Resources whose whole body is one record.
SINGLE_RECORDS = ("persons", "competition")

# Where records hold numbers and times that must fit a raw column.
TYPED_FIELDS = {
    "areas": {"$.id": "bigint"},
    "competitions": {"$.id": "bigint", "$.lastUpdated": "timestamp"},
    "matches": {"$.id": "bigint", "$.matchday": "bigint", "$.attendance": "bigint", "$.utcDate": "timestamp", "$.lastUpdated": "timestamp"},
    "teams": {"$.id": "bigint", "$.founded": "bigint", "$.lastUpdated": "timestamp"},
    "persons": {"$.id": "bigint", "$.shirtNumber": "bigint", "$.dateOfBirth": "date", "$.lastUpdated": "timestamp"},
    "top_scorers": {"$.player.id": "bigint", "$.goals": "bigint", "$.assists": "bigint", "$.penalties": "bigint"},
}

CONTEXT = ["response_id", "resource", "competition_code", "season_year", "fetched_at"]


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Scan the landing table with its explicit schema (no inference)."""
    return read_table(spark, path, API_RESPONSES)


def _record_array(v: Column) -> Column:
    arr = None
    for resource, key in RECORD_ARRAYS.items():
        branch = F.try_variant_get(v, f"$.{key}", "array<variant>")
        arr = F.when(F.col("resource") == resource, branch) if arr is None else arr.when(
            F.col("resource") == resource, branch)
    return arr.when(F.col("resource").isin(*SINGLE_RECORDS), F.array(v))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Context columns plus ``_v`` (the parsed body), ``_records`` and ``reason`` (NULL when usable)."""
    # Read as the only element of an array, so that text after the object makes the body malformed.
    whole = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]"))), "$", "array<variant>")
    v = F.when(F.size(whole) == 1, F.get(whole, F.lit(0)))
    parsed = responses.select(*CONTEXT, F.col("body"), v.alias("_v"))
    pv = F.col("_v")
    person_id = F.try_variant_get(pv, "$.id", "variant")
    seasons = F.try_variant_get(pv, "$.seasons", "array<variant>")
    records = _record_array(pv)
    reason = (F.when(F.col("body").isNull(), F.lit("null_body"))
               .when(pv.isNull() | ~F.col("body").rlike(r"^\s*\{"), F.lit("malformed"))
               .when((F.col("resource") == "persons") & (person_id.isNull() | F.is_variant_null(person_id)),
                     F.lit("missing_key"))
               .when((F.col("resource") == "competition") & seasons.isNull(), F.lit("missing_key"))
               .when(records.isNull(), F.lit("missing_key")))
    return parsed.select(*CONTEXT, "_v", records.alias("_records"), reason.alias("reason"))


def _unfit() -> Column:
    """Whether a record of the response holds a value that does not fit its raw column."""
    def misfit(record: Column, path: str, dtype: str) -> Column:
        text = F.try_variant_get(record, path, "string")
        return text.isNotNull() & text.try_cast(dtype).isNull()

    def any_misfit(fields: Mapping[str, str]) -> Callable[[Column], Column]:
        return lambda record: reduce(Column.__or__, [misfit(record, *f) for f in fields.items()])

    unfit = F.lit(False)
    for resource, fields in TYPED_FIELDS.items():
        unfit = F.when(F.col("resource") == resource, F.exists("_records", any_misfit(fields))).otherwise(unfit)
    matchday = F.try_variant_get("_v", "$.season.currentMatchday", "string")
    unfit = F.when(F.col("resource") == "standings", matchday.isNotNull() & matchday.try_cast("bigint").isNull()).otherwise(unfit)
    return F.coalesce(unfit, F.lit(False))


def parsed_records(responses: DataFrame) -> DataFrame:
    """Every response with what becomes of it: context, ``matchday``, ``reason`` (of a reject), ``failed`` and its records.

    A response fails whole when one of its records holds a value that does not fit its raw column.  Each usable
    response has one row for each record (``ordinal``, ``record``); others have one row without.
    """
    matchday = F.try_variant_get("_v", "$.season.currentMatchday", "bigint").alias("matchday")
    usable = F.when(F.col("reason").isNull(), F.col("_records"))
    return (parse_responses(responses).withColumn("failed", F.col("reason").isNull() & _unfit())
            .select(*CONTEXT, matchday, "reason", "failed", F.posexplode_outer(usable).alias("ordinal", "record")))


def payload_rejects(responses: DataFrame) -> DataFrame:
    """Responses that yield no usable records, each with its context and a reason."""
    return (parse_responses(responses).filter(F.col("reason").isNotNull())
            .select(*CONTEXT, "reason"))


def payload_records(responses: DataFrame, resources: Sequence[str] | None = None,
                    envelope: Mapping[str, tuple[str, str]] | None = None, keep_empty: Sequence[str] = (), fitting: bool = False) -> DataFrame:
    """One row per record of each usable response: context, ``ordinal`` and ``record`` (VARIANT).

    A usable response without records leaves no row, unless its resource is in ``keep_empty``:
    then it leaves one with a NULL record.

    With ``fitting``, responses with a value that does not fit its raw column are left out.

    ``envelope`` maps output names to (path, type) read from the body around the records,
    such as the current matchday of a standings response.
    """
    parsed = parse_responses(responses)
    if resources is not None:
        parsed = parsed.filter(F.col("resource").isin(*resources))
    extra = [F.try_variant_get(F.col("_v"), path, dtype).alias(name)
             for name, (path, dtype) in (envelope or {}).items()]
    records = F.when((F.size("_records") == 0) & F.col("resource").isin(*keep_empty), F.array(F.lit(None).cast("variant"))).otherwise(F.col("_records")) if keep_empty else F.col("_records")
    good = F.col("reason").isNull() & ~_unfit() if fitting else F.col("reason").isNull()
    # Rejects explode to a NULL ordinal and go afterwards: a filter on the reason itself would move below
    # the parse and repeat it.
    return (parsed.select(*CONTEXT, *extra, F.posexplode_outer(F.when(good, records)).alias("ordinal", "record"))
            .filter(F.col("ordinal").isNotNull()))


def read_payloads(responses: DataFrame) -> DataFrame:
    """One row per record with its context and the record's JSON text."""
    return (payload_records(responses)
            .select("response_id", "ordinal", "resource", "competition_code", "season_year",
                    "fetched_at", F.to_json("record").alias("record")))
