"""Raw feed responses: validation, envelopes and schema reporting.

Bodies are parsed once into Spark's binary ``VARIANT`` form
(``try_parse_json``: NULL for text that is not JSON) and inspected with
path lookups, which stay JVM-side and never fail a job on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.functions.classify import ingestion_date
from railpulse.functions.parsing import iso_utc_timestamp
from railpulse.schemas import FEEDS

REJECT_REASONS = ("malformed", "bad_timestamp", "unknown_feed", "missing_payload")


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def _is_object(v: Column, path: str = "$") -> Column:
    return _get(v, path, "map<string,variant>").isNotNull()


def body_variant(body: Column) -> Column:
    """The body as a VARIANT, NULL when it is not one JSON value.

    As the only element of an array, a value cannot be followed by other text
    or by a second value, which the parser would pass over.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    return F.when(F.size(_get(alone, "$", "array<variant>")) == 1, _get(alone, "$[0]", "variant"))


def misplaced_objects(v: Column) -> Column:
    """True when root.station, a station's etd or an etd's estimate is an object, not an array."""
    stations = _get(v, "$.root.station", "array<variant>")
    etd_object = F.exists(stations, lambda s: _is_object(s, "$.etd"))
    estimate_object = F.exists(stations, lambda s: F.exists(
        _get(s, "$.etd", "array<variant>"), lambda e: _is_object(e, "$.estimate")))
    return (_is_object(v, "$.root.station")
            | F.coalesce(etd_object, F.lit(False)) | F.coalesce(estimate_object, F.lit(False)))


def reject_reason(responses: DataFrame) -> Column:
    """The first failed check of a response, or NULL when it is valid."""
    body, v = F.col("body"), body_variant(F.col("body"))
    malformed = body.isNotNull() & (v.isNull() | ~_is_object(v) | misplaced_objects(v))
    bad_time = iso_utc_timestamp(F.col("requested_at")).isNull()
    unknown = F.coalesce(~F.col("feed_type").isin(*FEEDS), F.lit(True))
    missing = body.isNull() | _get(v, "$.root", "variant").isNull()
    return (F.when(malformed, F.lit(REJECT_REASONS[0]))
            .when(bad_time, F.lit(REJECT_REASONS[1]))
            .when(unknown, F.lit(REJECT_REASONS[2]))
            .when(missing, F.lit(REJECT_REASONS[3])))


def departure_reject_reason(responses: DataFrame) -> Column:
    """Why a response gives no departures, or NULL: ``reject_reason``'s, ``http_status`` or ``other_feed``."""
    return F.coalesce(reject_reason(responses),
                      F.when(~F.col("http_status").eqNullSafe(200), F.lit("http_status"))
                      .when(F.col("feed_type") != F.lit("etd"), F.lit("other_feed")))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Every response with ``reject_reason`` (NULL when valid); valid + rejected = input."""
    return responses.withColumn("reject_reason", reject_reason(responses))


def drop_empty_payloads(responses: DataFrame) -> DataFrame:
    """Discard responses whose body is NULL, not a JSON object, or an object without keys."""
    keys = F.size(F.map_keys(_get(body_variant(F.col("body")), "$", "map<string,variant>")))
    return responses.filter(F.coalesce(keys > 0, F.lit(False)))


def keep_response(responses: DataFrame) -> Column:
    """Responses worth staging: HTTP 200, a known feed, a parseable time, a non-empty object."""
    v = body_variant(F.col("body"))
    keys = F.size(F.map_keys(_get(v, "$", "map<string,variant>")))
    return ((F.col("http_status") == F.lit(200)) & F.col("feed_type").isin(*FEEDS)
            & iso_utc_timestamp(F.col("requested_at")).isNotNull()
            & F.coalesce(keys > 0, F.lit(False)))


def snapshot_path(ts: Column, feed_type: Column) -> Column:
    """``<yyyy-MM-dd>/<feed>_<HHmmss>.json`` of a UTC fetch time (UTC session)."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd"), F.lit("/"), feed_type, F.lit("_"),
                    F.date_format(ts, "HHmmss"), F.lit(".json"))


def wrap_envelopes(responses: DataFrame) -> DataFrame:
    """Kept responses as snapshot envelopes, body unchanged.

    ``ingested_at`` is the UTC fetch time as ISO text with six fraction
    digits and ``+00:00``; the UTC session time zone is assumed.
    """
    kept = responses.filter(keep_response(responses))
    ts = iso_utc_timestamp(F.col("requested_at"))
    return kept.select(
        "response_id",
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'").alias("ingested_at"),
        "feed_type", F.col("body").alias("payload"),
        ingestion_date(ts).alias("ingestion_date"),
        snapshot_path(ts, F.col("feed_type")).alias("path"))


def merged_body_schema(responses: DataFrame) -> DataFrame:
    """One row: the merged schema of all bodies that are JSON objects, as type text.

    ``schema_of_variant_agg`` merges per-partition schemas, so only one
    schema string per partition crosses the shuffle.  A field whose type
    differs between bodies (an object where an array is expected, say) is
    reported as ``VARIANT``: exactly the drift this report exists to show.
    """
    v = body_variant(F.col("body"))
    objects = responses.select(v.alias("v")).filter(_is_object(F.col("v")))
    return objects.agg(F.schema_of_variant_agg(F.col("v")).alias("schema"))


def body_shapes(responses: DataFrame) -> DataFrame:
    """Distinct body schemas (type text) with the number of bodies of each shape.

    Bodies that are not JSON objects are left out.  Grouping by the schema
    text reduces the input to one row per distinct shape, which is what the
    drift report needs.
    """
    v = body_variant(F.col("body"))
    objects = responses.select(v.alias("v")).filter(_is_object(F.col("v")))
    return objects.groupBy(F.schema_of_variant(F.col("v")).alias("shape")).agg(
        F.count(F.lit(1)).alias("bodies"))


def parse_shape(spark: SparkSession, shape: str) -> T.DataType:
    """A body schema's type text as a Spark data type."""
    ddl = shape.replace("OBJECT<", "STRUCT<")
    return spark.createDataFrame([], f"v {ddl}").schema[0].dataType


def field_type_report(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """``(field_path, data_type, bodies)``: every field path of every body shape.

    A path that arrives with different types in different bodies gets one
    row per type, each with the number of bodies that carried it.  Only the
    distinct shapes (a handful per feed) reach the driver, to be flattened.
    """
    counts: dict[tuple[str, str], int] = {}
    for shape, bodies in body_shapes(responses).collect():
        for path, type_name in schema_paths(parse_shape(spark, shape)):
            counts[(path, type_name)] = counts.get((path, type_name), 0) + bodies
    rows = [(p, t, n) for (p, t), n in sorted(counts.items())]
    return spark.createDataFrame(rows, "field_path string, data_type string, bodies bigint")


def schema_paths(data_type: T.DataType, prefix: str = "") -> list[tuple[str, str]]:
    """Flatten a data type into ``(field_path, type)`` pairs; arrays add ``[]``."""
    out: list[tuple[str, str]] = []
    if isinstance(data_type, T.StructType):
        for field in data_type.fields:
            path = f"{prefix}.{field.name}" if prefix else field.name
            out.append((path, _type_name(field.dataType)))
            out.extend(schema_paths(field.dataType, path))
    elif isinstance(data_type, T.ArrayType):
        out.extend(schema_paths(data_type.elementType, prefix + "[]"))
    return out


def _type_name(data_type: T.DataType) -> str:
    if isinstance(data_type, T.StructType):
        return "object"
    if isinstance(data_type, T.ArrayType):
        return f"array<{_type_name(data_type.elementType)}>"
    return data_type.simpleString()
