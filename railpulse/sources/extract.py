"""The comma-separated trips extract: parsing, loading, rejects and export.

Lines are tokenised with one JVM regular expression: a field is either a
double-quoted run (a doubled quote inside stands for one quote) or an
unquoted run without commas or quotes, and must sit between line edges or
commas.  Joining the tokens back with commas must reproduce the line
exactly; otherwise the quoting is broken and the line counts as having the
wrong number of fields.  Unquoted ``''``, ``'NULL'`` and ``'null'`` are NULL;
every other text, including ``'Null'`` and quoted values, stays text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.functions.parsing import ISO_TIMESTAMP_PATTERN
from railpulse.operators.caching import keep
from railpulse.schemas import TRIP_COLUMNS, TRIPS

FIELD_PATTERN = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,"]*+)(?=,|$)'
NULL_TOKENS = ("", "NULL", "null")
INT_PATTERN = r"^[+-]?\d+$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
OFFSET_TIMESTAMP_PATTERN = ISO_TIMESTAMP_PATTERN.replace(")?$", ")$")
EXPORT_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Stands for an empty field without quotes while an extract is read.
NO_VALUE = "\x01"
HEADER = ",".join(TRIP_COLUMNS)


def tokenize(line: Column) -> Column:
    """The raw fields of a CSV line, quotes still in place."""
    return F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)


# Type codes of the trips columns, in load order: text, int, double,
# timestamp with offset, date.
_KIND = {T.StringType: "s", T.IntegerType: "i", T.DoubleType: "d", T.TimestampType: "t",
         T.DateType: "D"}
KINDS = [_KIND[type(f.dataType)] for f in TRIPS.fields]


def convert(value: Column, kind: str) -> Column:
    """A field's value in its column type; NULL when it does not convert."""
    if kind == "i":
        return F.when(value.rlike(INT_PATTERN), value.try_cast("int"))
    if kind == "d":
        return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("double"))
    if kind == "t":
        return F.when(value.rlike(OFFSET_TIMESTAMP_PATTERN), F.try_to_timestamp(value))
    if kind == "D":
        return F.when(value.rlike(DATE_PATTERN), F.try_to_date(value, "yyyy-MM-dd"))
    return value


def _fails(value: Column, kind: Column) -> Column:
    """True when a non-NULL value does not convert to the type ``kind`` names."""
    checks = F.when(kind == F.lit("s"), F.lit(False))
    for code in ("i", "d", "t", "D"):
        checks = checks.when(kind == F.lit(code), convert(value, code).isNull())
    return value.isNotNull() & checks


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when the line loads) and the 16 typed trips columns.

    ``lines`` holds data lines only (no header, no empty lines) in a ``line``
    column; other columns are kept.  The validity check walks the parsed
    fields once with ``zip_with``, so a filter on ``reason`` that the
    optimizer moves below the parsing step repeats only one expression.
    """
    parsed = lines.withColumn("_tokens", tokenize(F.col("line")))
    parsed = parsed.withColumn("_fields", F.transform(F.col("_tokens"), field_value))
    kinds = F.array(*[F.lit(k) for k in KINDS])
    bad_count = ((F.array_join(F.col("_tokens"), ",") != F.col("line"))
                 | (F.size(F.col("_tokens")) != F.lit(len(KINDS))))
    bad_value = F.exists(F.zip_with(F.col("_fields"), kinds, _fails), lambda failed: failed)
    reason = F.when(bad_count, F.lit("field_count")).when(bad_value, F.lit("bad_value"))
    checked = parsed.withColumn("reason", reason)
    typed = [convert(F.try_element_at(F.col("_fields"), F.lit(i + 1)), kind).alias(field.name)
             for i, (field, kind) in enumerate(zip(TRIPS.fields, KINDS))]
    return checked.select(*lines.columns, "reason", *typed)


def field_value(token: Column) -> Column:
    """A raw field's value: quotes removed and doubled quotes undone; NULL tokens NULL."""
    quoted = F.startswith(token, F.lit('"'))
    inner = F.regexp_replace(F.substr(token, F.lit(2)), F.lit('"$'), F.lit(""))
    unquoted = F.regexp_replace(inner, F.lit('""'), F.lit('"'))
    return F.when(quoted, unquoted).when(~token.isin(*NULL_TOKENS), token)


def normalize_nulls(df: DataFrame, tokens=NULL_TOKENS, columns: list[str] | None = None) -> DataFrame:
    """Turn the NULL tokens (``'NULL'``, ``'null'``, ``''``) of string columns into NULL.

    Other casings such as ``'Null'`` stay text.
    """
    targets = columns if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(~F.col(c).isin(*tokens), F.col(c)) for c in targets})


def data_lines(extract: DataFrame) -> DataFrame:
    """Extract lines without each file's header (line 1) and without empty lines."""
    return extract.filter((F.col("line_no") != F.lit(1)) & (F.col("line") != F.lit("")))


def load_extract(extract: DataFrame) -> DataFrame:
    """Typed trips rows of every line that loads, in trips column order."""
    return parse_lines(data_lines(extract)).filter(F.col("reason").isNull()).select(*TRIP_COLUMNS)


def extract_rejects(extract: DataFrame) -> DataFrame:
    """Every non-empty data line the load refuses, with ``field_count`` or ``bad_value``."""
    return (parse_lines(data_lines(extract)).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def read_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Read extract files as ``(file_name, line_no, line)``, one row per record.

    Every file under ``path`` is read, not only the first.  A line that ends
    within a quoted field goes on in the next one, so the lines of a file are
    put in order and joined where a field holds line breaks.  Each file's header
    is recognised by its content and given line number 1; data records get no
    number (NULL).
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    in_file = Window.partitionBy("file").orderBy("block", "place")
    within = F.coalesce(F.sum(quotes % 2).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2 == 1
    numbered = lines.withColumn("within", within).withColumn(
        "record", F.count_if(~F.col("within")).over(in_file.rowsBetween(Window.unboundedPreceding, 0)))
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "line")))
    record = F.array_join(F.transform(parts, lambda part: part["line"]), "\n")
    # files with Windows line ends keep a carriage return before each break
    whole = numbered.groupBy("file", "record").agg(F.regexp_replace(record, "\r$", "").alias("line"))
    return whole.select(F.element_at(F.split("file", "/"), -1).alias("file_name"),
                        F.when(F.col("line") == F.lit(HEADER), F.lit(1)).cast("int").alias("line_no"), "line")


def load_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Load extract files into typed trips rows; returns ``(rows, rejects)``."""
    lines = read_extract_files(spark, path)
    body = lines.filter(F.col("line_no").isNull() & (F.col("line") != F.lit("")))
    parsed = keep(parse_lines(body))
    rows = parsed.filter(F.col("reason").isNull()).select(*TRIP_COLUMNS)
    rejects = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line", "reason")
    return rows, rejects


def csv_field(name: str, kind: str) -> Column:
    """A column as extract text: texts in quotes, NULL as an empty field without quotes.

    Quotes keep the texts ``NULL``, ``null`` and ``''`` apart from a missing value.
    """
    value = F.col(name)
    if kind == "t":
        value = F.date_format(value, EXPORT_TIMESTAMP)
    elif kind == "s":
        value = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(value.cast("string"), F.lit(""))


def export_csv(trips: DataFrame, path: str, compression: str | None = None,
               single_file: bool = False) -> None:
    """Write trips as CSV, each part file with a header.

    Writes in parallel, one part per partition; ``single_file`` funnels the
    write through one task and is only meant for small extracts.  Timestamps
    keep microseconds and their UTC offset.
    """
    out = trips.select(*TRIP_COLUMNS)
    out = out.repartition(1) if single_file else out
    record = F.concat_ws(",", *[csv_field(field.name, kind) for field, kind in zip(TRIPS.fields, KINDS)])
    # the low 33 bits of the id count the rows of a partition
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    text = out.select(F.when(first, F.concat(F.lit(HEADER + "\n"), record)).otherwise(record).alias("value"))
    writer = text.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Trips rows of an extract that ``export_csv`` wrote.

    Records are read whole, so texts may hold line breaks; a record that does
    not fit the trips columns fails the read instead of going missing.
    """
    return (spark.read.schema(TRIPS).option("header", True).option("multiLine", True).option("lineSep", "\n")
            .option("escape", '"').option("nullValue", NO_VALUE).option("emptyValue", "").option("mode", "FAILFAST")
            .option("timestampFormat", EXPORT_TIMESTAMP).option("dateFormat", "yyyy-MM-dd").csv(path))
