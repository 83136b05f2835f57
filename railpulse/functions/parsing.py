"""Parsing of the feeds' text fields.

The feeds carry numbers, times and wrapped texts as strings.  Everything
here is lenient: text that does not match gives NULL instead of an error,
so one bad value never fails a job (ANSI mode stays on for everything else).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and digits, optionally followed by '.' and digits, with
# white space allowed at either edge.  Group 1 is the integer part.
NUMBER_PATTERN = r"^\s*([+-]?\d+)(\.\d+)?\s*$"

# ISO-8601 date-time with an optional fraction and an optional offset.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
ISO_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)$"

# The feed's Pacific zone abbreviations and their fixed UTC offsets.
ZONE_OFFSETS = {"PDT": "-07:00", "PST": "-08:00"}

# Advisory times such as 'Mon Oct 27 2025 09:42 PM PDT': weekday, month,
# day, year, 12-hour clock, AM/PM and zone.
ADVISORY_TIME_PATTERN = (
    r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{2}) (\d{4}) (\d{2}):(\d{2}) ([AP]M) (PDT|PST)$"
)

# The feed clock: date 'MM/dd/yyyy', time 'HH:mm:ss AM|PM ZZZ' with a
# 24-hour HH (the AM/PM marker is redundant and ignored).
FEED_DATE_PATTERN = r"^(\d{2})/(\d{2})/(\d{4})$"
FEED_TIME_PATTERN = r"^(\d{2}):(\d{2}):(\d{2})\s+[AaPp][Mm]\s+(PDT|PST)$"


def _zone_offset(zone: Column) -> Column:
    return F.try_element_at(
        F.create_map(*[F.lit(x) for kv in ZONE_OFFSETS.items() for x in kv]), zone)


def is_parseable_number(c: Column) -> Column:
    """True when ``c`` is a sign, digits and an optional fraction; NULL for NULL."""
    return c.rlike(NUMBER_PATTERN)


def lenient_int(c: Column) -> Column:
    """Integer part of a numeric string, or NULL.

    ``' 4 '`` gives 4, ``'1.5'`` gives 1, ``'abc'`` and ``''`` give NULL, and
    values beyond the int range give NULL rather than failing the job.
    """
    return F.regexp_extract(c, NUMBER_PATTERN, 1).try_cast("int")


def parse_minutes(c: Column) -> Column:
    """Minutes to departure: exactly ``'Leaving'`` is 0, else ``lenient_int``."""
    return F.when(c == F.lit("Leaving"), F.lit(0)).otherwise(lenient_int(c))


def iso_utc_timestamp(c: Column) -> Column:
    """ISO-8601 text as a timestamp; text without an offset is taken as UTC.

    Returns NULL for anything that is not an ISO-8601 date-time.
    """
    # Spark parses an offset only after seconds
    timed = F.regexp_replace(c, r"^(.{10}[T ]\d{2}:\d{2})(?!:)", "$1:00")
    with_zone = F.when(c.rlike(ISO_OFFSET_PATTERN), timed).otherwise(F.concat(timed, F.lit("Z")))
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), F.try_to_timestamp(with_zone))


def advisory_local_time(c: Column) -> Column:
    """Parse an advisory time such as ``'Mon Oct 27 2025 09:42 PM PDT'`` to UTC.

    The weekday is ignored; PDT is UTC-7 and PST UTC-8, so the repeated hour
    of the autumn clock change maps to two distinct instants.  Any other
    form or zone gives NULL.
    """
    part = lambda i: F.regexp_extract(c, ADVISORY_TIME_PATTERN, i)
    text = F.concat_ws(" ", part(1), F.lpad(part(2), 2, "0"), part(3),
                       F.concat(F.lpad(part(4), 2, "0"), F.lit(":"), part(5)),
                       F.upper(part(6)), _zone_offset(part(7)))
    return F.when(c.rlike(ADVISORY_TIME_PATTERN),
                  F.try_to_timestamp(text, F.lit("MMM dd yyyy hh:mm a XXX")))


def feed_local_time(date: Column, time: Column) -> Column:
    """The feed's own clock (``'10/19/2025'`` + ``'18:10:24 PM PDT'``) in UTC."""
    d = lambda i: F.regexp_extract(date, FEED_DATE_PATTERN, i)
    t = lambda i: F.regexp_extract(time, FEED_TIME_PATTERN, i)
    text = F.concat(d(3), F.lit("-"), d(1), F.lit("-"), d(2), F.lit(" "),
                    t(1), F.lit(":"), t(2), F.lit(":"), t(3), _zone_offset(t(4)))
    return F.when(date.rlike(FEED_DATE_PATTERN) & time.rlike(FEED_TIME_PATTERN),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def unwrap_text(c: Column) -> Column:
    """The ``#cdata-section`` text of a wrapped field, edge white space removed."""
    return F.regexp_replace(c.getField("#cdata-section"), r"^\s+|\s+$", "")


def parse_payload(c: Column, schema) -> Column:
    """Decode a JSON body with an explicit schema (NULL fields where it does not fit)."""
    return F.from_json(c, schema)


def encode_payload(c: Column) -> Column:
    """Encode a struct payload back to JSON text for staging."""
    return F.to_json(c)


def snapshot_name(ts: Column, feed: Column) -> Column:
    """A struct of the ISO fetch time and the staged name ``<yyyy-MM-dd>/<feed>_<HHmmss>.json``.

    Formats in the session time zone, which the package keeps at UTC.
    """
    return F.struct(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'").alias("ingested_at"),
        F.concat(F.date_format(ts, "yyyy-MM-dd"), F.lit("/"), feed, F.lit("_"),
                 F.date_format(ts, "HHmmss"), F.lit(".json")).alias("path"))
