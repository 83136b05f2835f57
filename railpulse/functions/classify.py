"""Delay classification, rounding and display lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trip counts as delayed strictly above this many seconds.
DELAYED_AFTER = 120
# Delays above this many seconds are severe.
SEVERE_AFTER = 300

# Display colours of the known lines (hex), as the dashboard draws them.
LINE_COLORS = {
    "GREEN": "#339933",
    "RED": "#ff0000",
    "YELLOW": "#ffff33",
    "BLUE": "#0099cc",
    "ORANGE": "#ff9933",
}
# Display colours of the delay categories (hex).
CATEGORY_COLORS = {
    "On Time": "#339933",
    "Minor": "#ffff33",
    "Moderate": "#ff9933",
    "Severe": "#ff0000",
}

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def delay_minutes(seconds: Column) -> Column:
    """Seconds as minutes, rounded half-up to 2 dp."""
    return F.round(seconds / F.lit(60.0), 2)


def is_delayed(seconds: Column, delayed_after: int = DELAYED_AFTER) -> Column:
    """``'Yes'`` strictly above the threshold, ``'No'`` otherwise (NULL too)."""
    return F.when(seconds > F.lit(delayed_after), F.lit("Yes")).otherwise(F.lit("No"))


def delay_category(seconds: Column, delayed_after: int = DELAYED_AFTER,
                   severe_after: int = SEVERE_AFTER, unknown_label: str = "Severe") -> Column:
    """On Time (0), Minor (<= 120), Moderate (<= 300), else Severe.

    A NULL delay falls through to ``unknown_label``, which defaults to
    ``'Severe'`` as the loaded tables classify it.
    """
    return (F.when(seconds.isNull(), F.lit(unknown_label))
            .when(seconds == 0, F.lit("On Time"))
            .when(seconds <= F.lit(delayed_after), F.lit("Minor"))
            .when(seconds <= F.lit(severe_after), F.lit("Moderate"))
            .otherwise(F.lit("Severe")))


def count_delayed(flag: Column) -> Column:
    """Aggregate: rows whose flag is exactly ``'Yes'``."""
    return F.count_if(flag == F.lit("Yes"))


def round_half_up(c: Column, digits: int = 1) -> Column:
    """Round half away from zero, as the batch job reports its metrics."""
    return F.round(c, digits)


def round_half_even(c: Column, digits: int = 1) -> Column:
    """Round to ``digits`` with ties to even on the scaled double (56.25 -> 56.2)."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_metric(c: Column, half_even: bool = False, digits: int = 1) -> Column:
    """Round a reported metric: half-up (job summaries) or ties to even (dashboard)."""
    return round_half_even(c, digits) if half_even else round_half_up(c, digits)


def color_code(c: Column, mapping: dict[str, str]) -> Column:
    """Literal lookup of a display colour; NULL when the value is not mapped."""
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]), c)


def line_hex(c: Column) -> Column:
    """Display colour of a line; NULL for unknown lines and other casings."""
    return color_code(c, LINE_COLORS)


def category_hex(c: Column) -> Column:
    """Display colour of a delay category; NULL for anything else."""
    return color_code(c, CATEGORY_COLORS)


def kpi_labels(pct: Column, worst: Column, line: Column) -> Column:
    """The dashboard's captions as a struct: delayed share, worst delay and its line."""
    return F.struct(
        F.when(pct.isNotNull(), F.format_string("%.1f%% of all trains", pct)).alias("delayed_caption"),
        F.concat(worst.cast("string"), F.lit(" sec")).alias("worst_caption"),
        F.concat(line, F.lit(" line")).alias("worst_line_caption"))


def _local(ts: Column, tz: str | None) -> Column:
    return ts if tz is None else F.from_utc_timestamp(ts, tz)


def ingestion_date(ts: Column, tz: str | None = None) -> Column:
    """Calendar date of a timestamp in UTC (or in zone ``tz``), whatever the session zone."""
    local = _local(ts, tz)
    return F.date_from_unix_date(F.floor(F.unix_micros(local) / F.lit(MICROS_PER_DAY)).cast("int"))


def ingestion_hour(ts: Column, tz: str | None = None) -> Column:
    """Hour (0-23) of a timestamp in UTC (or in zone ``tz``), whatever the session zone."""
    micros_of_day = F.pmod(F.unix_micros(_local(ts, tz)), F.lit(MICROS_PER_DAY))
    return F.floor(micros_of_day / F.lit(MICROS_PER_HOUR)).cast("int")
