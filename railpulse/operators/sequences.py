"""Ordered sequences per key, processed in time chunks.

Gaps-and-islands operators need, for each row of a key's time-ordered
sequence, the previous row and running counts over everything before it.
A window partitioned by the key alone puts a busy key's whole history on
one task.  ``sequence_context`` instead partitions by (key, chunk) - a chunk
being a UTC day, say - and stitches the chunks together through a small
table with one row per key and chunk: the last row of the previous
non-empty chunk and the running totals of all earlier chunks.  The result
equals the unchunked window; only the partitioning differs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.operators.caching import keep
from railpulse.operators.joins import measured


def day_chunk(ts: Column) -> Column:
    """The UTC day number of a timestamp, as a chunk key."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))


def sequence_context(points: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                     previous: Sequence[str] = (), running: Sequence[str] = (),
                     flags: dict[str, Callable[[], Column]] | None = None) -> DataFrame:
    """Add ``prev_<c>`` (value of the previous row in the key's order) for each
    column in ``previous`` and ``run_<c>`` (running sum up to and including the
    row) for each column in ``running``.

    ``flags`` maps new column names to builders of numeric columns that may
    use the ``prev_<c>`` columns; they are added between the two steps, so
    ``running`` may name them (a run number is the running sum of a
    new-run flag that depends on the previous row).

    ``order`` must order rows totally within a key and must agree with
    ``chunk`` (every row of an earlier chunk sorts before every row of a later
    one).  Key columns may be NULL; NULL keys form one group.
    """
    keys, order = list(keys), list(order)
    # Each key as (text, is-NULL) columns: equality on them is null-safe
    # equality on the key, and every window and join below partitions on the
    # very same columns, so no step shuffles the rows again.
    part = []
    base = points.withColumn("_chunk", chunk)
    for i, k in enumerate(keys):
        base = base.withColumns({f"_pk{i}": F.coalesce(F.col(k).cast("string"), F.lit("")),
                                 f"_pn{i}": F.col(k).isNull()})
        part += [f"_pk{i}", f"_pn{i}"]
    out = base
    if previous:
        out = _chunked_pass(out, part, order, previous=list(previous))
    for name, build in (flags or {}).items():
        out = out.withColumn(name, build())
    if running:
        out = _chunked_pass(out, part, order, running=list(running))
    extra = list(flags or {})
    return out.select(*points.columns, *extra, *[f"prev_{c}" for c in previous],
                      *[f"run_{c}" for c in running])


def _chunked_pass(df: DataFrame, part: list[str], order: list[str],
                  previous: list[str] = (), running: list[str] = ()) -> DataFrame:
    w = Window.partitionBy(*part, "_chunk").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = keep(df.select(
        "*",
        *[F.lag(c).over(w).alias(f"_lp_{c}") for c in previous],
        *[F.sum(c).over(upto).alias(f"_lr_{c}") for c in running],
        F.lag(F.lit(1)).over(w).isNull().alias("_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last")))
    # Cached once: both the rows and the per-chunk table below read it, so
    # the input is scanned and windowed a single time.
    lasts = local.filter(F.col("_last")).select(
        *part, "_chunk",
        *[F.col(c).alias(f"_end_{c}") for c in previous],
        *[F.col(f"_lr_{c}").alias(f"_tot_{c}") for c in running])
    wc = Window.partitionBy(*part).orderBy("_chunk")
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    context = lasts.select(
        *part, "_chunk",
        *[F.lag(f"_end_{c}").over(wc).alias(f"_bp_{c}") for c in previous],
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in running])
    # One row per key and chunk; broadcast when its measured size allows, so
    # the rows are joined where they are instead of being shuffled again.
    joined = local.join(measured(context), [*part, "_chunk"], "left")
    return joined.select(
        *df.columns,
        *[F.when(F.col("_first"), F.col(f"_bp_{c}")).otherwise(F.col(f"_lp_{c}")).alias(f"prev_{c}")
          for c in previous],
        *[(F.col(f"_lr_{c}") + F.col(f"_off_{c}")).alias(f"run_{c}") for c in running])
