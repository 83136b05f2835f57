"""Run a Python function over a text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


#: What ``kept_for_stage`` has made in this worker, by stage and arguments.
_kept: dict[tuple, object] = {}


def forget_earlier_stages() -> None:
    """Let go of what earlier stages kept: workers outlive stages, and their caches would add up."""
    task = TaskContext.get()
    for key in [key for key in _kept if task is None or key[0] != task.stageId()]:
        del _kept[key]


def kept_for_stage(make: Callable, *args: object) -> object:
    """``make(*args)``, made once in a worker for all its tasks of one stage."""
    forget_earlier_stages()
    task = TaskContext.get()
    key = (task.stageId() if task else None, make, *args)
    if key not in _kept:
        _kept[key] = make(*args)
    return _kept[key]


def map_texts(docs: DataFrame, keep: list[str], schema: str,
              start: Callable[[], Callable[[str], tuple]], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` and what a function of the text returns for each row.

    ``start()`` runs once per task and returns that function; NULL texts count
    as empty.  ``schema`` names the function's results.  The column may hold
    binary values too.
    """
    added = StructType.fromDDL(schema)
    empty = F.lit("").cast(docs.schema[text_col].dataType)
    chosen = docs.select(*keep, F.coalesce(F.col(text_col), empty).alias("text"))
    result = StructType(chosen.schema.fields[:-1] + added.fields)
    arrow = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_earlier_stages()
        of_text = start()
        for batch in batches:
            rows = [of_text(text.as_py()) for text in batch.column(len(keep))]
            new = list(zip(*rows)) if rows else [()] * len(added)
            columns = [batch.column(i).cast(arrow.field(i).type) for i in range(len(keep))]
            columns += [pa.array(values, arrow.field(len(keep) + i).type) for i, values in enumerate(new)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return chosen.mapInArrow(run, result)


def filter_texts(docs: DataFrame, start: Callable[[], Callable[[str], bool]], text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, for whose text a function holds; NULL texts count as empty."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_earlier_stages()
        holds = start()
        for batch in batches:
            yield batch.filter(pa.array([holds(text.as_py() or "") for text in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
