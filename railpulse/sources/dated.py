"""Tables by date whose dates are replaced one at a time.

A write adds a new version folder that holds the dates it brings, each in full::

    <root>/v=0/ingestion_date=2025-11-01/...
    <root>/v=1/ingestion_date=2025-11-01/...

Readers take every date from its newest complete version.  So rows are written
once, a failed write changes nothing, a reader never sees half a change, and no
file is ever overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railpulse.sources.sinks import version_path, versions, write_parquet
from railpulse.sources.workspace import folder_names

DATE = "ingestion_date"


def replace_dates(rows: DataFrame, root: str) -> int:
    """Write ``rows`` as the new content of the dates they fall on; all other dates stay.  Returns the version."""
    number = max(versions(rows.sparkSession, root), default=-1) + 1
    write_parquet(rows, version_path(root, number), [DATE])
    return number


def current_folders(spark: SparkSession, root: str) -> list[str]:
    """The folder of each date in its newest version: as many as the table has dates."""
    newest: dict[str, str] = {}
    for number in sorted(versions(spark, root)):
        path = version_path(root, number)
        newest |= {name: f"{path}/{name}" for name in folder_names(spark, path) if name.startswith(f"{DATE}=")}
    return list(newest.values())


def read_dates(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The table as it stands, in the column order of ``schema``; filters on the date skip all other folders."""
    folders = current_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders).select(*schema.fieldNames())
