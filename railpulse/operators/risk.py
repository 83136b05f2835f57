"""How likely a departure is to be delayed, learned from past weeks."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.operators.forecast import DEFAULT_CUTOFF
from railpulse.operators.joins import measured

FEATURES = ["line_color", "station_abbr", "direction", "ingestion_hour"]
#: Risks stay this far from 0 and 1.
MARGIN = 1e-6


def outcome_counts(trips: DataFrame) -> DataFrame:
    """One row per combination of the features (NULL being a value): ``observations`` and ``delayed``."""
    return trips.groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("observations"),
                                        F.count_if(F.col("is_delayed") == "Yes").alias("delayed"))


def as_text(combinations: DataFrame) -> DataFrame:
    """The features as ``<name>_text``, in which NULL is told from every text."""
    return combinations.withColumns({f"{name}_text": F.concat(F.lit("="), F.coalesce(F.col(name).cast("string"), F.lit("=null")))
                                     for name in FEATURES})


def delay_risk_model(trips: DataFrame, cutoff: str = DEFAULT_CUTOFF, shrinkage: float = 1e-4) -> DataFrame:
    """Per combination of line, station, direction and hour after ``cutoff``: its rows and the ``risk`` of a delay.

    A logistic regression learns the risk from the rows before ``cutoff``: each
    value of each feature shifts the log-odds, and ``shrinkage`` draws the
    shifts of values with few rows towards none, which is also what a value
    not seen before gets.  It is fitted on counts per combination, so its cost
    does not grow with the number of trips.  Where the earlier rows hold only
    one outcome, or none, all risks are their smoothed share of delays.
    """
    at = F.lit(cutoff).cast("timestamp")
    later = outcome_counts(trips.where(F.col("ingested_at") >= at))
    earlier = measured(outcome_counts(trips.where(F.col("ingested_at") < at)))
    total = earlier.agg(F.coalesce(F.sum("observations"), F.lit(0)), F.coalesce(F.sum("delayed"), F.lit(0))).first()
    if total[1] in (0, total[0]):
        return later.withColumn("risk", F.lit((total[1] + 0.5) / (total[0] + 1)))

    outcomes = F.array(F.struct(F.lit(1.0).alias("label"), F.col("delayed").cast("double").alias("rows")),
                       F.struct(F.lit(0.0).alias("label"), (F.col("observations") - F.col("delayed")).cast("double").alias("rows")))
    training = as_text(earlier).select("*", F.inline(outcomes)).where("rows > 0")
    indexes, codes = [f"{name}_index" for name in FEATURES], [f"{name}_code" for name in FEATURES]
    fitted = Pipeline(stages=[
        StringIndexer(inputCols=[f"{name}_text" for name in FEATURES], outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=codes, dropLast=False),
        VectorAssembler(inputCols=codes, outputCol="features"),
        LogisticRegression(featuresCol="features", weightCol="rows", regParam=shrinkage, standardization=False),
    ]).fit(training)
    risk = vector_to_array("probability")[1]
    scored = fitted.transform(as_text(later))
    return scored.select(*FEATURES, "observations", "delayed",
                         F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), risk)).alias("risk"))
