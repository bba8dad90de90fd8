"""Risk scores learned from past outcomes with Spark ML logistic regression.

Features are a patron's earlier outcomes (strictly before the row's event time),
the loan's or hold's categories (hashed, without their labels) and its numeric attributes. Earlier outcomes are counted per (patron, day): a running window inside
each day plus the totals of earlier days (a window over per-day totals), so a very active
patron is split over many window partitions instead of one.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noticekit.session import new_work_dir

# Pseudo-count pulling the rates of patrons with few earlier outcomes toward one half.
SMOOTHING = 2.0
# Slots that category values are hashed into.
CATEGORY_SLOTS = 2048


def prior_outcomes(rows: DataFrame, key: str, time_col: str, label_col: str) -> DataFrame:
    """Add prior_n and prior_pos: labelled rows of the same ``key`` with an earlier
    ``time_col`` and how many of them had a positive label."""
    t = F.unix_micros(F.col(time_col))
    day = F.date_trunc("day", F.col(time_col))
    labelled = F.col(label_col).isNotNull().cast("long")
    positive = F.coalesce(F.col(label_col).cast("long"), F.lit(0))
    rows = rows.withColumn("_t", t).withColumn("_d", day).withColumn("_l", labelled).withColumn("_p", positive)

    within = Window.partitionBy(key, "_d").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    rows = (rows.withColumn("_wn", F.coalesce(F.sum("_l").over(within), F.lit(0)))
            .withColumn("_wp", F.coalesce(F.sum("_p").over(within), F.lit(0))))

    daily = rows.groupBy(key, "_d").agg(F.sum("_l").alias("_dn"), F.sum("_p").alias("_dp"))
    before = Window.partitionBy(key).orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    daily = (daily.withColumn("_bn", F.coalesce(F.sum("_dn").over(before), F.lit(0)))
             .withColumn("_bp", F.coalesce(F.sum("_dp").over(before), F.lit(0)))
             .select(key, "_d", "_bn", "_bp"))
    out = rows.join(daily, [key, "_d"])
    return (out.withColumn("prior_n", (F.col("_bn") + F.col("_wn")).cast("double"))
            .withColumn("prior_pos", (F.col("_bp") + F.col("_wp")).cast("double"))
            .drop("_t", "_d", "_l", "_p", "_wn", "_wp", "_bn", "_bp"))


def _prepare(rows: DataFrame, categories: Sequence[str]) -> DataFrame:
    out = (rows.withColumn("prior_rate", (F.col("prior_pos") + SMOOTHING / 2) / (F.col("prior_n") + SMOOTHING))
           .withColumn("prior_log_n", F.log1p(F.col("prior_n"))))
    return out.withColumns({f"{c}_name": F.coalesce(F.col(c).cast("string"), F.lit("")) for c in categories})


@dataclass
class RiskModel:
    """A fitted score with the category columns that it reads."""

    categories: Sequence[str]
    pipeline: PipelineModel

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``risk``: the modelled probability of a positive outcome."""
        scored = self.pipeline.transform(_prepare(rows, self.categories))
        return scored.withColumn("risk", vector_to_array(F.col("probability"))[1]).drop(
            "numbers_raw", "numbers", "names", "features", "rawPrediction", "probability", "prediction")


def fit_risk_model(train: DataFrame, label_col: str, numeric: Sequence[str],
                   categories: Sequence[str] = ()) -> RiskModel:
    """Fit on labelled rows that already carry prior_n / prior_pos and the raw features."""
    prepared = _prepare(train, categories).withColumn("label", F.col(label_col).cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["prior_rate", "prior_log_n", *numeric], outputCol="numbers_raw", handleInvalid="keep"),
        StandardScaler(inputCol="numbers_raw", outputCol="numbers"),
        FeatureHasher(inputCols=[f"{c}_name" for c in categories], outputCol="names", numFeatures=CATEGORY_SLOTS),
        VectorAssembler(inputCols=["numbers", "names"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ]).fit(prepared)
    # A freshly fitted model refers to its session, which cannot be sent to executors once it has observed a
    # write; the stored model does not.
    folder = new_work_dir(train.sparkSession, "risk-model")
    pipeline.write().save(folder)
    return RiskModel(categories, PipelineModel.load(folder))
