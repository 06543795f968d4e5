"""Crop-yield regression on the measurement source with Spark MLlib.

Features are the nine field measures and the crop type (one-hot encoded);
the label is the harvested yield.  Eligible rows have a label, a crop type
and all nine measures.  Rows are split into training and holdout by a seeded
hash of their values; the model is fitted on training rows only and scored on the
holdout against a baseline that predicts the training mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.columns import normalize_headers
from sensorlake.schemas import MEASURES
from sensorlake.sources.stores import staged

LABEL = "Yield"
CATEGORY = "Crop_Type"


def eligible_rows(source: DataFrame) -> DataFrame:
    """Rows with a yield, a crop type and all nine measures present (NaN counts as missing)."""
    df = normalize_headers(source)
    cond = F.col(LABEL).isNotNull() & ~F.isnan(LABEL) & F.col(CATEGORY).isNotNull()
    for m in MEASURES:
        cond = cond & F.col(m).isNotNull() & ~F.isnan(m)
    return df.where(cond)


def yield_pipeline() -> Pipeline:
    """One-hot crop type plus the nine measures into an ordinary least-squares model."""
    return Pipeline(stages=[
        StringIndexer(inputCol=CATEGORY, outputCol="crop_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["crop_index"], outputCols=["crop_vec"]),
        VectorAssembler(inputCols=[*MEASURES, "crop_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=LABEL),
    ])


def split_key(rows: DataFrame, seed: int) -> DataFrame:
    """A seeded hash of each row's values; identical rows land on the same side.

    Splitting at a quantile of this key gives a holdout of the requested
    share that is the same on every run for the same seed and rows.
    """
    return rows.withColumn("_split", F.xxhash64(F.lit(seed), *rows.columns))


@dataclass
class YieldFit:
    model: PipelineModel
    predictions: DataFrame
    train_rows: int
    holdout_rows: int
    rmse: float
    baseline_rmse: float


def fit_yield_model(source: DataFrame, holdout_fraction: float = 0.2, seed: int = 42) -> YieldFit:
    """Fit on a seeded training split and score the holdout against a mean baseline."""
    rows = split_key(eligible_rows(source), seed)
    cut = rows.agg(F.percentile_approx("_split", holdout_fraction, 100000)).first()[0]
    holdout = rows.where(F.col("_split") <= cut).drop("_split")
    # Fitting reads the training rows several times.
    with staged(rows.where(F.col("_split") > cut).drop("_split"), "yield_training") as train:
        model = yield_pipeline().fit(train)
        stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("mean")).first()
    scored = model.transform(holdout)
    err = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(LABEL), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.lit(stats["mean"]) - F.col(LABEL), 2))).alias("baseline"),
    ).first()
    keep = [c for c in holdout.columns] + ["prediction"]
    return YieldFit(model, scored.select(*keep), int(stats["n"]), int(err["n"]), float(err["rmse"]),
                    float(err["baseline"]))


def forecast_yield(readings: DataFrame, model: PipelineModel, crops: list[str], low: float, high: float,
                   by: str = "sensor_id") -> DataFrame:
    """Mean predicted yield per sensor and crop over readings with all nine measures.

    Each prediction is limited to ``low`` and ``high``.  A reading is scored for every crop where it
    lies, and only sums per sensor and crop are shuffled; the model itself holds a weight per crop.
    """
    complete = readings.select(by, *[F.col(m.lower()).alias(m) for m in MEASURES]).dropna(subset=MEASURES)
    each = complete.withColumn(CATEGORY, F.explode(F.array(*map(F.lit, crops)).cast("array<string>")))
    limited = F.greatest(F.lit(low), F.least(F.lit(high), F.col("prediction")))
    return model.transform(each).groupBy(by, CATEGORY).agg(F.count("*").alias("readings"), F.avg(limited).alias("predicted_yield"))
