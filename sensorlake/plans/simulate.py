"""From the tabular measurement source to landing files, and a yield model on it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.batches import cut_into_batches
from sensorlake.operators.yield_drivers import yield_drivers
from sensorlake.operators.yield_model import CATEGORY, LABEL, eligible_rows, fit_yield_model, forecast_yield
from sensorlake.plans.inputs import table
from sensorlake.plans.silver import clean_bronze
from sensorlake.schemas import MEASURES, PING_SCHEMA
from sensorlake.session import scratch_path
from sensorlake.sources.landing import read_landing
from sensorlake.sources.landing_writer import json_lines, write_landing_batches


def source_to_landing(source: DataFrame, landing: str, batch_size: int = 50) -> int:
    """Cut the source into batches and write each as one landing file; return the rows written."""
    batches = cut_into_batches(source, batch_size)
    written = write_landing_batches(json_lines(batches, [*MEASURES, "sensor_id", "event_time"]), landing)
    return int(written.agg(F.sum("rows")).first()[0] or 0)


def source_csv_to_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Write the measurement source as landing batches and read the files back."""
    landing = scratch_path(spark, "landing_from_source")
    source_to_landing(table(spark, tables, "yield_source"), landing, 50)
    return read_landing(spark, landing, PING_SCHEMA).select(*MEASURES, "sensor_id", "event_time")


def yield_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the yield model, save it and the holdout predictions, report holdout error."""
    fit = fit_yield_model(table(spark, tables, "yield_source"), 0.2, 42)
    fit.model.write().overwrite().save(scratch_path(spark, "yield_model"))
    fit.predictions.write.parquet(scratch_path(spark, "yield_holdout_predictions"))
    return spark.createDataFrame(
        [(fit.train_rows, fit.holdout_rows, fit.rmse, fit.baseline_rmse)],
        "train_rows bigint, holdout_rows bigint, rmse double, baseline_rmse double")


def crop_yield_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Learn yield from the measurement source, save the model, and score every sensor's readings for each crop."""
    source = table(spark, tables, "yield_source")
    low, high, crops = eligible_rows(source).agg(F.min(LABEL), F.max(LABEL), F.sort_array(F.collect_set(CATEGORY))).first()
    errors = "holdout_rmse double, baseline_rmse double"
    if not crops:
        return spark.createDataFrame([], f"sensor_id string, {CATEGORY} string, readings bigint, predicted_yield double, {errors}")
    fit = fit_yield_model(source, 0.2, 42)
    path = scratch_path(spark, "yield_model")
    fit.model.write().save(path)
    found = forecast_yield(clean_bronze(spark, tables), PipelineModel.load(path), crops, low, high)
    return found.withColumns({"holdout_rmse": F.lit(fit.rmse), "baseline_rmse": F.lit(fit.baseline_rmse)})


def yield_drivers_by_crop(spark: SparkSession, tables: str) -> DataFrame:
    """How strongly each of the nine field measures goes with yield, per crop."""
    return yield_drivers(table(spark, tables, "yield_source"))


# Reference SQL (DuckDB): correlation and slope per crop and measure over distinct rows.

_NUMBERS = ", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in [*MEASURES, LABEL])

YIELD_DRIVERS_BY_CROP_SQL = f"""WITH d AS (SELECT DISTINCT Farm_Zone, Soil_Type, Crop_Type, {_NUMBERS}
           FROM yield_source WHERE Crop_Type IS NOT NULL),
pairs AS ({" UNION ALL ".join(f"SELECT Crop_Type, '{m}' AS measure, {m} AS x, Yield AS y FROM d" for m in MEASURES)}),
known AS (SELECT * FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL),
fits AS (SELECT Crop_Type, measure, count(*) AS observations,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope
         FROM known GROUP BY Crop_Type, measure)
SELECT Crop_Type, measure, coalesce(observations, 0) AS observations, correlation, slope
FROM (SELECT DISTINCT Crop_Type, measure FROM pairs) LEFT JOIN fits USING (Crop_Type, measure)"""
