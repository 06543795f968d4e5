"""Command-line runner for the scheduled jobs and for any job over a folder of tables.

    python -m sensorlake daily-run --landing L --store S [--namespace N]
    python -m sensorlake batch-run --bronze B --field F --store S --run-date 2026-06-30
    python -m sensorlake job daily_metrics --tables T --out O [--format parquet|csv|json]

On a cluster: ``spark-submit --py-files sensorlake.zip sensorlake/cli.py <command> ...``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from sensorlake.plans import (
    bronze_reports,
    exports,
    field_reports,
    gold,
    landing,
    layers,
    profiles,
    readings,
    readme_run,
    silver,
    simulate,
    streams,
)

# Jobs runnable over a folder of tables, by name.
JOBS = {
    "bronze_to_gold": gold.bronze_to_gold,
    "sensor_dimension": gold.sensor_dimension,
    "drop_incomplete_readings": bronze_reports.drop_incomplete_readings,
    "fill_constant_measures": bronze_reports.fill_constant_measures,
    "impute_sensor_mean": bronze_reports.impute_sensor_mean,
    "range_outlier_flags": bronze_reports.range_outlier_flags,
    "iqr_outliers_by_sensor": bronze_reports.iqr_outliers_by_sensor,
    "approx_rainfall_quartiles": bronze_reports.approx_rainfall_quartiles,
    "approx_daily_distinct_sensors": bronze_reports.approx_daily_distinct_sensors,
    "null_percentages": bronze_reports.null_percentages,
    "duplicate_keys_report": bronze_reports.duplicate_keys_report,
    "ingest_file_audit": bronze_reports.ingest_file_audit,
    "late_arrivals_report": bronze_reports.late_arrivals_report,
    "standardize_both_shapes": silver.standardize_both_shapes,
    "raw_to_silver": silver.raw_to_silver,
    "silver_rejects": silver.silver_rejects,
    "validation_error_summary": silver.validation_error_summary,
    "silver_row_accounting": silver.silver_row_accounting,
    "silver_to_sensor_readings": silver.silver_to_sensor_readings,
    "daily_metrics": silver.daily_metrics,
    "daily_trends_last_week": silver.daily_trends_last_week,
    "location_historical_trend": silver.location_historical_trend,
    "historical_trend_by_sensor": silver.historical_trend_by_sensor,
    "multi_location_sensors": silver.multi_location_sensors,
    "approx_location_median_temperature": silver.approx_location_median_temperature,
    "zscore_outliers_by_location": silver.zscore_outliers_by_location,
    "sensor_activity_summary": silver.sensor_activity_summary,
    "sensor_hourly_window_agg": silver.sensor_hourly_window_agg,
    "sensor_sliding_window_agg": silver.sensor_sliding_window_agg,
    "rainfall_anomaly_alerts": silver.rainfall_anomaly_alerts,
    "sensor_reporting_gaps": silver.sensor_reporting_gaps,
    "forward_fill_measures": silver.forward_fill_measures,
    "sensor_health_daily": silver.sensor_health_daily,
    "sensor_row_shares": bronze_reports.sensor_row_shares,
    "layer_row_counts": layers.layer_row_counts,
    "sensor_readings_incremental_load": readings.sensor_readings_incremental_load,
    "sensor_readings_upsert_replace": readings.sensor_readings_upsert_replace,
    "daily_metrics_incremental_refresh": readings.daily_metrics_incremental_refresh,
    "latest_readings": readings.latest_readings,
    "warehouse_duplicate_audit": readings.warehouse_duplicate_audit,
    "gold_to_csv_export": exports.gold_to_csv_export,
    "fact_jsonl_export": exports.fact_jsonl_export,
    "partitioned_fact_by_day": exports.partitioned_fact_by_day,
    "warehouse_append_load": exports.warehouse_append_load,
    "bronze_dedup_compaction": exports.bronze_dedup_compaction,
    "strict_time_check": exports.strict_time_check,
    "landing_file_inventory": landing.landing_file_inventory,
    "raw_line_validation": landing.raw_line_validation,
    "readme_gold_run": readme_run.readme_gold_run,
    "source_csv_to_landing": simulate.source_csv_to_landing,
    "yield_regression": simulate.yield_regression,
    "stream_window_metrics": streams.stream_window_metrics,
    "stream_daily_metrics": streams.stream_daily_metrics_job,
    "stream_late_row_drops": streams.stream_late_row_drops,
    "stream_readings_upsert": streams.stream_readings_upsert,
    "stream_sensor_status": streams.stream_sensor_status,
    "stream_rainfall_alerts": streams.stream_rainfall_alerts,
    "sensor_location_history": field_reports.sensor_location_history,
    "colocated_sensor_bias": field_reports.colocated_sensor_bias,
    "irrigation_dry_spells": field_reports.irrigation_dry_spells,
    "seasonal_temperature_anomalies": field_reports.seasonal_temperature_anomalies,
    "hourly_location_series": field_reports.hourly_location_series,
    "soil_moisture_forecast": field_reports.soil_moisture_forecast,
    "landing_field_inventory": landing.landing_field_inventory,
    "reading_table_backfill": readings.reading_table_backfill,
    "warehouse_reconciliation": readings.warehouse_reconciliation,
    "crop_yield_forecast": simulate.crop_yield_forecast,
    "yield_drivers_by_crop": simulate.yield_drivers_by_crop,
    "bronze_quality_profiles": profiles.bronze_quality_profiles,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sensorlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily-run", help="landing -> bronze -> gold -> CSV export -> warehouse table")
    d.add_argument("--landing", required=True)
    d.add_argument("--store", required=True)
    d.add_argument("--table", default="SENSOR_DATA")
    d.add_argument("--namespace", default="warehouse")
    d.add_argument("--warehouse-location")
    b = sub.add_parser("batch-run", help="raw -> silver -> keyed reading table -> daily metrics")
    b.add_argument("--bronze", required=True)
    b.add_argument("--field", required=True)
    b.add_argument("--store", required=True)
    b.add_argument("--run-date", required=True)
    j = sub.add_parser("job", help="run one job over a folder of tables and write its result")
    j.add_argument("name", choices=sorted(JOBS))
    j.add_argument("--tables", required=True)
    j.add_argument("--out", required=True)
    j.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"sensorlake-{args.command}").getOrCreate()
    if args.command == "daily-run":
        report = landing.daily_run(spark, args.landing, args.store, args.table, args.namespace,
                                   args.warehouse_location)
        print(json.dumps(report.counts))
    elif args.command == "batch-run":
        report = readme_run.readme_batch_run(spark, args.bronze, args.field, args.store, args.run_date)
        print(json.dumps(report.counts))
    else:
        result = JOBS[args.name](spark, args.tables)
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)


if __name__ == "__main__":
    main()
