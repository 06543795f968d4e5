"""sensorlake: Spark-native batch and streaming jobs for farm sensor readings.

Readings land as JSON-lines files, are appended to a bronze Parquet store,
refined into a clean silver layer and modelled as gold star tables, a keyed
warehouse reading table and daily per-location metrics.  Every step is a
DataFrame transform or a small job built from them, so Catalyst plans the
work and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
