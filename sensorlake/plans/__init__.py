"""Jobs: each reads a folder of tables (or stores) and runs a whole task.

Every job function takes ``(spark, tables)`` where ``tables`` is a folder
holding the input Parquet tables by name (``sensor_pings.parquet``,
``field_pings.parquet`` ...), and returns the job's result as a DataFrame.
Jobs that write stores place them under the session's checkpoint folder.
"""
