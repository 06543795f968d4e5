"""Readers and writers: landing JSON lines, bronze Parquet, exports and warehouse tables."""
