"""Named jobs: each takes (spark, base_dir) and returns the result DataFrame.

`base_dir` is a folder holding the telemetry tables as Parquet
(`<name>.parquet`), as the ingestion writes them.
"""
