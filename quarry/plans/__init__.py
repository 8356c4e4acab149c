"""End-to-end jobs. Each query function takes ``(spark, base_dir)``, where ``base_dir`` holds
the input tables as ``<name>.parquet``, and returns a lazy DataFrame; the transforms behind
them take DataFrames, so they run unchanged on any source."""
