"""Incremental, restartable versions of some jobs, on Structured Streaming.

Input tables are read as file streams, progress lives in a checkpoint under the shared
``spark.checkpoint.dir`` folder, and results land in versioned snapshot tables (upserted per
micro-batch) or in exactly-once file sinks, so a stop and restart at any point neither loses
nor doubles a row.
"""
