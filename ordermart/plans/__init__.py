"""Jobs that build, audit and publish tables for nightly runs, incremental refreshes and backfills.

Each job stores its tables in folders under ``target``. Pass the same ``target`` on every run to update them.
If it is omitted, the job starts from scratch in a new folder under ``spark.checkpoint.dir``.
"""
