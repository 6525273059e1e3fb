"""End-to-end jobs.  Each job is a DataFrame function plus a ``<job>_job(spark, tables_dir)``
wrapper that reads the stored tables it needs from ``tables_dir``."""
