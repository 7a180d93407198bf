"""End-to-end jobs. Each takes ``(spark, tables_dir)`` plus keyword parameters, reads the
tables it needs from ``tables_dir`` and returns a lazy DataFrame (jobs that produce a
table write it first and return the table read back)."""
