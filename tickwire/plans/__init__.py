"""The jobs and reports: DataFrame functions, and ``*_job(spark, tables_dir)`` entry points."""
