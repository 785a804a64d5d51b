"""Named jobs and queries.  Each query is a function of ``(spark, data_dir)``."""
