"""Named queries. Each takes ``(spark, tables_dir)``, reads the Parquet tables it needs from
``tables_dir`` (``<tables_dir>/<table>.parquet``) and returns a DataFrame."""
