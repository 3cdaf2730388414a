"""Jobs: each reads named tables from a folder and returns a DataFrame.

Every job function takes ``(spark, tables_dir)``; ``tables_dir`` holds one
Parquet file per table (``bank_txns.parquet``, ``customer_master.parquet``,
...). Jobs that write outputs put them in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
