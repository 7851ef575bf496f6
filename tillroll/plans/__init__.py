"""Named jobs over a folder of tables.

Each function takes a SparkSession and the folder holding the tables
(``<folder>/<name>.parquet``) and returns the result as a DataFrame; jobs that
store tables or models write below the shared folder the session names in
``spark.checkpoint.dir``.
"""
