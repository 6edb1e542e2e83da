"""Jobs: load a course data-set folder and run one analysis, returning a DataFrame.

Each job takes ``(spark, folder)``; the folder holds one Parquet file per table
(``event_log.parquet``, ``roster.parquet``, ...). Jobs that write tables put them
under the shared folder named by ``spark.checkpoint.dir``.
"""
