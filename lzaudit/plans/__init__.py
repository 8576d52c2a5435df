"""Jobs: each reads the tables of one data set folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; jobs that write intermediate tables
also take ``out_dir`` (default: a new folder under ``spark.checkpoint.dir``).
"""
