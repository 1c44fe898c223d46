"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

analyses  one job per analysis, reading and cleaning the behaviour log
intake    jobs over delivered CSV files and the sender's manifest
loads     the date-partitioned event table and restart-safe incremental loads
suites    report suites and the whole report, each result written as a table
storage   where jobs write: folders under the shared checkpoint folder
"""
