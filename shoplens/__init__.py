"""shoplens: clickstream analytics for an online shop's behaviour log, built on Spark.

Every analysis is a lazy function from DataFrame to DataFrame made of built-in Spark
expressions, so results compose, can be queried with SQL and written as tables.
"""

__version__ = "0.4.0"
