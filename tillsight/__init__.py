"""Spark-native analytics for retail point-of-sale data.

The package turns a raw till feed into clean sale lines, answers the chain's
business questions, profiles the data, segments stores, forecasts weekly
category sales and projects price changes.  Every operator is a function from
DataFrames to a DataFrame built on Spark SQL and MLlib, so the work is planned
by Catalyst and runs on the executors.
"""

__version__ = "0.1.0"
