"""Retail order analytics on Apache Spark.

Each analysis is a function that takes DataFrames and returns a DataFrame. A matching ``*_query``
function takes ``(spark, data_dir)``, reads the input tables from that directory and runs the analysis.
"""

__version__ = "0.1.0"
