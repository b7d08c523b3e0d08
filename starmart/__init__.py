"""A sales and purchasing data warehouse on Apache Spark.

Exports from two order systems with different schemas, A and B, are conformed into one star schema, validated,
stored and used for reporting. See the README for an overview of the packages.
"""

__version__ = "0.1.0"
