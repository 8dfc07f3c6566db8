"""hopledger: procurement, inventory and sales analytics for an import and
wholesale business, built on Spark DataFrames, Spark SQL and Structured
Streaming.

Every job is a function from DataFrames (or a data folder) to a DataFrame, so
Catalyst plans the whole job and Spark runs it on as many executors as the
cluster has.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
