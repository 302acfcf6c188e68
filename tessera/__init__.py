"""tessera: everyday data-engineering jobs for a trading company's data estate, on Spark.

The package loads CSV, Parquet and typed JSON exports, manages partitioned lake
tables, runs relational reports, checks constraints, maintains a keyed item
store, redacts phone numbers and ingests record streams and host metrics.

Every job is a plain function that builds a Spark DataFrame plan; Catalyst and
adaptive query execution choose the physical strategy.
"""

__all__ = ["session"]
