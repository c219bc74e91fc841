"""ledgerlens: ledger network metrics as Spark DataFrame jobs.

Every metric is a function from ledger tables (DataFrames) and plain
arguments to a lazy DataFrame. Nothing is collected to the driver except
a handful of scalars (store cursors, bounds) that steer the plan.
"""

__version__ = "0.1.0"
