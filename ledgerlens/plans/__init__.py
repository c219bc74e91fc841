"""Stateful plans: the metric store, incremental loads, snapshots and the
(spark, folder) jobs."""
