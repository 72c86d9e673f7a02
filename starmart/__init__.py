"""starmart: a Spark-native housing-offer warehouse.

Raw snapshot records are validated into a typed staging table, loaded into a
star schema with reproducible keys, and answered as cube queries and report
datasets. Every step is a plain ``DataFrame -> DataFrame`` function, so Catalyst
plans, prunes and parallelises the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
