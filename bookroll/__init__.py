"""bookroll: social-insurance record feeds into clean tables, on Spark.

See ``bookroll.jobs`` for one function per report over a folder of tables, and
``bookroll.plans`` for the loads, refresh, lookup and person tables.
"""

__version__ = "0.1.0"
