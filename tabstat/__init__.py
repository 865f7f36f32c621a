"""tabstat: statistical analysis of large tables and event streams on Spark.

Operators take DataFrames and return DataFrames. Row-level work stays in
Spark jobs; only summaries whose size does not grow with the row count are
handled by small numeric helpers (for example a p-value from a statistic).
"""

__version__ = "0.1.0"
