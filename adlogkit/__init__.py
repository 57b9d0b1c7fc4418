"""adlogkit: Spark jobs for advertising, mobile-signal and search logs.

Functions in this package take DataFrames and return DataFrames, so they chain
with ``df.transform``.  The ``*_job`` functions at the end of each module in
``adlogkit.plans`` and ``adlogkit.streaming`` load their input tables from a
folder of Parquet files and run one complete report.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
