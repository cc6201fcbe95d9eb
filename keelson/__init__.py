"""keelson: keep analytical game tables in step with upstream provider feeds on Spark.

The library turns landed gzip JSON Lines into typed staging rows, quarantines
invalid records, merges the rest by business key, and detects records that the
source deleted by comparing complete time-window snapshots with the final
table.  Every operator is a function from DataFrames to DataFrames; the job
functions in :mod:`keelson.plans` read a folder of Parquet tables and run one
operator end to end.
"""

from keelson.session import Tables, build_session, work_dir

__all__ = ["Tables", "build_session", "work_dir"]
