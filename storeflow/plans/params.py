"""Run parameters shared by the jobs.

Jobs stamp ``_loaded_at``/``_transformed_at`` with a run time and some checks
compare against an "as of" time. Both can be fixed so that reruns give equal
tables; the named defaults below are the fixed values the packaged jobs use.
"""

from __future__ import annotations

from storeflow.functions.times import local_time_column, run_ts_column

__all__ = ["DEFAULT_RUN_TS", "DEFAULT_AS_OF", "local_time_column", "run_ts_column"]

# Fixed run time of the packaged jobs (UTC instant).
DEFAULT_RUN_TS = "2025-02-01 06:00:00"
# Fixed "as of" time of the packaged recency check (zone-free local time).
DEFAULT_AS_OF = "2025-01-01 00:00:00"
