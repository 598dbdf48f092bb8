"""Jobs: functions that take a SparkSession and an extract directory and return a DataFrame.

Jobs that write tables take a `work_dir`. Rerunning with the same directory resumes or repeats the work
idempotently. Without one, the job starts from scratch in the cluster's shared directory.

Most jobs have an adjacent `.sql` file of the same name containing the equivalent DuckDB query.
"""

from datetime import UTC, datetime

# Ledger extraction timestamp. Jobs use it as the default current time and never read the wall clock.
EXTRACTED_AT = datetime(2026, 11, 1, tzinfo=UTC)
