"""Built-in queries over a store or an export (a directory with one ``<name>.parquet`` per table).

Each query takes ``(spark, data_dir)`` and returns a DataFrame; any other parameters have defaults. The input is never
modified: queries that write use a trial store initialized from it. Where a result can be expressed in plain SQL,
``sql/<query>.sql`` provides the reference implementation.
"""

from datetime import datetime, timezone

# Trial runs use a fixed timestamp so that their results are comparable.
TRIAL_RUN_TIME = datetime(2026, 8, 1, tzinfo=timezone.utc)
