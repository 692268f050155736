"""Jobs: sources, operators and sinks composed into runnable queries.

Each job takes a session and the folder holding the stored tables
(``tx_messages``, ``scored_rows``, ``alert_messages``, ``verdicts``,
``rule_sets``) and returns a DataFrame; streaming jobs run their streams to
completion first and return what their sinks hold.
"""

from datetime import datetime, timezone

# Processing clock of the packaged jobs: the close of the March 2025
# reporting period they report on. A fixed clock makes re-runs give the same
# ingest_ts and queue times; pass ``now=None`` to use the wall clock.
REPORT_CLOCK = datetime(2025, 4, 1, tzinfo=timezone.utc)
