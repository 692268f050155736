"""Running a group of streaming queries: one deadline, first failure wins.

A job made of several queries (one per sink) must stop as a unit: when any
query fails, the others are stopped and the failure is raised so the job
exits non-zero; when the time budget runs out, all of them stop together.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = "available_now"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``available_now`` drains the backlog and stops; a duration such as
    ``"10 seconds"`` runs micro-batches on that interval; None keeps Spark's
    default (next batch as soon as the previous one ends)."""
    if trigger is None:
        return writer
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


@dataclass
class RunResult:
    timed_out: bool
    stopped: list[str]


def run_queries(spark: SparkSession, queries: list[StreamingQuery],
                run_seconds: float | None = None, poll_seconds: float = 0.5) -> RunResult:
    """Wait for ``queries`` under one deadline measured from now.

    Returns when every query has finished (drain mode), or when the deadline
    passes (all are stopped). If a query fails, the rest are stopped and its
    exception is raised.
    """
    deadline = None if run_seconds is None else time.monotonic() + run_seconds
    try:
        while True:
            _raise_failure(queries)
            if all(not q.isActive for q in queries):
                _raise_failure(queries)
                return RunResult(False, [])
            if deadline is not None and time.monotonic() >= deadline:
                names = [q.name or q.id for q in queries if q.isActive]
                stop_all(queries)
                _raise_failure(queries)
                return RunResult(True, names)
            wait = poll_seconds if deadline is None else max(0.0, min(poll_seconds, deadline - time.monotonic()))
            active = [q for q in queries if q.isActive]
            if active:
                active[0].awaitTermination(wait)
    except BaseException:
        stop_all(queries)
        raise


def _raise_failure(queries: list[StreamingQuery]) -> None:
    """Raise the first failure; asked again once all have ended, as one may fail between two looks."""
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err


def stop_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        try:
            if q.isActive:
                q.stop()
        except Exception:
            pass

