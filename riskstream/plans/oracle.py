"""DuckDB statements of what some jobs return, kept beside the jobs as tests.

Each file in ``sql/`` is named after the job it checks and reads the stored
tables as DuckDB views of the same names.
"""

from __future__ import annotations

from importlib import resources


# Jobs that return exactly what another job returns: a drained scoring
# stream stores what batch scoring computes, and the streaming card state,
# fed one backlog, answers what the batch card state answers.
SAME_RESULT = {
    "score_stream_to_parquet": "score_transactions",
    "bounded_score_run": "score_transactions",
    "stateful_card_score_stream": "stateful_card_score",
}


def oracle_queries() -> dict[str, str]:
    folder = resources.files(__package__) / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    for job, same_as in SAME_RESULT.items():
        out[job] = out[same_as]
    return out
