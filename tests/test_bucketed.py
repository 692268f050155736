"""Merging into a bucketed table rewrites only what it reaches. All rows are made up for the tests."""

import glob
from datetime import datetime, timedelta, timezone

from riskstream.operators import dedupe as dd
from riskstream.plans import history_jobs
from riskstream.schemas import SCORED_SCHEMA
from riskstream.sources import bucketed

T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)


def scored(spark, rows):
    """Stored rows of (id, score, hour of storing)."""
    return spark.createDataFrame([(tx, T0, "u", "c", 1.0, "USD", "m", "d", "ip", False, 0.1, 0, 0, score, T0 + timedelta(hours=hour))
                                  for tx, score, hour in rows], SCORED_SCHEMA)


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_only_reached_buckets_are_written(spark, tmp_path):
    root, place = f"{tmp_path}/table", dd.upsert_place()
    bucketed.create(scored(spark, []), root, place, 16)
    assert not bucketed.has_rows(spark, root) and bucketed.read(spark, root, SCORED_SCHEMA).count() == 0
    old = scored(spark, [(f"t{i}", 0.1, 1) for i in range(200)] + [(None, 0.1, h) for h in range(5)] * 2)
    bucketed.create(old, root, place, 16)
    assert rows_of(bucketed.read(spark, root, SCORED_SCHEMA)) == rows_of(old)

    new = scored(spark, [("t7", 0.9, 2), ("t8", 0.9, 0), ("new", 0.5, 0), (None, 0.1, 3), (None, 0.7, 9)])
    reached = bucketed.merge(new, root, place, dd.upsert_scored)
    want = rows_of(dd.upsert_scored(old, new))
    assert rows_of(bucketed.read(spark, root, SCORED_SCHEMA)) == want
    folders = {int(f.rsplit("=", 1)[1]) for f in glob.glob(f"{root}/data/v=000003/_bucket=*")}
    assert folders == set(reached) and 0 < len(reached) <= 5

    bucketed.merge(new, root, place, dd.upsert_scored)
    assert rows_of(bucketed.read(spark, root, SCORED_SCHEMA)) == want
    assert bucketed.merge(new.limit(0), root, place, dd.upsert_scored) == []


def test_upsert_job_again_changes_nothing(spark, odd_dir, tmp_path):
    once = rows_of(history_jobs.upsert_scored_table(spark, odd_dir, table_root=f"{tmp_path}/table"))
    assert rows_of(history_jobs.upsert_scored_table(spark, odd_dir, table_root=f"{tmp_path}/table")) == once
