"""Find everything stored about one user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark_user_rows(tables: dict[str, DataFrame], user_id: str) -> dict[str, DataFrame]:
    """Each table with ``_erase``, true for rows to be erased.

    The tables have ``_tx``, the row's transaction id or null, and, but for
    tables that name no users, ``_user``. A row goes if it names the user or a
    transaction that any row names together with the user.
    """
    parts = [t.where(F.col("_user") == user_id).select("_tx") for t in tables.values() if "_user" in t.columns]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    found = found.where("_tx is not null").distinct().select(F.col("_tx").alias("_theirs"))
    out = {}
    for name, table in tables.items():
        own = F.coalesce(F.col("_user") == user_id, F.lit(False)) if "_user" in table.columns else F.lit(False)
        out[name] = table.join(found, table["_tx"] == found["_theirs"], "left").withColumn(
            "_erase", own | F.col("_theirs").isNotNull()).drop("_theirs", "_user")
    return out
