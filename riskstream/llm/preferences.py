"""Format preference pairs: a shared prompt, and what each side says after it.

The longest run of turns that the chosen and the rejected conversation have
in common becomes the prompt, rendered once. What follows on either side is a
completion with a mask that marks the assistant's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn.role, F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn.text, F.lit("<|end|>\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def _mask(turns: Column) -> Column:
    """Spans (start, end) of the assistant turns' text and end mark, in characters of the rendered turns."""
    ends = F.transform(turns, lambda t: F.struct(
        F.length(_header(t)).alias("skip"), F.length(_body(t)).alias("size"), (t.role == "assistant").alias("learn")))
    none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.aggregate(ends, start, lambda acc, t: F.struct(
        (acc.at + t["skip"] + t["size"]).alias("at"),
        F.when(t["learn"], F.concat(acc.spans, F.array(F.struct(
            (acc.at + t["skip"]).alias("start"), (acc.at + t["skip"] + t["size"]).alias("end")))))
        .otherwise(acc.spans).alias("spans")), lambda acc: acc.spans)


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: ``pair_id, n_shared, prompt``, then text and mask of both completions.

    ``turns`` has ``pair_id, side`` (``chosen`` or ``rejected``), ``turn,
    role, text``. Turns are taken in the order of ``turn``, repeated rows once,
    rows that share a number by role and text. Null text reads as empty, a null
    role as ``user``; rows without pair, side or turn are left out. A side
    without turns, or equal sides, give empty completions with an empty mask.
    """
    clean = (turns.where(F.col("pair_id").isNotNull() & F.col("turn").isNotNull() & F.col("side").isin(*SIDES))
             .select("pair_id", "side", F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"),
                                                 F.coalesce("text", F.lit("")).alias("text")).alias("said")))
    sides = clean.groupBy("pair_id").agg(*[
        F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("side") == side, F.col("said"))))).alias(side)
        for side in SIDES])
    # The turn's number only orders; equal role and text make equal turns.
    sides = sides.select("pair_id", *[
        F.transform(side, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias(side) for side in SIDES])
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: ~a.eqNullSafe(b)), True)
    sides = sides.withColumn("n_shared", F.when(differs == 0, F.size("chosen")).otherwise(differs - 1).cast("int"))
    rest = {side: F.slice(side, F.col("n_shared") + 1, F.greatest(F.size(side), F.lit(1))) for side in SIDES}
    return sides.select(
        "pair_id", "n_shared", _rendered(F.slice("chosen", 1, F.col("n_shared"))).alias("prompt"),
        *[c for side in SIDES for c in (_rendered(rest[side]).alias(side), _mask(rest[side]).alias(f"{side}_mask"))])
