"""Streaming per-card state: count and amount over the preceding hour.

Each transaction needs the card's transactions of the hour before it. State
is kept per (card slot, hour bucket) rather than per card, so a busy card's
state and work split by time: a row is routed to its own bucket, where it
gets its answer, and to the next bucket as context for the rows there. Many
cards share a slot, so each Python call handles a batch of cards at once. A bucket's
state expires once the watermark passes the bucket's end, which keeps state
bounded on an endless stream.

Rows are answered when they arrive, from what the state holds then; rows
that arrive later than earlier-answered rows they precede are not added to
those answers (append mode). Input in event-time order, or within one
micro-batch, gives the same numbers as the batch operator.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.time import MICROS_PER_HOUR

OUTPUT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("prior_count_1h", T.LongType()),
    T.StructField("prior_amount_1h", T.DoubleType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("card", T.ArrayType(T.StringType())),
    T.StructField("t", T.ArrayType(T.LongType())),
    T.StructField("amount", T.ArrayType(T.DoubleType())),
    T.StructField("has_amount", T.ArrayType(T.BooleanType())),
])


def _answer(window_micros: int, bucket_micros: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        _, bucket = key
        old = state.get if state.exists else ([], [], [], [])
        new = pd.concat(list(batches), ignore_index=True)
        # Arrow turns Spark nulls and NaNs alike into NaN; the flag computed in
        # Spark tells them apart, so nulls are skipped and NaN propagates.
        new_has = new["_has_amount"].to_numpy(dtype=bool)
        card = np.concatenate([np.asarray(old[0], dtype=object), new["card_id"].to_numpy(dtype=object)])
        t_all = np.concatenate([np.asarray(old[1], dtype=np.int64), new["_t"].to_numpy(dtype=np.int64)])
        amt = np.concatenate([np.asarray(old[2], dtype=float),
                              np.where(new_has, new["amount"].to_numpy(dtype=float), 0.0)])
        has = np.concatenate([np.asarray(old[3], dtype=bool), new_has])

        # Sort by (card, time) once; each card's rows are then one run, and a
        # look-back is a search inside it on a combined (card, time) key.
        codes, uniques = pd.factorize(card)
        order = np.lexsort((t_all, codes))
        codes, t_s, amt_s, has_s = codes[order], t_all[order], amt[order], has[order]
        t0 = int(t_s.min()) - window_micros if len(t_s) else 0
        span = (int(t_s.max()) - t0 + 1) if len(t_s) else 1  # wider than any look-back
        composite = codes.astype(np.int64) * span + (t_s - t0)

        targets = new[new["_target"].to_numpy(dtype=bool)]
        if len(targets):
            tc = pd.Index(uniques).get_indexer(targets["card_id"].to_numpy(dtype=object)).astype(np.int64)
            tt = targets["_t"].to_numpy(dtype=np.int64)
            lo = np.searchsorted(composite, tc * span + (tt - window_micros - t0), side="left")
            hi = np.searchsorted(composite, tc * span + (tt - t0), side="left")
            sums = np.empty(len(tt))
            for i, (a, b) in enumerate(zip(lo, hi)):
                total = 0.0
                for v in amt_s[a:b][has_s[a:b]]:  # in time order, as Spark's window adds them
                    total += v
                sums[i] = total
            yield pd.DataFrame({
                "transaction_id": targets["transaction_id"].to_numpy(),
                "card_id": targets["card_id"].to_numpy(),
                "ts": pd.to_datetime(tt, unit="us", utc=True),
                "score": targets["score"].to_numpy(dtype=float),
                "prior_count_1h": (hi - lo).astype(np.int64),
                "prior_amount_1h": sums,
            })
        state.update((uniques[codes].tolist(), t_s.tolist(), amt_s.tolist(), has_s.tolist()))
        # A late row may come after its bucket's end; Spark refuses a timeout before the watermark.
        end = int((int(bucket) + 1) * bucket_micros // 1000)
        state.setTimeoutTimestamp(max(end, state.getCurrentWatermarkMs() + 1))

    return step


def card_trailing_state(scored: DataFrame, window_micros: int = MICROS_PER_HOUR,
                        watermark: str | None = "2 hours", card_slots: int = 64,
                        bucket_micros: int | None = None) -> DataFrame:
    """Streaming (or batch) rows with their card's prior-hour count and amount.

    ``watermark`` is the allowed lateness on ``ts``; pass None when the input
    already carries one on its broker time ``kafka_ts``. Cards
    are hashed into ``card_slots`` slots; one state group holds one slot's
    cards for one bucket, so Python is called per slot and bucket, not per
    card. ``bucket_micros`` (at least the window; default the window) sets
    the state bucket: short buckets keep state small on a live stream, long
    ones mean fewer groups when a large backlog arrives in one batch. Only a
    bucket's last window of rows is copied into the next bucket. Both numbers
    are part of the state's key: keep them when a stream is restarted.

    A row so late that its bucket's state has expired is still answered, from
    the rows that arrive with it or after the expiry.
    """
    bucket_micros = bucket_micros or window_micros
    if bucket_micros < window_micros:
        raise ValueError("state bucket must be at least the window length")
    carried = ["kafka_ts"] if watermark is None and "kafka_ts" in scored.columns else []
    rows = scored.where(F.col("card_id").isNotNull() & F.col("ts").isNotNull()).select(
        "transaction_id", "card_id", "ts", "score", "amount", *carried, F.unix_micros("ts").alias("_t"),
        F.col("amount").isNotNull().alias("_has_amount"))
    bucket = F.floor(F.col("_t") / F.lit(bucket_micros))
    own = F.struct(bucket.alias("_b"), F.lit(True).alias("_target"))
    following = F.struct((bucket + 1).alias("_b"), F.lit(False).alias("_target"))
    tail = F.col("_t") >= (bucket + 1) * F.lit(bucket_micros) - F.lit(window_micros)
    both = rows.select("*", F.inline(F.when(tail, F.array(own, following)).otherwise(F.array(own))))
    if watermark is not None:
        both = both.withWatermark("ts", watermark)
    both = both.withColumn("_slot", F.pmod(F.xxhash64("card_id"), F.lit(card_slots)))
    return both.groupBy("_slot", "_b").applyInPandasWithState(
        _answer(window_micros, bucket_micros), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
