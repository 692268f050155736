"""Find faults in conversations and repair their structure by the cheapest edits.

A well-formed conversation is empty or has an optional system turn and then
user and assistant in turn. Each conversation is written as a signature, one
letter a turn for its role and fault. Which edits are best from some turn on
depends only on the letters from there to the end, so signatures are put into
a word graph that shares their endings: a node stands for an ending, and its
costs and best edits are worked out once for all conversations that end so.

Signatures arrive sorted by their reversed letters. All that share an ending
then follow each other, and only the nodes of the current one are held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_job_dir

_NO_WORD = r"^[\x20\x09-\x0D]*\z"
_CUT_SHORT = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"

# A turn's letter: four for each fault, in the order of the roles' initials s, u, a and any other.
_ROLES = "sua"
_FAULTS = ("sound", "blank", "duplicate", "truncated")
_ORDER = ("turn", "role", "text")


class Costs(NamedTuple):
    """What each edit costs; a truncated turn that stays costs ``truncated`` more."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


# What may follow in the grammar: states are the start, after system, after user, after assistant.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_TURN_OF = ("user", "user", "assistant", "user")  # the turn to insert or rerole to, by state
_AFTER = (2, 2, 3, 2)
_FAR = 1 << 60


def _settled(plain: list[tuple[int, str]], insert: int) -> tuple[tuple[int, ...], str]:
    """Least cost and first edit by state, given the best ones without an insertion; ties go to the first letter."""
    cost = [c for c, _ in plain]
    for _ in cost:
        cost = [min(c, insert + cost[_AFTER[s]]) for s, c in enumerate(cost)]
    return tuple(cost), "".join(min([plain[s], (insert + cost[_AFTER[s]], "I")])[1] for s in range(4))


@lru_cache(maxsize=1 << 16)
def _before(letter: str, after: tuple[int, ...], costs: Costs) -> tuple[tuple[int, ...], str]:
    """A node from the letter that its ending starts with and the costs of the node after it."""
    fault, role = divmod(ord(letter) - 65, 4)
    plain = []
    for state in range(4):
        edits = [(costs.delete + after[state], "D")]
        if _FAULTS[fault] in ("sound", "truncated"):
            more = costs.truncated if _FAULTS[fault] == "truncated" else 0
            edits.append((costs.rerole + more + after[_AFTER[state]], "R"))
            if role < 3 and _ROLES[role] in _NEXT[state]:
                edits.append((more + after[_NEXT[state][_ROLES[role]]], "K"))
        plain.append(min(edits))
    return _settled(plain, costs.insert)


def _edits(nodes: list[tuple[int, tuple[int, ...], str]], signature: str) -> str:
    """The edits along a signature, from its first turn to the end."""
    out, state, left = [], 0, len(signature)
    while True:
        edit = nodes[left][2][state]
        if edit == " ":
            return "".join(out)
        out.append(edit)
        if edit == "K":
            state = _NEXT[state][_ROLES[(ord(signature[len(signature) - left]) - 65) % 4]]
        elif edit != "D":
            state = _AFTER[state]
        left -= edit != "I"


def _plans(costs: Costs):
    """Cost and edits of each signature; signatures arrive sorted by their reversed letters."""
    end = _settled([(0, " "), (_FAR, "~"), (_FAR, "~"), (0, " ")], costs.insert)

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, last = [(0, *end)], ""  # of each ending of the last signature: cost so far, costs above it, edits
        for batch in batches:
            signatures = batch["signature"].to_pylist()
            cost, audit = [], []
            for signature in signatures:
                shared, most = 0, min(len(signature), len(last))
                while shared < most and signature[-1 - shared] == last[-1 - shared]:
                    shared += 1
                del nodes[shared + 1:]
                for letter in reversed(signature[:len(signature) - shared]):
                    base, after, _ = nodes[-1]
                    now, edits = _before(letter, after, costs)
                    # Costs are held relative to the least one, so that endings of like effect share the work.
                    least = min(now)
                    nodes.append((base + least, tuple(c - least for c in now), edits))
                cost.append(nodes[-1][0] + nodes[-1][1][0])
                audit.append(_edits(nodes, signature))
                last = signature
            yield pa.RecordBatch.from_arrays([batch["signature"], pa.array(cost, pa.int64()), pa.array(audit, pa.string())],
                                             names=["signature", "cost", "audit"])

    return planned


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; turns arrive conversation by conversation, in order."""
    names = ["conv_id", "signature", "gaps", *_FAULTS[1:], "illegal"]
    types = [pa.int64(), pa.string(), *[pa.int64()] * 5]
    letters, turns, conv = bytearray(), None, None  # turns: least, latest, how many different

    def close() -> tuple:
        role, fault = np.divmod(np.frombuffer(bytes(letters), np.uint8) - 65, 4)[::-1]
        pair = role[:-1] * 4 + role[1:]
        counts = np.bincount(fault, minlength=4).tolist()
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        return (conv, letters.decode(), gaps, *counts[1:], int((~np.isin(pair, (1, 6, 9))).sum()))  # su, ua, au

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                          names=names)

    for batch in batches:
        done = []
        for first, this, turn, letter in zip(*(batch[c].to_pylist() for c in ("first", "conv_id", "turn", "letter")), strict=True):
            if first:
                if letters:
                    done.append(close())
                letters, turns, conv = bytearray(), None, this
            letters += letter.encode()
            if turn is not None:
                turns = (turn, turn, 1) if turns is None else (turns[0], turn, turns[2] + (turn != turns[1]))
        if done:
            yield table(done)
    if letters:
        yield table([close()])


def _clean(turns: DataFrame) -> DataFrame:
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))


def _letter(repeated: Column) -> Column:
    fault = (F.when(F.col("text").rlike(_NO_WORD), 1).when(repeated, 2).when(F.col("text").rlike(_CUT_SHORT), 3).otherwise(0))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return F.char(65 + 4 * fault + role)


def plan_repairs(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. A
    conversation's turns go by number, missing numbers first, equal ones by
    role and text. Null roles and texts count as one space; turns without a
    ``conv_id`` form one conversation.

    A turn is blank (white space only), else a duplicate (an earlier turn has
    its role and text), else truncated (no ``.``, ``!`` or ``?`` at its end).
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles
    can't follow each other. ``audit`` has a letter for each edit in order:
    Keep, Rerole, Delete, Insert; blank and duplicate turns must be deleted.
    Of equally cheap repairs the alphabetically first is taken. An empty table
    gives an empty one.
    """
    spark, folder = turns.sparkSession, new_job_dir(turns.sparkSession, "conversations")
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    # Partitions by conversation serve both numberings and the sort after them.
    lettered = (_clean(turns).repartition("conv_id")
                .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(order[0])))
                .withColumn("nth", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order, "copy")))
                .select("conv_id", "turn", "nth", (F.col("nth") == 1).alias("first"), _letter(F.col("copy") > 1).alias("letter"))
                .sortWithinPartitions("conv_id", "nth"))
    lettered.mapInArrow(_signatures, "conv_id long, signature string, gaps long, blank long, duplicate long, "
                                     "truncated long, illegal long").write.parquet(f"{folder}/signatures")
    found = spark.read.parquet(f"{folder}/signatures")
    # Turns that must go are alike whatever their role and fault.
    found = found.withColumn("signature", F.translate("signature", "EFGIJKL", "HHHHHHH"))
    plans = (found.select("signature").distinct().withColumn("ending", F.reverse("signature"))
             .repartitionByRange("ending").sortWithinPartitions("ending").select("signature")
             .mapInArrow(_plans(costs), "signature string, cost long, audit string"))
    found.join(plans, "signature").drop("signature").write.parquet(f"{folder}/plans")
    return spark.read.parquet(f"{folder}/plans")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns; each conversation's edits arrive before its turns."""
    conv, edits, at, state, n = None, "", 0, 0, 0
    for batch in batches:
        out: list[tuple] = []

        def put(role: str, text: str) -> None:
            nonlocal state, n
            state = _NEXT[state][role[0]]
            out.append((conv, n, role, text))
            n += 1

        def insert() -> None:
            nonlocal at
            while edits[at:at + 1] == "I":
                put(_TURN_OF[state], "")
                at += 1

        for this, is_turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "is_turn", "role", "text")), strict=True):
            if not is_turn:
                conv, edits, at, state, n = this, text, 0, 0, 0
                insert()
                continue
            if edits[at] != "D":
                put(role if edits[at] == "K" else _TURN_OF[state], text)
            at += 1
            insert()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)],
                names=["conv_id", "turn", "role", "text"])


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns ``conv_id, turn, role, text``, numbered from 0, by the edits of :func:`plan_repairs`.

    Conversations lie whole in a partition, in order.
    """
    heads = plans.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"),
                         F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = heads.unionByName(_clean(turns).withColumn("is_turn", F.lit(True)))
    return (rows.repartition("conv_id")
            .sortWithinPartitions("conv_id", "is_turn", F.col("turn").asc_nulls_first(), "role", "text")
            .mapInArrow(_apply, "conv_id long, turn long, role string, text string"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    for batch in batches:
        ids, sums = [], []
        for this, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text")), strict=True):
            if turn == 0:
                if digest:
                    ids.append(conv)
                    sums.append(digest.hexdigest())
                conv, digest = this, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sums, pa.string())], names=["conv_id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([digest.hexdigest()])],
                                         names=["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of :func:`repair_conversations`, as lines ``role:text``: ``conv_id, sha256``.

    The turns are hashed as they come, so that no conversation is held whole.
    """
    return repaired.mapInArrow(_digests, "conv_id long, sha256 string")
