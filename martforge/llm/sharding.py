"""Shards of equal size that keep linked documents together, by balanced label propagation.

Documents are linked if they share a value: a text, a site, a cited address. Every document starts in
a shard drawn by its key. In each round the shards' members are counted per shared value, and every linked
document asks to move where it has most neighbours. A shard takes in no more than it has room for, and those
turned away gather in the next best one, so that a value shared by more documents than a shard may hold
fills as few shards as it needs. Documents without links take the room that is left.

At last all documents are put in one order, by shard and shared value, and cut into equal parts. That moves
the few rows by which shards still differ, and divides no more linked groups than there are cuts. Everything
runs as DataFrame operations inside Spark's own engine.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.storage import stored

SLACK = 1.05  # how far a shard may outgrow its share while documents move
SETTLED = 0.001  # moves end once no larger part of the linked documents takes part
_FINE = 1 << 20


def _draw(*columns: Column | str) -> Column:
    """A number from 0 to below 1, by hash."""
    return F.pmod(F.xxhash64(*columns), F.lit(_FINE)) / _FINE


def _linked(rows: DataFrame, shared: Sequence[str]) -> DataFrame:
    """(row, key, values) of the documents that share a value with another. Values of different columns never match."""
    values = F.array(*(F.when(F.col(f"doc.{c}").isNotNull(), F.xxhash64(F.lit(n), f"doc.{c}")) for n, c in enumerate(shared)))
    members = rows.select("row", "key", F.explode(F.array_compact(values)).alias("value"))
    several = members.groupBy("value").count().where("count > 1").select("value").checkpoint()
    return members.join(several, "value").groupBy("row", "key").agg(F.collect_list("value").alias("values"))


def _wishes(linked: DataFrame, open_shards: list[int]) -> DataFrame:
    """``linked`` with ``to``: where each document has most neighbours among its own and the open shards."""
    members = linked.select("row", "key", "shard", F.explode("values").alias("value"))
    # the hash is less than one neighbour: all that share a value prefer the same of two equal shards
    counts = members.groupBy("value", "shard").agg((F.count("row") + _draw("value", "shard") / 8).alias("n"))
    votes = counts.groupBy("value").agg(F.collect_list(F.struct("n", F.col("shard").alias("to"))).alias("votes")).checkpoint()  # a shard each
    found = members.join(votes, "value").groupBy("row", "key", "shard")
    all_votes = found.agg(F.collect_list("value").alias("values"), F.flatten(F.collect_list("votes")).alias("votes"))
    allowed = F.filter("votes", lambda v: v["to"].isin(open_shards) | (v["to"] == F.col("shard")))
    summed = F.transform(
        F.array_distinct(F.transform(allowed, lambda v: v["to"])),
        lambda to: F.struct(F.aggregate(F.filter("votes", lambda v: v["to"] == to), F.lit(0.0), lambda n, v: n + v["n"]).alias("n"), to.alias("to")),
    )
    return all_votes.select("row", "key", "shard", "values", F.array_max(summed)["to"].alias("to"))


def admitted(asked: list[tuple[int, int, int]], loads: list[float], quota: float) -> list[float]:
    """The part of those who ask for each shard that it can take in without passing the quota.

    ``asked`` holds (from, to, documents). Documents that leave make room, so the parts are lowered until they agree.
    """
    taken = [1.0] * len(loads)
    wanted = [sum(n for _, to, n in asked if to == s) for s in range(len(loads))]
    for _ in range(100):
        room = [quota - load + sum(n * taken[to] for shard, to, n in asked if shard == s) for s, load in enumerate(loads)]
        taken = [min(t, max(0.0, r / n)) if n else 1.0 for t, r, n in zip(taken, room, wanted, strict=True)]
    return taken


def propagate(linked: DataFrame, total: int, shards: int) -> tuple[DataFrame, list[float]]:
    """(row, values, shard) of the linked documents once hardly any moves, and about how many each shard holds."""
    share = total / shards
    linked = linked.withColumn("shard", F.floor(_draw("key") * shards).cast("int")).checkpoint()
    loads = [0.0] * shards
    for row in linked.groupBy("shard").count().collect():
        loads[row["shard"]] = row["count"]
    still = 0
    for turn in range(4 * shards):
        # by turns, documents may ask for any shard, or only for those with room, where the ones turned away gather
        wishes = _wishes(linked, [s for s in range(shards) if turn % 2 == 0 or loads[s] < share]).checkpoint()
        asked = [(r["shard"], r["to"], r["count"]) for r in wishes.where("to <> shard").groupBy("shard", "to").count().collect()]
        taken = admitted(asked, loads, SLACK * share)
        for shard, to, n in asked:
            loads[shard] -= n * taken[to]
            loads[to] += n * taken[to]
        still = still + 1 if sum(n * taken[to] for _, to, n in asked) <= sum(loads) * SETTLED else 0
        if still == 2:
            break
        moves = _draw("key", F.lit(turn)) < F.array(*map(F.lit, taken))[F.col("to")]
        linked = wishes.select("row", "key", "values", F.when(moves, F.col("to")).otherwise(F.col("shard")).alias("shard"))
    return linked.select("row", "values", "shard"), loads


def assign_shards(docs: DataFrame, shared: Sequence[str], key: str = "doc_id", shards: int = 16) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` (from 0) and its ``slot`` in it (without gaps from 0).

    Shards differ by one row at most. Documents that are equal in one of the columns ``shared`` are linked; a null links
    nothing. A column of ``docs`` that is named shard or slot is replaced. Rows with a null or repeated key are rows like
    any other. If keys are unique, the result doesn't depend on how the input is divided.
    """
    doc = F.struct(*(F.col(c) for c in docs.columns)).alias("doc")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), doc), "rows")
    total = rows.count()
    linked, loads = propagate(_linked(rows, shared), total, shards)
    room = [max(0.0, total / shards - n) for n in loads]
    limits = [sum(room) and r / sum(room) for r in accumulate(room)]
    left_over = F.lit(shards - 1)
    for s in reversed(range(shards - 1)):
        left_over = F.when(_draw("key") < limits[s], s).otherwise(left_over)
    places = linked.select("row", F.array_min("values").alias("value"), "shard")
    order = ["shard", "value", "spot", "key", "row"]
    placed = rows.join(places, "row", "left").withColumns({"shard": F.coalesce("shard", left_over), "spot": F.xxhash64("key")})
    line = placed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc", F.monotonically_increasing_id().alias("place"))
    line = stored(line, "line")

    # the upper bits of a place number the task that wrote the row, the lower ones its rows
    task = F.shiftright("place", 33)
    sizes = line.groupBy(task.alias("task")).count()
    before = F.sum("count").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))  # a row for each task
    starts = F.broadcast(sizes.select("task", F.coalesce(before, F.lit(0)).alias("start")))
    rank = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    cut = line.withColumn("task", task).join(starts, "task").withColumn("rank", rank)
    cut = cut.withColumn("shard", F.expr(f"rank * {shards} div {max(total, 1)}"))
    slot = F.col("rank") - F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return cut.select(*kept, F.col("shard").cast("int").alias("shard"), slot.alias("slot"))
