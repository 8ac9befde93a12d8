"""Shards of even size that keep documents with equal texts together, by balanced label propagation.

Every document starts in a shard by chance. In each round a group of equal texts turns to the shard that already
holds most of its documents, and moves there as a whole if the shard's quota allows it; refused groups try again
with the room that is left, until nothing moves. Groups too large for quotas are dealt out before, from the largest
to the smallest, and what fits nowhere is cut. Documents without copies fill the shards up. Counts per size, shard
and part are all that leaves the executors.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.llm.words import saved

#: Rows that one task numbers; larger tables are numbered in more parts.
PART_ROWS = 1_000_000
#: Groups above this share of a shard are dealt out first.
LARGE = 0.05


def plan(sizes: list[tuple[int, int]], room: list[int], spread: bool) -> tuple[list[tuple[int, int, int, list[tuple[int, int]]]], int]:
    """Where groups go, given how many there are of each size, and how many documents are in groups that had to be cut.

    Of the groups of a size, those numbered from a first to before a last one go to the shards listed, each with the
    number of the group's documents up to its end. With ``spread``, shards keep equal room; otherwise they are
    filled one by one, which can fit in more.
    """
    room, share, out, cut = list(room), max(room), [], []

    def split(size: int, number: int) -> None:
        pieces, done = [], 0
        while done < size:
            shard = room.index(max(room))
            taken = min(size - done, room[shard])
            room[shard] -= taken
            done += taken
            pieces.append((done, shard))
        out.append((size, number, number + 1, pieces))

    for size, groups in sorted(sizes, reverse=True):
        fits = [free // size for free in room]
        if spread and sum(fits) > groups:
            # The least level of room that the groups don't go below, found by halving; the last few go where most is left.
            low, high = 0, share
            while low < high:
                level = (low + high) // 2
                low, high = (low, level) if sum(max(0, free - level) // size for free in room) <= groups else (level + 1, high)
            fits = [max(0, free - low) // size for free in room]
            for shard in sorted(range(len(room)), key=lambda s: fits[s] * size - room[s])[:groups - sum(fits)]:
                fits[shard] += 1
        number = 0
        for shard, fit in enumerate(fits):
            taken = min(fit, groups - number)
            if taken:
                out.append((size, number, number + taken, [(size, shard)]))
                room[shard] -= taken * size
                number += taken
        for left in range(number, groups):
            cut.append((size, left))
            if size > share:
                split(size, left)
    for size, left in cut:
        if size <= share:
            split(size, left)
    return out, sum(size for size, _ in cut)


def propagate(groups: DataFrame, room: list[int], parts: int, rounds: int | None = None) -> tuple[DataFrame, DataFrame, list[int]]:
    """Move groups to the shards of most of their documents, until nothing moves or so many rounds are over.

    ``groups`` has ``link``, the size ``n`` and ``held``, the group's documents in each shard. Each part of the groups may
    use its share of a shard's room, larger groups first, so no task sees all groups and no shard gets too many
    documents. Returns the groups that moved (with ``shard``), those left, and the room left.
    """
    room, moved, left = list(room), None, groups.withColumn("part", F.pmod(F.xxhash64("link"), F.lit(parts)))
    while rounds is None or rounds > 0:
        quotas = F.lit([r // parts for r in room])
        # Neighbours count most; among shards with as many, chance decides, so that groups spread.
        wishes = F.transform("held", lambda held, s: F.when(F.get(quotas, s) >= F.col("n"), F.struct(held.alias("held"), F.xxhash64("link", s).alias("chance"), s.alias("shard"))))
        aimed = left.withColumn("shard", F.array_max(F.filter(wishes, lambda w: w.isNotNull()))["shard"])
        taken = F.sum("n").over(Window.partitionBy("shard", "part").orderBy(F.desc("n"), "link").rowsBetween(Window.unboundedPreceding, 0))
        aimed = saved(aimed.withColumn("fits", F.col("shard").isNotNull() & (taken <= F.get(quotas, F.col("shard")))))
        used = {r["shard"]: r["n"] for r in aimed.where("fits").groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        here = aimed.where("fits").select("link", "n", "shard")
        moved = here if moved is None else moved.unionByName(here)
        left = aimed.where("not fits").drop("shard", "fits")
        room = [free - used.get(s, 0) for s, free in enumerate(room)]
        rounds = None if rounds is None else rounds - 1
        if not used:
            break
    return moved, left.drop("part"), room


def _together(groups: DataFrame, room: list[int], parts: int) -> DataFrame:
    """The shards of each group (``link`` and its size ``n``), as ``pieces``."""
    sizes = [(r["n"], r["groups"]) for r in groups.groupBy("n").agg(F.count("*").alias("groups")).collect()]
    best, _ = min((plan(sizes, room, spread) for spread in (True, False)), key=lambda p: p[1])
    planned = groups.sparkSession.createDataFrame(best, "n long, first long, last long, pieces array<struct<end: long, shard: int>>")
    groups = groups.withColumn("part", F.pmod("link", F.lit(parts)))
    before = F.sum("groups").over(Window.partitionBy("n").orderBy("part")) - F.col("groups")
    parts = groups.groupBy("n", "part").agg(F.count("*").alias("groups")).select("n", "part", before.alias("before"))
    number = F.row_number().over(Window.partitionBy("n", "part").orderBy("link")) - 1
    numbered = groups.withColumn("number", number).join(parts, ["n", "part"]).withColumn("number", F.col("number") + F.col("before"))
    return numbered.join(F.broadcast(planned), "n").where("number >= first and number < last").select("link", "n", "pieces")


def _pieces() -> Column:
    """How many documents of a group go to each shard, from where its pieces end."""
    return F.transform("pieces", lambda p, i: F.struct((p["end"] - F.when(i > 0, F.get("pieces", i - 1)["end"]).otherwise(0)).alias("n"), p["shard"].alias("shard")))


def shard_documents(documents: DataFrame, shards: int = 24, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Deal documents into shards 0 to ``shards`` - 1 whose counts differ by one at most.

    Documents with equal texts share a shard, unless no shard has room for all of them when their turn comes,
    larger groups first. Returns
    ``doc_id``, ``size`` (the text's UTF-8 bytes plus 8), ``text_crc32``, ``shard``, and ``slot``, which
    numbers each shard's documents from 0 without gaps. Every input row gets a slot of its own, repeated
    rows and rows without an id too; null texts count as empty. ``shards`` must be small
    enough for the driver to hold a few numbers for each.
    """
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    rows = documents.select(F.col(id_column).alias("id"), (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("crc"),
                            F.xxhash64(text).alias("link"), F.xxhash64(F.col(id_column), F.monotonically_increasing_id()).alias("place"))
    rows = saved(rows.withColumn("shard", F.pmod(F.xxhash64("place", F.lit(1)), F.lit(shards)).cast("int")))
    held = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.coalesce(F.try_element_at(F.map_from_entries("cells"), s), F.lit(0)))
    cells = rows.groupBy("link", "shard").agg(F.count("*").alias("n")).groupBy("link").agg(F.sum("n").alias("n"), F.collect_list(F.struct("shard", "n")).alias("cells"))
    groups = saved(cells.where("n > 1").select("link", "n", held.alias("held")))
    every = rows.count()
    even, parts = [every // shards + (s < every % shards) for s in range(shards)], 16 + every // PART_ROWS
    quota = 1 + every // PART_ROWS
    large = F.col("n") > LARGE * every / shards / quota
    first = saved(_together(groups.where(large), even, parts))
    used = {r["shard"]: r["n"] for r in first.select(F.inline(_pieces())).groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    moved, left, room = propagate(groups.where(~large), [n - used.get(s, 0) for s, n in enumerate(even)], quota)
    together = moved.select("link", "n", F.array(F.struct(F.col("n").alias("end"), F.col("shard").cast("int").alias("shard"))).alias("pieces"))
    together = first.unionByName(together).unionByName(_together(left, room, parts))
    # The documents of a group that was cut are dealt to its pieces by chance, in proportion.
    chance = F.pmod(F.xxhash64("place", F.lit(2)), F.col("n"))
    shard = F.get(F.filter("pieces", lambda p: p["end"] > chance), F.lit(0))["shard"]
    linked = rows.drop("shard").join(together, "link").select("place", "id", "size", "crc", shard.alias("shard"), F.when(F.size("pieces") > 1, 1).otherwise(0).alias("free"))
    alone = rows.join(groups, "link", "left_anti").select("place", "id", "size", "crc", "shard", F.lit(2).alias("free"))
    placed = saved(linked.unionByName(alone).withColumn("part", F.pmod("place", F.lit(parts)).cast("int")))

    # Whole groups are numbered first, then pieces, so those beyond a shard's share are never of a whole group.
    parts = placed.groupBy("shard", "free", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("free", "part")) - F.col("n")
    parts = parts.select("shard", "free", "part", before.alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "free", "part").orderBy("place")) - 1
    numbered = placed.withColumn("number", number).join(F.broadcast(parts), ["shard", "free", "part"]).withColumn("number", F.col("number") + F.col("before"))

    held = dict(placed.groupBy("shard").count().collect())
    held = [held.get(s, 0) for s in range(shards)]
    surplus = list(accumulate((max(0, n - e) for n, e in zip(held, even)), initial=0))
    gaps = list(accumulate((max(0, e - n) for n, e in zip(held, even)), initial=0))

    def of(values: list[int], shard: Column) -> Column:
        return F.get(F.lit(values), shard)

    over = F.col("number") - of(even, F.col("shard"))
    numbered = numbered.withColumn("over", F.when(over >= 0, of(surplus, F.col("shard")) + over))
    filled = F.size(F.filter(F.lit(gaps), lambda g: g <= F.col("over"))) - 1
    numbered = numbered.withColumn("to", F.when(F.col("over").isNull(), F.col("shard")).otherwise(filled))
    slot = F.when(F.col("over").isNull(), F.col("number")).otherwise(of(held, F.col("to")) + F.col("over") - of(gaps, F.col("to")))
    return numbered.select(F.col("id").alias("doc_id"), "size", F.col("crc").alias("text_crc32"), F.col("to").alias("shard"), slot.cast("long").alias("slot"))
