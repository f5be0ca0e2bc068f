"""Placing documents in shards through a fixed number of virtual slots.

A document's slot follows from its id and never changes.  A small, versioned map says
which shard holds each slot.  It is planned from the bytes of the slots, and moving
slots, not documents, is how shards are rebalanced or added.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlabels.llm.columns import document_key
from gridlabels.session import stored_paths

SLOTS = 8192
# Stored beside each text: its id and length.
ROW_OVERHEAD_BYTES = 16


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def plan_slots(slot_bytes: dict[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """The shard of each slot: largest slots first, each to the shard that is lightest so far."""
    heap = [(0, 0, shard) for shard in range(shards)]
    plan = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-slot_bytes.get(s, 0), s)):
        held, count, shard = heapq.heappop(heap)
        plan[slot] = shard
        heapq.heappush(heap, (held + slot_bytes.get(slot, 0), count + 1, shard))
    return plan


def rebalance(plan: list[int], slot_bytes: dict[int, int], shards: int) -> list[int]:
    """Edit a map so that ``shards`` shards are near equal, moving few slots.

    Slots move to the lightest shard, from the heaviest one that has a slot to narrow their gap;
    slots of shards that no longer exist move first.
    """
    plan = list(plan)
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(plan):
        if shard < shards:
            held[shard][slot] = slot_bytes.get(slot, 0)
        else:
            homeless.append(slot)
    total = [sum(h.values()) for h in held]

    def move(slot: int, to: int) -> None:
        plan[slot] = to
        held[to][slot] = slot_bytes.get(slot, 0)
        total[to] += slot_bytes.get(slot, 0)

    for slot in sorted(homeless, key=lambda s: -slot_bytes.get(s, 0)):
        move(slot, total.index(min(total)))
    while True:
        low = total.index(min(total))
        for high in sorted(range(shards), key=lambda s: -total[s]):
            gap = total[high] - total[low]
            fits = [(size, slot) for slot, size in held[high].items() if 0 < size < gap]
            if fits:
                break
        else:
            return plan
        size, slot = min(fits, key=lambda x: (abs(gap / 2 - x[0]), x[1]))
        del held[high][slot]
        total[high] -= size
        move(slot, low)


def store_map(spark: SparkSession, plan: list[int], version: int, folder: str) -> None:
    """Keep a new version of the slot map; versions are never changed."""
    _map_table(spark, plan).write.parquet(f"{folder.rstrip('/')}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> list[int]:
    rows = spark.read.parquet(f"{folder.rstrip('/')}/version={version}").orderBy("virtual_slot").collect()
    return [r.shard for r in rows]


def latest_version(spark: SparkSession, folder: str) -> int:
    """The number of the last slot map that was stored whole, or 0."""
    stored = stored_paths(spark, f"{folder.rstrip('/')}/version=*/_SUCCESS")
    return max((int(path.split("/version=")[-1].split("/")[0]) for path in stored), default=0)


def current_map(spark: SparkSession, slot_bytes: dict[int, int], shards: int, slots: int, folder: str) -> list[int]:
    """The stored map, edited where the shards are no longer near equal or as many as before.

    An edited map is stored as the next version.  Without a stored map, a new one is planned.
    """
    version = latest_version(spark, folder)
    stored = load_map(spark, folder, version) if version else []
    if stored and len(stored) != slots:
        raise ValueError(f"the stored map has {len(stored)} slots, not {slots}")
    plan = rebalance(stored, slot_bytes, shards) if stored else plan_slots(slot_bytes, shards, slots)
    if plan != stored:
        store_map(spark, plan, version + 1, folder)
    return plan


def _map_table(spark: SparkSession, plan: list[int]) -> DataFrame:
    return spark.range(1).select(F.posexplode(_literal(plan)).alias("virtual_slot", "shard"))


def _literal(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def assign_shards(docs: DataFrame, shards: int = 40, map_folder: str | None = None, slots: int = SLOTS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document in one of ``shards`` shards of nearly equal size.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``virtual_slot``, ``shard`` and ``slot``, the place within the shard:
    0, 1, 2 and so on.  With ``map_folder`` the latest slot map stored there is used and, if the
    shards have become uneven, edited; so documents stay where they are but for few slots.

    A null text counts as empty.  Rows without an id are dealt by their text; rows that
    repeat an id share a virtual slot.  Within one the order is by id, then by checksum.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), document_key(id_col, text_col).alias("key"),
                       (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32")).withColumn("virtual_slot", slot_of(F.col("key"), slots))
    totals = {r.virtual_slot: r for r in rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    slot_bytes = {s: r["size"] for s, r in totals.items()}
    plan = current_map(docs.sparkSession, slot_bytes, shards, slots, map_folder) if map_folder else plan_slots(slot_bytes, shards, slots)

    before, at = [0] * slots, [0] * shards
    for slot in range(slots):
        before[slot] = at[plan[slot]]
        at[plan[slot]] += totals[slot]["rows"] if slot in totals else 0
    virtual = F.col("virtual_slot")
    place = F.expr("row_number() over (partition by virtual_slot order by key, text_crc32, size)") - 1
    return rows.select(F.col("id").alias(id_col), "size", "text_crc32", "virtual_slot",
                       F.get(_literal(plan), virtual).cast("int").alias("shard"),
                       (F.get(_literal(before), virtual) + place).cast("long").alias("slot"))
