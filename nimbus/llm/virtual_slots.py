"""Sharding over fixed virtual slots.

Every record hashes into one of a few thousand slots for good. A small table
maps slots to shards; rebalancing edits that table and moves whole slots, so
only the records of moved slots change place. Bytes are counted per slot, and
the stored map is edited until all shards hold nearly equal bytes. Each edit is a
new version; the earlier ones stay readable.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The key's virtual slot; it never changes, whatever the number of shards."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def even_map(shards: int, slots: int = SLOTS) -> dict[int, int]:
    """The first map, made before anything is known of the records: as many slots for each shard."""
    return {slot: slot % shards for slot in range(slots)}


def rebalance_slots(mapping: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """An edited map for new sizes or another number of shards that moves few slots.

    Slots without a shard are placed first. Then a slot moves from the
    fullest to the emptiest shard as long as that brings the two closer.
    """
    mapping = {s: mapping[s] for s in sizes if mapping.get(s, shards) < shards}
    loads = [0] * shards
    held: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in mapping.items():
        loads[shard] += sizes[slot]
        held[shard].add(slot)
    for slot in sorted(sizes.keys() - mapping.keys(), key=lambda s: (-sizes[s], s)):
        shard = loads.index(min(loads))
        mapping[slot], loads[shard] = shard, loads[shard] + sizes[slot]
        held[shard].add(slot)
    while True:
        full, empty = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[empty]
        fitting = [s for s in held[full] if 0 < sizes[s] < gap]
        if not fitting:
            return mapping
        slot = min(fitting, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        held[full].remove(slot)
        held[empty].add(slot)
        mapping[slot] = empty
        loads[full] -= sizes[slot]
        loads[empty] += sizes[slot]


def slot_totals(records: DataFrame) -> DataFrame:
    """Bytes and rows per virtual slot; ``records`` has ``virtual_slot`` and ``size``."""
    return records.groupBy("virtual_slot").agg(
        F.sum("size").alias("slot_bytes"), F.count("*").alias("slot_rows"))


def save_map(spark: SparkSession, mapping: dict[int, int], path: str, version: int) -> None:
    """Store one version of the map; earlier versions stay readable."""
    rows = [(slot, shard) for slot, shard in sorted(mapping.items())]
    spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1).write.parquet(
        f"{path}/version={version}")


def newest_version(spark: SparkSession, path: str) -> int:
    """The number of the newest stored version; 0 if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return max([0, *(int(name.removeprefix("version=")) for name in names if name.startswith("version="))])


def load_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    """One stored version; it has a row per slot at most."""
    return {r.virtual_slot: r.shard for r in spark.read.parquet(f"{path}/version={version}").collect()}


def place(records: DataFrame, mapping: dict[int, int], totals: dict[int, int]) -> DataFrame:
    """Add ``shard`` and the record's ``slot`` in it, counted from 0 without gaps.

    ``totals`` has the rows of each virtual slot. Records are numbered by
    ``doc_id`` within their virtual slot, so no task ever holds a whole shard.
    """
    spark = records.sparkSession
    ahead: dict[int, int] = {}
    rows = []
    for virtual, shard in sorted(mapping.items()):
        rows.append((virtual, shard, ahead.get(shard, 0)))
        ahead[shard] = ahead.get(shard, 0) + totals[virtual]
    schema = "virtual_slot int, shard int, before long"
    places = F.broadcast(spark.createDataFrame(rows, schema))
    number = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32"))
    return (records.withColumn("number", number).join(places, "virtual_slot")
            .withColumn("slot", F.col("before") + F.col("number") - 1).drop("before", "number"))


def shard_documents(docs: DataFrame, shards: int, map_path: str) -> DataFrame:
    """Place every document into one of ``shards`` shards of nearly equal bytes.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard,
    virtual_slot``. ``size`` is the text's UTF-8 bytes plus 1; a missing text has
    none. Rows that repeat, also whole rows, each get a place of their own; a
    missing ``doc_id`` hashes like any other value; other columns are ignored; an
    empty table gives no rows. The newest map under ``map_path``, at first one with
    as many slots for each shard, is edited for the bytes found and stored as the next version.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        slot_of(F.col("doc_id")).alias("virtual_slot"))
    totals = slot_totals(records).collect()  # a row per virtual slot at most
    spark = docs.sparkSession
    version = newest_version(spark, map_path)
    if not version:
        version = 1
        save_map(spark, even_map(shards), map_path, version)
    mapping = rebalance_slots(load_map(spark, map_path, version), {r.virtual_slot: r.slot_bytes for r in totals}, shards)
    save_map(spark, mapping, map_path, version + 1)
    placed = place(records, mapping, {r.virtual_slot: r.slot_rows for r in totals})
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
