"""Place documents on shards through a permutation-filled lookup table.

The table has a prime number of slots. Each shard has its own order of preference over all slots, and the shards take
turns, each claiming its first free choice, until the table is full. Shards get equal numbers of slots, to within one,
and when a shard comes or goes, few slots change their owner. The table's size depends on its parameters only, so it can be broadcast,
and placing a document takes one lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text import documents

SHARDS = 64
#: A prime; about a hundred times the number of shards keeps their shares within one per cent.
SLOTS = 6_551


def _preferences(name: str, slots: int) -> Iterator[int]:
    """All slots, in an order that depends on the name only."""
    digest = hashlib.sha256(name.encode()).digest()
    first, step = int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((first + i * step) % slots for i in range(slots))


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The owner of each slot, as an index into ``shards``. ``slots`` must be a prime, and at least the number of shards."""
    if not shards or slots < len(shards) or any(slots % n == 0 for n in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be a prime that isn't smaller than the number of shards, and shards must not be empty")
    orders = [_preferences(name, slots) for name in shards]
    owners, free = [-1] * slots, slots
    while free:
        for shard, order in enumerate(orders):
            if not free:
                break
            owners[next(slot for slot in order if owners[slot] < 0)] = shard
            free -= 1
    return owners


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as rows (slot, shard)."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select("slot", F.get(names, F.col("owner").cast("int")).alias("shard")))


def place(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``shard`` to every row, by the hash of its key.

    Equal keys share a shard. Rows without a key are spread by the hash of all their columns. A column of the input that
    is called ``shard`` is replaced.
    """
    whole_row = F.xxhash64(*[rows[f"`{c}`"] for c in rows.columns])
    slot = F.pmod(F.when(rows[key].isNotNull(), F.xxhash64(rows[key])).otherwise(whole_row), F.lit(slots))
    table = F.broadcast(lookup_table(rows.sparkSession, shards, slots).withColumnRenamed("shard", "__shard"))
    placed = rows.join(table, slot == table["slot"])
    return placed.select(*[rows[f"`{c}`"] for c in rows.columns if c != "shard"], F.col("__shard").alias("shard"))


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with the document's source and length for balance reports."""
    docs = documents(spark, folder).select("doc_id", "source", F.octet_length("text").cast("long").alias("n_bytes"))
    return place(docs, "doc_id", [f"shard-{n:03d}" for n in range(SHARDS)])
