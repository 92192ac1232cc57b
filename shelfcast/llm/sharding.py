"""Document sharding with Maglev consistent hashing (Eisenbud et al., "Maglev", 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled round-robin,
with each shard taking its next free slot. Shards are evenly balanced, and adding or removing one moves few
documents between the others. Assigning a document takes one hash and one lookup, using built-in Spark expressions.
"""

import hashlib
import itertools
import json
import math
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import unique_column_name, sanitize_text
from shelfcast.sources.tables import write_table

DEFAULT_TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2_000_000


def build_lookup_table(
    shards: Iterable[int], size: int = DEFAULT_TABLE_SIZE
) -> list[int]:
    """Map each of ``size`` slots to a shard. Slot counts per shard differ by at most one.

    ``size`` must be prime so that every stride visits all slots. Keep it fixed when the shards change, and use 100
    times the shard count to balance within 1%. It is capped at ``MAX_TABLE_SIZE`` because the table is broadcast.
    """
    shard_ids = sorted(set(shards))
    if not 0 < len(shard_ids) <= size <= MAX_TABLE_SIZE:
        raise ValueError(f"Need 1 to {size} shards and at most {MAX_TABLE_SIZE} slots")
    if size < 2 or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"The table size {size} is not a prime")
    slot_to_shard: dict[int, int] = {}
    round_robin = itertools.cycle(
        [(shard_id, _slot_permutation(shard_id, size)) for shard_id in shard_ids]
    )
    for shard_id, permutation in itertools.islice(round_robin, size):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard_id
    return [slot_to_shard[slot] for slot in range(size)]


def with_shard(
    docs: DataFrame,
    shards: Iterable[int],
    table_size: int = DEFAULT_TABLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Add each document's lookup table ``slot`` and assigned ``shard``, without a shuffle.

    The slot depends only on the seed and ``doc_id``, so duplicate rows are co-located and null, empty or long
    texts have no effect. Rows with a null ID fall back to a hash of the text. Empty input gives empty output.
    """
    slot_col = unique_column_name(docs, "table_slot")
    shard_col = unique_column_name(docs, "table_shard")
    slot_to_shard = F.from_json(
        F.lit(json.dumps(build_lookup_table(shards, table_size))), "array<int>"
    )
    lookup_table = docs.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(slot_to_shard).alias(slot_col, shard_col)
    )
    shard_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    target_slot = F.pmod(F.xxhash64(F.lit(seed), shard_key), F.lit(table_size)).cast(
        "int"
    )
    sharded_docs = docs.join(F.broadcast(lookup_table), target_slot == F.col(slot_col))
    return sharded_docs.withColumns(
        {"slot": F.col(slot_col), "shard": F.col(shard_col)}
    ).drop(slot_col, shard_col)


def sort_by_shard(sharded_docs: DataFrame) -> DataFrame:
    """Sort the output of ``with_shard`` by shard and slot, giving a seeded pseudorandom order within each shard.

    Range partitioning spreads a large shard over as many tasks as it needs. The input partition ID is used as a
    tiebreaker, so that even a single heavily skewed document ID is spread across tasks.
    """
    sort_keys = ["shard", "slot", F.xxhash64("slot", "doc_id")]
    return sharded_docs.repartitionByRange(
        *sort_keys, F.spark_partition_id()
    ).sortWithinPartitions(*sort_keys)


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write the output of ``with_shard`` to ``path/shards/shard=N``, and return the manifest at ``path/manifest``.

    The manifest is computed from the written files. For each non-empty shard it records the document count, the
    size in UTF-8 bytes and an order-independent checksum. Existing shards are never overwritten.
    """
    sort_by_shard(sharded_docs).write.partitionBy("shard").option(
        "compression", "zstd"
    ).parquet(f"{path}/shards")
    written_docs = sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        f"{path}/shards"
    )
    manifest = written_docs.groupBy("shard").agg(
        F.count("*").alias("n_docs"),
        F.sum(F.octet_length(sanitize_text())).alias("n_bytes"),
        F.sum(F.xxhash64("doc_id", "text").cast("decimal(38, 0)")).alias("checksum"),
    )
    return write_table(manifest, f"{path}/manifest")


def _slot_permutation(shard_id: int, size: int) -> Iterator[int]:
    digest = hashlib.sha256(str(shard_id).encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + i * stride) % size for i in range(size))
