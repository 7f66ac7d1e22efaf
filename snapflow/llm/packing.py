"""Bin-pack document pieces into as few training sequences as possible without splitting them."""

from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.llm.bins import pack_sizes
from snapflow.session import materialize


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_size: int = 25_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, replacing any columns with those names.

    Every row is a piece, including duplicates, and its `length` must be from 1 to `capacity`. A
    full-length piece gets its own sequence. The rest are distributed round-robin by length into
    shards of about `shard_size` rows, so every shard has the same length distribution and can be
    packed independently with almost no loss of efficiency. Ties between pieces of equal length are
    broken arbitrarily. Empty input returns no rows.
    """
    length = F.col("length")
    length_error = F.raise_error(f"The length of a piece must be from 1 to {capacity}.")
    valid_length = F.when(length.between(1, capacity), length).otherwise(length_error)
    validated = pieces.withColumn("length", valid_length)
    defaults = {
        "sequence_id": F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("bigint"),
    }
    indexed = materialize(
        validated.sortWithinPartitions("length").withColumns(defaults), "pieces"
    )
    short_pieces = indexed.where(length < capacity)
    num_shards = short_pieces.count() // shard_size + 1
    # The upper bits of the id hold the partition id, so each partition starts at a different shard.
    shard_id = (
        F.col("sequence_id") % 2**33 + F.shiftright("sequence_id", 33)
    ) % num_shards

    def pack_shard(shard: pa.Table) -> pa.Table:
        lengths, piece_ids = (
            shard[name].to_numpy() for name in ("length", "sequence_id")
        )
        bins = pack_sizes(lengths.tolist(), capacity)
        # Avoid reordering the rows, since their token ids make them expensive to copy.
        slot_ranks = np.argsort(
            np.argsort(list(chain.from_iterable(bins)), kind="stable")
        )
        slot_to_row = np.lexsort((piece_ids, lengths))[slot_ranks]
        offsets = np.array(
            [pos for sizes in bins for pos in accumulate(sizes[:-1], initial=0)]
        )
        sequence_ids = piece_ids[slot_to_row[offsets == 0]].repeat(list(map(len, bins)))
        row_to_slot = np.argsort(slot_to_row)
        assignments = {
            "sequence_id": sequence_ids[row_to_slot],
            "offset": offsets[row_to_slot],
        }
        return pa.table(dict(zip(shard.column_names, shard.columns)) | assignments)

    packed = short_pieces.groupBy(shard_id).applyInArrow(pack_shard, indexed.schema)
    return packed.union(indexed.where(length == capacity))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's token `ids` in order, with its pieces' `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
