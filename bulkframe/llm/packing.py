"""Pack document pieces into as few training sequences as possible without splitting them.

Pieces are hash-partitioned into shards of bounded size, so every shard has the same length
distribution and no source or length causes skew. `bin_completion` packs each shard using only the
lengths. The only overhead of sharding is about one partially filled sequence among the thousands in
each shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkframe.errors import InputError, MappingError
from bulkframe.llm.bin_completion import complete_bins
from bulkframe.llm.texts import sizes_to_bounds, bounds_to_segment_ids
from bulkframe.sources.folders import save

SHARD_PIECES = 2**16
MAX_SEARCH_STEPS = 10**6

_SHARD_SHIFT = 32


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    shard_pieces: int = SHARD_PIECES,
    search_steps: int = MAX_SEARCH_STEPS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    The pieces of a sequence are contiguous from offset 0 and total at most ``capacity`` tokens.
    ``search_steps`` limits the per-shard search for a better packing than best fit; every piece is
    assigned regardless of its value. Sequence IDs are not consecutive.

    Pieces of equal length are assigned in ``doc_id``, ``piece`` order. Duplicate rows each get
    their own slot. If any key is null or duplicated, rows are sharded by input position to avoid
    skew. Existing ``sequence_id`` and ``offset`` columns are overwritten and all others preserved.
    Raises `InputError` if a length is null or not between 1 and ``capacity``.
    """
    if min(capacity, shard_pieces) < 1:
        raise MappingError("the capacity and the size of a shard must be at least 1")
    pieces = pieces.drop("sequence_id", "offset")
    # Materialize first so that a task retry cannot assign different row IDs.
    indexed_pieces = save(
        pieces.select(
            F.monotonically_increasing_id().alias("row"), F.struct("*").alias("given")
        )
    )
    lengths = indexed_pieces.select(
        "row", "given.doc_id", "given.piece", "given.length"
    )
    is_valid_length = F.col("length").between(1, capacity)
    count_exprs = (
        F.count("*"),
        F.count_if(is_valid_length),
        F.count_distinct("doc_id", "piece"),
    )
    row_count, valid_count, distinct_key_count = lengths.agg(*count_exprs).first()
    if valid_count < row_count:
        raise InputError("length_out_of_range", "length")

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, search_steps)

    shard_hash = (
        F.xxhash64("doc_id", "piece")
        if distinct_key_count == row_count
        else F.xxhash64("row")
    )
    shard_id = F.pmod(shard_hash, row_count // shard_pieces + 1)
    shards = lengths.withColumn("shard", shard_id).groupBy("shard")
    assignments = shards.applyInArrow(
        pack, "row bigint, sequence_id bigint, offset bigint"
    )
    return indexed_pieces.join(assignments, "row").select(
        "given.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one row per training sequence.

    Returns ``sequence_id``, ``length``, ``ids`` and ``pieces``: the ``offset``, ``doc_id`` and
    ``piece`` of each part in order, which a trainer can use to mask cross-document attention.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    pieces = F.transform("parts", lambda part: part.dropFields("ids"))
    return sequences.select(
        "sequence_id", "length", ids.alias("ids"), pieces.alias("pieces")
    )


def _pack_shard(shard: pa.Table, capacity: int, search_steps: int) -> pa.Table:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece", "row")]
    )
    bins = complete_bins(shard["length"].to_pylist(), capacity, search_steps)
    bounds = sizes_to_bounds(np.array([len(bin_items) for bin_items in bins]))
    slot_lengths = np.concatenate(bins)
    bin_ids = bounds_to_segment_ids(bounds)
    prefix_sums = sizes_to_bounds(slot_lengths)
    offsets = prefix_sums[:-1] - prefix_sums[bounds[bin_ids]]
    length_order = np.argsort(slot_lengths, kind="stable")
    return pa.table(
        {
            "row": shard["row"],
            "sequence_id": (shard["shard"][0].as_py() << _SHARD_SHIFT)
            + bin_ids[length_order],
            "offset": offsets[length_order],
        }
    )
