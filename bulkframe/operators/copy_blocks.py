"""Parse records from COPY CSV files that are split into blocks at arbitrary byte offsets.

An LF terminates a record if the file has an even number of quotes before it. For each block, count
the quotes and the record terminators for both starting states: outside or inside quotes. Two
running totals over these counts give the actual state and the number of preceding records. Each
block is then split independently, and only records that span a block boundary are reassembled.

Bytes are decoded as Latin-1, so a boundary inside a multi-byte character is safe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulkframe.functions import framing
from bulkframe.operators.joins import skew_join
from bulkframe.operators.positions import running_total
from bulkframe.sources.folders import save

_SINGLE_BYTE_CHARSET = "ISO-8859-1"
_BLOCK_KEYS = ["file_id", "block_id"]


def split_blocks(
    blocks: DataFrame, fetch: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Split ``(file_id, block_id, content)`` rows into records, as in `operators.copy_csv`.

    A file is the ``content`` of its blocks ordered by the integer ``block_id``. Repeated blocks are
    deduplicated. No task holds more than one block or record at a time.

    Blocks that any task can read may omit ``content``, but must then be unique. In that case
    ``fetch`` adds the column to the rows it is given, and no block's content is shuffled.
    """
    if fetch:
        positioned = _decode_blocks(
            fetch(_compute_block_boundaries(_decode_blocks(fetch(blocks))))
        )
    else:
        decoded = _decode_blocks(blocks.select(*_BLOCK_KEYS, "content"))
        # Force a sort-merge join: Spark may underestimate the blocks' size and broadcast them.
        positioned = decoded.dropDuplicates(_BLOCK_KEYS).join(
            _compute_block_boundaries(decoded).hint("merge"), _BLOCK_KEYS
        )
    fragments = save(_extract_record_fragments(positioned))
    invalid_files = fragments.where(~F.col("sound")).select("file_id").distinct()

    # Skip invalid files: an unmatched quote would merge the rest of the file into one record.
    boundary_fragments = skew_join(
        fragments.where("at_cut"), invalid_files, "file_id", "left_anti"
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("block_id", "record")))[
        "record"
    ]
    reassembled = boundary_fragments.groupBy("file_id", "record_no").agg(
        F.concat_ws("", sorted_fragments).alias("record"),
        F.bool_or("ended").alias("ended"),
    )
    record = F.col("record")
    is_valid = F.is_valid_utf8(record) & framing.is_well_formed(record)
    reassembled = save(reassembled.withColumn("sound", is_valid))
    malformed = save(
        invalid_files.union(
            reassembled.where(~F.col("sound")).select("file_id")
        ).distinct()
    )

    # Empty text after the last LF is not a record. Keep it only as an empty file's placeholder.
    is_record = F.col("ended") | (record != "")
    records = reassembled.unionByName(
        fragments.where(~F.col("at_cut")).select(reassembled.columns)
    )
    records = records.where(is_record | (F.col("record_no") == 1)).select(
        "file_id",
        F.when(is_record, F.col("record_no")).alias("record_no"),
        F.when(is_record, record).alias("record"),
        F.lit(True).alias("well_formed"),
    )
    return skew_join(records, malformed, "file_id", "left_anti").unionByName(
        malformed.withColumn("well_formed", F.lit(False)), allowMissingColumns=True
    )


def _decode_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("text", F.decode("content", _SINGLE_BYTE_CHARSET)).drop(
        "content"
    )


def _compute_block_boundaries(blocks: DataFrame) -> DataFrame:
    """Compute each block's start and end quote state, and the number of records ``before`` it."""
    text, quote_parity = F.col("text"), F.col("odd")
    counts = save(
        blocks.withColumn("odd", framing.quote_count(text) % 2)
        .select(
            *_BLOCK_KEYS,
            quote_parity,
            (
                F.size(
                    _split_at_record_ends(
                        _balance_quotes(text, F.lit(False), quote_parity == 1)
                    )
                )
                - 1
            ).alias("ends_if_outside"),
            (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))).alias(
                "breaks"
            ),
        )
        .distinct()
    )
    order = [F.col("block_id")]
    starts_inside = F.col("starts_inside")
    quote_states = running_total(counts, quote_parity, order, ["file_id"])
    quote_states = save(
        quote_states.withColumn("starts_inside", F.col("before") % 2 == 1).drop(
            "before"
        )
    )
    terminator_count = F.col("ends_if_outside")
    terminator_count = F.when(
        starts_inside, F.col("breaks") - terminator_count
    ).otherwise(terminator_count)
    unclosed = counts.groupBy("file_id").agg(
        (F.sum(quote_parity) % 2 == 1).alias("unclosed")
    )
    positioned = skew_join(
        running_total(quote_states, terminator_count, order, ["file_id"]),
        unclosed,
        "file_id",
    )
    ends_inside = (starts_inside != (quote_parity == 1)).alias("ends_inside")
    return positioned.select(
        *_BLOCK_KEYS, starts_inside, ends_inside, "before", "unclosed"
    )


def _extract_record_fragments(blocks: DataFrame) -> DataFrame:
    """Split each block into record fragments, flagging the first and last with ``at_cut``."""
    starts_inside = F.col("starts_inside")
    ends_inside = F.col("ends_inside")
    balanced_text = _balance_quotes(F.col("text"), starts_inside, ends_inside)
    is_valid = ~F.col("unclosed") & framing.is_well_formed(balanced_text)
    split = blocks.withColumn(
        "parts", F.when(is_valid, _split_at_record_ends(balanced_text))
    ).drop("text")
    parts = split.withColumn("count", F.size("parts")).select(
        *_BLOCK_KEYS,
        *("before", "count", starts_inside, ends_inside),
        F.posexplode_outer("parts").alias("place", "part"),
    )

    is_first = F.col("place") == 0
    is_last = F.col("place") == F.col("count") - 1
    prefix_len = (is_first & starts_inside).cast("int")
    suffix_len = (is_last & ends_inside).cast("int")
    part = F.encode("part", _SINGLE_BYTE_CHARSET)
    fragment = part.substr(
        prefix_len + 1, F.length(part) - prefix_len - suffix_len
    ).cast("string")
    return parts.select(
        *_BLOCK_KEYS,
        (F.col("before") + F.col("place") + 1).alias("record_no"),
        fragment.alias("record"),
        (~is_last).alias("ended"),
        (is_first | is_last).alias("at_cut"),
        F.coalesce(is_first | is_last | F.is_valid_utf8(fragment), F.lit(False)).alias(
            "sound"
        ),
    )


def _balance_quotes(text: Column, starts_inside: Column, ends_inside: Column) -> Column:
    """Add a quote at each end of a block that falls inside a quoted value."""
    return F.concat_ws("", F.when(starts_inside, '"'), text, F.when(ends_inside, '"'))


def _split_at_record_ends(balanced_text: Column) -> Column:
    """Split on record terminators, keeping the text after the last one."""
    return framing.split_records(F.concat(balanced_text, F.lit("\n")))
