"""Serialize rows to COPY CSV batches, and parse COPY CSV files into validated, typed rows.

Files are represented as *records*: one row per record, with its ``file_id``, ``record_no``,
``record`` and ``well_formed``. An empty or malformed file has one row with a null ``record_no``.
So does a file that was skipped because its name is hidden; its ``well_formed`` is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulkframe.functions import framing
from bulkframe.functions.columns import first_match, named, total
from bulkframe.operators.joins import skew_join
from bulkframe.operators.loads import OK
from bulkframe.operators.mapping import TableMapping
from bulkframe.sources.commit_log import Commit
from bulkframe.sources.folders import save, temporary_steps
from bulkframe.sources.target_table import TargetTable

QUARANTINE_SCHEMA = "verdict string, first_bad_record bigint, column_name string"

REPARTITION_THRESHOLD_BYTES = 8 * 1024 * 1024


def build_batch_payloads(lines: DataFrame, batch_keys: Sequence[str]) -> DataFrame:
    """Concatenate the ``line`` values into one ``payload`` per batch, ordered by ``position``.

    Each batch is one output row, so the batch size bounds what a task holds in memory.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", "line")))["line"]
    payload = F.concat(F.concat_ws("\n", sorted_lines), F.lit("\n"))
    return lines.groupBy(*batch_keys).agg(
        F.count("*").alias("row_count"), payload.alias("payload")
    )


def verify_batches(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``row_count``, ``file_bytes`` and ``checksum`` of stored records per ``batch_no``.

    The checksum is the sum of the CRC-32 of every ``record_no``, a colon and ``record``, so it
    is order-sensitive. A batch that differs from what was ``sent`` fails the job.
    """
    checksum_input = F.concat_ws(":", "record_no", "record").cast("binary")
    batch_stats = F.struct(
        F.count("record").alias("row_count"),
        F.sum(F.octet_length("record") + 1).alias("file_bytes"),
        F.sum(F.crc32(checksum_input)).alias("checksum"),
    )
    expected, actual = (
        records.groupBy("batch_no").agg(batch_stats.alias(side))
        for records, side in ((sent, "sent"), (stored, "stored"))
    )
    mismatch = F.raise_error(
        F.format_string("batch %s differs from what was sent", "batch_no")
    )
    verified = F.when(F.col("sent") == F.col("stored"), F.col("stored")).otherwise(
        mismatch
    )
    joined = expected.join(actual, "batch_no", "full").withColumn("verified", verified)
    return joined.where(F.col("verified").isNotNull()).select("batch_no", "stored.*")


def split_files(files: DataFrame, content_column: str = "content") -> DataFrame:
    """Split the file contents in a text column into records, preserving the other columns."""
    other_columns = [named(name) for name in files.columns if name != content_column]
    text = named(content_column)
    validated = files.withColumn(
        "well_formed", F.is_valid_utf8(text) & framing.is_well_formed(text)
    )
    records = F.posexplode_outer(
        F.when(F.col("well_formed"), framing.split_records(text))
    )
    return validated.select(
        *other_columns, "well_formed", records.alias("record_no", "record")
    ).withColumn("record_no", F.col("record_no").cast("bigint") + 1)


def split_and_repartition(files: DataFrame) -> DataFrame:
    """Apply `split_files` to files of any size, repartitioning the records of large files."""
    is_large = F.octet_length("content") > REPARTITION_THRESHOLD_BYTES
    # An explicit partition count stops Spark from coalescing partitions that are small in bytes.
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    repartitioned = split_files(files.where(is_large)).repartition(
        num_partitions, "file_id", "record_no"
    )
    return split_files(files.where(~is_large)).unionByName(repartitioned)


def with_fields(records: DataFrame) -> DataFrame:
    """Add ``fields``, the values of each record as text."""
    return records.withColumn("fields", framing.split_fields(F.col("record")))


def decode_fields(mapping: TableMapping) -> list[Column]:
    """Decode ``fields`` into the declared columns. Values invalid for their type become null."""
    return [
        column.type.decode(F.get("fields", index)).alias(column.name)
        for index, column in enumerate(mapping.columns)
    ]


def decode_records(
    records: DataFrame, mapping: TableMapping, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Decode records into typed rows. Any invalid record fails the job."""
    field_count = len(mapping.columns)
    fields = (
        F.when(
            F.col("well_formed").isNull(),
            _raise_record_error("its name hides the file from Spark"),
        )
        .when(~F.col("well_formed"), _raise_record_error("the file is malformed"))
        .when(
            F.size("fields") != field_count,
            _raise_record_error(f"expected {field_count} fields"),
        )
        .otherwise(F.col("fields"))
    )
    values = []
    for index, (column, value) in enumerate(
        zip(mapping.columns, decode_fields(mapping))
    ):
        error = _raise_record_error(f"bad value in column {column.name!r}")
        if column.nullable:
            error = F.when(F.get("fields", index).isNotNull(), error)
        values.append(F.coalesce(value, error).alias(column.name))
    non_empty = records.where("record_no IS NOT NULL OR well_formed IS NOT TRUE")
    return with_fields(non_empty).withColumn("fields", fields).select(*values, *keep)


def find_field_errors(records: DataFrame, mapping: TableMapping) -> DataFrame:
    """Return one row per invalid field, for records with the expected number of fields."""
    errors = F.array_compact(F.array(*_field_error_columns(mapping)))
    count_matches = F.size("fields") == len(mapping.columns)
    return with_fields(records).select(
        "file_id", "record_no", F.inline(F.when(count_matches, errors))
    )


def audit_files(
    records: DataFrame, mapping: TableMapping, *, check_values: bool
) -> DataFrame:
    """Validate files and return one ``verdict`` per file, even if it was delivered repeatedly.

    The verdict is the first match among ``hidden_name``, ``malformed``, ``wrong_field_count``,
    ``count_mismatch`` (if the files have ``declared_rows``), the error of the first invalid field,
    and ``ok``.
    """
    declared_rows = (
        F.col("declared_rows") if "declared_rows" in records.columns else F.lit(None)
    )
    record_no = F.col("record_no")
    error = F.when(
        F.lit(check_values) & record_no.isNotNull(),
        F.coalesce(*_field_error_columns(mapping)),
    )
    record_checks = with_fields(records).select(
        "file_id",
        "record_no",
        "well_formed",
        declared_rows.cast("bigint").alias("declared_rows"),
        F.when(F.col("well_formed"), F.coalesce(record_no, F.lit(0))).alias(
            "parsed_rows"
        ),
        F.when(F.size("fields") != len(mapping.columns), record_no).alias("misshapen"),
        error.alias("error"),
    )
    file_stats = record_checks.groupBy("file_id").agg(
        F.count_if(F.coalesce(record_no == 1, F.lit(True))).alias("deliveries"),
        F.max("well_formed").alias("well_formed"),
        F.max("declared_rows").alias("declared_rows"),
        F.max("parsed_rows").alias("parsed_rows"),
        F.min("misshapen").alias("misshapen"),
        F.min(F.when(F.col("error").isNotNull(), F.struct(record_no, "error"))).alias(
            "bad"
        ),
    )
    framing_checks = [
        ("hidden_name", F.col("well_formed").isNull()),
        ("malformed", F.col("parsed_rows").isNull()),
        ("wrong_field_count", F.col("misshapen").isNotNull()),
        ("count_mismatch", F.col("parsed_rows") != F.col("declared_rows")),
    ]
    framing_error = first_match(framing_checks)
    field_error = F.when(framing_error.isNull(), F.col("bad"))
    return file_stats.select(
        "file_id",
        "deliveries",
        "declared_rows",
        "parsed_rows",
        F.coalesce("misshapen", field_error["record_no"]).alias("first_bad_record"),
        F.coalesce(framing_error, field_error["error"]["problem"], F.lit(OK)).alias(
            "verdict"
        ),
        field_error["error"]["column_name"].alias("column_name"),
    )


@temporary_steps()
def import_files(
    records: DataFrame,
    mapping: TableMapping,
    table: TargetTable,
    quarantine: TargetTable,
    *,
    label: str | None = None,
) -> Commit:
    """Append each valid file to ``table`` in full, and list rejected files in ``quarantine``.

    ``table`` has ``file_id``, ``record_no`` and the mapped columns. ``quarantine`` has ``file_id``
    and the columns of `QUARANTINE_SCHEMA`. Each file must appear only once in ``records``.
    """
    is_valid = F.col("verdict") == OK
    audit_results = save(audit_files(records, mapping, check_values=True))
    [accepted_count] = audit_results.where(is_valid).agg(total("parsed_rows")).first()
    rejected_files = audit_results.where(~is_valid).select(quarantine.columns.names)
    valid_records = skew_join(
        records.where(F.col("record_no").isNotNull()),
        rejected_files,
        "file_id",
        "left_anti",
    )
    rows = with_fields(valid_records).select(
        "file_id", "record_no", *decode_fields(mapping)
    )
    commit = table.append(rows, label=label, expected_rows=accepted_count)
    quarantine.append(rejected_files, label=label)
    return commit


def _field_error_columns(mapping: TableMapping) -> list[Column]:
    """Build a ``(column_name, problem)`` struct per column, null where the field is valid."""
    errors = []
    for index, column in enumerate(mapping.columns):
        field = F.get("fields", index)
        name = F.lit(column.name).alias("column_name")
        null_error, decode_error = (
            F.struct(name, F.lit(problem).alias("problem"))
            for problem in ("null_value", column.type.decode_problem)
        )
        errors.append(
            F.when(field.isNull(), None if column.nullable else null_error).when(
                column.type.decode(field).isNull(), decode_error
            )
        )
    return errors


def _raise_record_error(reason: str) -> Column:
    message = F.format_string(
        "file %s, record %s: %s", "file_id", "record_no", F.lit(reason)
    )
    return F.raise_error(message)
