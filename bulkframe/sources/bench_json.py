"""Benchmark result files: JSON arrays in the Java Microbenchmark Harness (JMH) format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.sources.folders import list_hidden_files

# The benchmark name and score are read as variants so that their JSON types can be validated.
RESULT_SCHEMA = """struct<
    benchmark: variant,
    params: struct<size: string, batchSize: string, cardinality: string>,
    primaryMetric: struct<score: variant, scoreError: string, scoreUnit: string>,
    secondaryMetrics: struct<`gc.alloc.rate.norm`: struct<score: string>>>"""


def read_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read each JSON file in a folder as ``content``, with its path as ``file_id``.

    Hidden files and folders, which Spark skips, get a null ``content`` and are not usable.
    """
    reader = spark.read.options(pathGlobFilter="*.json", recursiveFileLookup=True)
    files = reader.text(folder, wholetext=True)
    contents = files.select("_metadata.file_path", "value").toDF("file_id", "content")
    return contents.unionByName(
        list_hidden_files(spark, folder), allowMissingColumns=True
    )


def parse_results(files: DataFrame) -> DataFrame:
    """Parse each ``usable`` file into one row per result, with a 1-based ``result_no``.

    A file is usable if it is a JSON array whose results all have a dotted name and a numeric
    score. Unusable files and empty arrays produce a single row with a null ``result_no``.
    """
    # Spark would accept a single object as an array and ignore trailing text after the array.
    # Parsing the content both as an object member and as the only element of an array ensures
    # that it is exactly one complete JSON value.
    wrapped = F.concat(F.lit('{"results": '), "content", F.lit(', "complete": true}'))
    schema = f"results array<{RESULT_SCHEMA}>, complete boolean"
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(wrapped, schema, strict_options)
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), "content", F.lit("]"))) == 1
    )
    is_usable = F.col("file.complete") & F.forall("file.results", _is_valid_result)
    return (
        files.select("file_id", F.when(is_single_value, parsed).alias("file"))
        .select(
            "file_id",
            "file.results",
            F.coalesce(is_usable, F.lit(False)).alias("usable"),
        )
        .select(
            "file_id",
            "usable",
            F.posexplode_outer(F.when(F.col("usable"), F.col("results"))).alias(
                "place", "result"
            ),
        )
        .select(
            "file_id",
            "usable",
            (F.col("place") + 1).alias("result_no"),
            F.col("result.benchmark").try_cast("string").alias("benchmark"),
            "result.params.size",
            F.col("result.params.batchSize").alias("batch_size"),
            "result.params.cardinality",
            F.col("result.primaryMetric.score").try_cast("double").alias("score"),
            _nan_to_null("result.primaryMetric.scoreError").alias("error"),
            F.col("result.primaryMetric.scoreUnit").alias("unit"),
            _nan_to_null("result.secondaryMetrics.`gc.alloc.rate.norm`.score").alias(
                "bytes_per_op"
            ),
        )
    )


def write_summary_csv(summary: DataFrame, folder: str, *sort_columns: str) -> None:
    """Write CSV files with a header. Rows are globally sorted when read in file name order."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    summary.orderBy(*sort_columns).write.csv(
        folder, header=True, escape='"', **whitespace_options
    )


def _is_valid_result(result: Column) -> Column:
    name = result["benchmark"]
    score = result["primaryMetric"]["score"]
    has_dotted_name = (F.schema_of_variant(name) == "STRING") & name.try_cast(
        "string"
    ).contains(".")
    has_numeric_score = F.schema_of_variant(score).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.coalesce(has_dotted_name & has_numeric_score, F.lit(False))


def _nan_to_null(column: str) -> Column:
    return F.nanvl(F.col(column).try_cast("double"), F.lit(None))
