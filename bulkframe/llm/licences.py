"""Detect known licences by matching digests of normalized text.

Copies of a licence can differ in case, punctuation, line wrapping, copyright lines and spelling.
Normalization removes these differences, so a single hash join finds the copies, while any change in
wording prevents a match. Each document is looked up as a whole, and also by paragraph and line to
detect embedded notices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.llm.texts import text_or_empty
from bulkframe.operators.joins import skew_join
from bulkframe.sources.folders import save

# Spellings that the SPDX matching guidelines treat as equivalent, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "catalogue": "catalog",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "offence": "offense",
    "organisation": "organization",
    "programme": "program",
    "recognise": "recognize",
    "utilisation": "utilization",
    "whilst": "while",
}
_COPYRIGHT_OWNER_PATTERN = r"(copyright[^\p{L}\p{N}]++)owner"
_COPYRIGHT_HOLDER_REPLACEMENT = "$1holder"

# Broadcast up to this many digests (about 20 MB). Larger catalogs use a shuffle join.
BROADCAST_DIGESTS = 100_000

# Matches a line that starts, after any comment markers, with the copyright symbol, or with
# "copyright" or "(c)" followed by a copyright symbol, year or placeholder. Also consumes
# "all rights reserved" on the next line.
_COPYRIGHT_LINE_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n©(]*+(?:©|(?:copyright|\(c\))[ \t:]*+(?:©|\(c\)|[0-9]{4}|[\[<{]y)).*+\n?"
    r"(?:[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\n]*+$\n?)?"
)


def scan_licences(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each document against a ``catalog`` with ``license_id`` and ``text`` columns.

    Returns ``doc_id``, ``canonical_sha256`` (of the whole text), ``license_ids`` (sorted and
    distinct) and ``matches``: each ``license_id`` with the ``scope`` in which it was found
    (``document``, ``paragraph`` or ``line``).

    Null or empty text hashes as the empty string and matches nothing. Text shared by several
    licences matches all of them. Rows are deduplicated, and those with a null ``doc_id`` dropped.
    """
    licence_digests = save(
        catalog.select("license_id", _normalize_text(text_or_empty()).alias("unit"))
        .where((F.col("unit") != "") & F.col("license_id").isNotNull())
        .select(_digest(F.col("unit")), "license_id")
        .distinct()
    )
    unit_digests = _hash_text_units(docs.where(F.col("doc_id").isNotNull()))
    if licence_digests.count() <= BROADCAST_DIGESTS:
        joined = unit_digests.join(F.broadcast(licence_digests), "digest", "left")
    else:
        joined = skew_join(unit_digests, licence_digests, "digest", "left")

    is_match = F.col("license_id").isNotNull()
    is_document = F.col("scope") == "document"
    matches = F.collect_set(F.when(is_match, F.struct("license_id", "scope")))
    return (
        joined.where(is_match | is_document)
        .groupBy("doc_id")
        .agg(
            F.max(F.when(is_document, F.col("digest"))).alias("canonical_sha256"),
            F.sort_array(F.collect_set("license_id")).alias("license_ids"),
            F.sort_array(matches).alias("matches"),
        )
    )


def read_licence_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalog from a folder of files named by licence ID, such as ``Apache-2.0.txt``."""
    files = spark.read.text(folder, wholetext=True)
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt\z", "")
    return files.select(license_id.alias("license_id"), F.col("value").alias("text"))


def _normalize_text(text: Column) -> Column:
    """Lowercase, strip copyright lines, unify spelling and keep only alphanumerics and newlines."""
    text = F.regexp_replace(
        F.regexp_replace(F.lower(text), _COPYRIGHT_LINE_PATTERN, ""),
        _COPYRIGHT_OWNER_PATTERN,
        _COPYRIGHT_HOLDER_REPLACEMENT,
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    # Remove spaces first: a literal replace is much faster than a regex match for each one.
    stripped = F.regexp_replace(F.replace(text, F.lit(" ")), r"[^\p{L}\p{N}\n]+", "")
    return F.btrim(stripped, F.lit("\n"))


def _digest(text: Column) -> Column:
    return F.sha2(F.replace(text, F.lit("\n")), 256).alias("digest")


def _hash_text_units(docs: DataFrame) -> DataFrame:
    """Hash each document, paragraph and line, labelling it with the widest ``scope`` it spans."""
    unit = F.col("unit")
    normalized_docs = docs.withColumns(
        {"scope": F.lit("document"), "unit": _normalize_text(text_or_empty())}
    )
    paragraphs = _explode_parts(normalized_docs, unit, "\n\n", "paragraph")
    # Skip multi-paragraph documents here, since their lines come from the paragraph rows.
    lines = _explode_parts(
        paragraphs, F.when(~unit.contains("\n\n"), unit), "\n", "line"
    )
    return lines.select("doc_id", "scope", _digest(unit))


def _explode_parts(
    units: DataFrame, text: Column, separator: str, scope: str
) -> DataFrame:
    """Keep each unit and, if ``text`` has several parts, add a row per part with this ``scope``."""
    parts = F.when(text.contains(separator), F.split(text, f"{separator}+")).otherwise(
        F.array()
    )
    exploded = F.posexplode_outer(F.array_prepend(parts, F.col("unit"))).alias(
        "place", "unit"
    )
    row_scope = F.when(F.col("place") == 0, F.col("scope")).otherwise(scope)
    return units.select("doc_id", "scope", exploded).select(
        "doc_id", row_scope.alias("scope"), "unit"
    )
