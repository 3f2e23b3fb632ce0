"""Bulk lookup jobs. Jobs that reject a lookup record the reason in the ``lookups`` report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.functions.columns import matches, total
from bulkframe.operators import hierarchy, lookup, routing
from bulkframe.operators.joins import skew_join
from bulkframe.operators.loads import OK
from bulkframe.operators.lookup import Lookups
from bulkframe.plans.catalog import BASIC_PRODUCT, PRODUCT, PRODUCT_TABLE, Catalog
from bulkframe.repository import find_by_keys
from bulkframe.sources.folders import save
from bulkframe.sources.target_table import SCHEMA
from bulkframe.sources.workspace import Workspace

# Accepted format for caller-supplied prices.
PRICE_PATTERN = r"[+-]?[0-9]{1,16}(?:\.[0-9]{1,20})?"

REQUESTED_CATEGORIES = ("kitchen", "marine", "optics", "marine", "Tools", "furniture")

# 2**14 HyperLogLog registers give a standard error of 0.8%; small counts are nearly exact.
_SKETCH_BITS = 14


def find_by_skus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each lookup by SKU against the default schema."""
    catalog = Catalog(spark, data_dir)
    target = catalog.table("products").where(F.col(SCHEMA) == routing.DEFAULT_SCHEMA)
    matched_df = Lookups(
        catalog.keys(), ["sku"], target, Workspace(spark, out_dir)
    ).found()
    return matched_df.select(
        "lookup_id", "row_id", *BASIC_PRODUCT.names, "shipping_city"
    )


def find_by_sku_and_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each lookup by the composite key (sku, category) against its customer's schema."""
    matched_df = _schema_scoped_lookups(
        Catalog(spark, data_dir), ["sku", "category"], out_dir
    ).found()
    return matched_df.select("lookup_id", "row_id", SCHEMA, *BASIC_PRODUCT.names)


def find_by_sku_and_name(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up all (sku, name) pairs as a single key set across all schemas."""
    matched_df = _cross_schema_lookups(
        Catalog(spark, data_dir), ["sku", "name"], out_dir
    ).found_by_any()
    return matched_df.select(
        "row_id", SCHEMA, "id", "sku", "name", "price", "created_at"
    )


def find_by_skus_for_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all customers' lookups by SKU, restricting each to its permitted schema."""
    matched_df = _schema_scoped_lookups(
        Catalog(spark, data_dir), ["sku"], out_dir, "customer"
    ).found()
    return matched_df.select(
        "lookup_id", "customer", "row_id", SCHEMA, "id", "sku", "name", "price"
    )


def find_in_runtime_targets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each lookup against the caller-specified schema and return its outcome.

    Matched rows are written to the ``found`` report.
    """
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    routed_df = routing.route_by_runtime_target(
        catalog.table("lookup_calls"), PRODUCT_TABLE.table
    )
    calls = workspace.report(
        "targets", routed_df.select("lookup_id", SCHEMA, "refusal")
    )
    lookups = Lookups(
        catalog.keys(), ["sku"], catalog.table("products"), workspace, calls
    )
    outcomes = lookups.outcomes(workspace.report("found", lookups.found()))
    outcome = F.coalesce("refusal", F.lit(OK)).alias("outcome")
    return outcomes.select(
        "lookup_id", outcome, SCHEMA, F.col("row_count").alias("found_rows")
    )


def find_product_objects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up products by SKU and rebuild their nested structure using the load mapping."""
    matched_df = _cross_schema_lookups(
        Catalog(spark, data_dir), ["sku"], out_dir
    ).found_by_any()
    return matched_df.select("row_id", *PRODUCT.restored()).drop(
        "category", "created_at"
    )


def lookup_typed_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up products by SKU and price, casting price strings to the target column's type."""
    # Spark's cast is more lenient than `PRICE_PATTERN`, so replace non-matching values with an
    # empty string, which is never a valid price.
    price = F.when(~matches(F.col("price_text"), PRICE_PATTERN), "").otherwise(
        F.col("price_text")
    )
    key = {"sku": F.col("sku"), "price": price}
    matched_df = _cross_schema_lookups(
        Catalog(spark, data_dir), key, out_dir
    ).found_by_any()
    return matched_df.select("row_id", SCHEMA, "sku", "name", "price")


def lookup_by_foreign_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find all products of the requested makers, with no limit on matches per maker."""
    matched_df = _cross_schema_lookups(
        Catalog(spark, data_dir), ["maker_id"], out_dir
    ).found_by_any()
    return matched_df.select("row_id", SCHEMA, "maker_id", "sku", "name", "price")


def lookup_chained(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each lookup's SKUs to products and return the makers of those products."""
    catalog = Catalog(spark, data_dir)
    products = _schema_scoped_lookups(catalog, ["sku"], out_dir).found()
    maker_keys = products.select("lookup_id", "maker_id").distinct()
    makers = skew_join(maker_keys, catalog.table("makers"), "maker_id")
    return makers.select("lookup_id", "maker_id", "name", "city")


def lookup_in_list(
    spark: SparkSession,
    data_dir: str,
    column: str = "category",
    keys: Sequence[str] = REQUESTED_CATEGORIES,
) -> DataFrame:
    """Find products whose ``column`` is in a short list of keys, using predicate pushdown."""
    matched_df = lookup.find_listed(
        Catalog(spark, data_dir).table("products"), column, keys
    )
    return matched_df.select("row_id", SCHEMA, *BASIC_PRODUCT.names)


def lookup_across_schemas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each schema's matched rows, missing keys and rows whose key is in no other schema.

    The key set is joined to the catalog once; missing key counts are derived by subtraction.
    """
    catalog = Catalog(spark, data_dir)
    lookups = _cross_schema_lookups(catalog, ["sku"], out_dir)
    keys = save(lookups.key_set)
    matched_df = skew_join(lookups.target, keys, "sku", "left_semi")
    match_counts = matched_df.groupBy(SCHEMA, "sku").agg(
        F.count("*").alias("found_rows")
    )
    sku_stats = match_counts.groupBy("sku").agg(
        F.count("*").alias("holders"),
        F.min(SCHEMA).alias(SCHEMA),
        F.sum("found_rows").alias("sole_rows"),
    )
    totals = routing.totals_by_schema(
        match_counts.select(SCHEMA, "found_rows", F.lit(1).alias("found_keys")),
        sku_stats.where(F.col("holders") == 1).select(SCHEMA, "sole_rows"),
        lookups.target.select(SCHEMA),
        catalog.listed_schemas(),
    )
    missing_count = (keys.count() - F.col("found_keys")).alias("missing_keys")
    return totals.select(SCHEMA, "found_rows", missing_count, "sole_rows")


def lookup_repeated_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the line items of urgent orders, using an integer join key that is not unique."""
    catalog = Catalog(spark, data_dir)
    urgent_df = catalog.table("orders").where(F.col("o_orderpriority") == "1-URGENT")
    return find_by_keys(
        catalog.table("lineitem"), urgent_df, {"l_orderkey": F.col("o_orderkey")}
    )


def lookup_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged keys and the distinct simple and composite keys per lookup."""
    catalog = Catalog(spark, data_dir)
    counts = (
        catalog.table("lookup_keys")
        .groupBy("lookup_id")
        .agg(
            F.count("*").alias("staged_keys"),
            F.count_distinct("sku").alias("distinct_skus"),
            F.count_distinct("sku", "category").alias("distinct_pairs"),
        )
    )
    calls = catalog.table("lookup_calls").select("lookup_id")
    return calls.join(counts, "lookup_id", "left").fillna(0)


def lookup_distinct_keys_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys requested per schema using HyperLogLog sketches."""
    catalog = Catalog(spark, data_dir)
    keys = catalog.keys().of(routing.filter_accepted(catalog.customer_lookups())).rows
    has_sku = F.col("sku").isNotNull()
    has_pair = has_sku & F.col("category").isNotNull()
    return keys.groupBy(SCHEMA).agg(
        F.count("*").alias("staged_keys"),
        _estimate_distinct(F.when(has_sku, F.xxhash64("sku"))).alias("approx_skus"),
        _estimate_distinct(F.when(has_pair, F.xxhash64("sku", "category"))).alias(
            "approx_pairs"
        ),
    )


def lookup_null_key_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and column of each lookup's first null in (sku, category, name)."""
    return lookup.null_key_errors(
        Catalog(spark, data_dir).keys(), ["sku", "category", "name"]
    )


def lookup_missing_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each lookup's SKUs that have no match in its schema."""
    return _schema_scoped_lookups(Catalog(spark, data_dir), ["sku"], out_dir).missing()


def lookup_result_mapper(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each lookup's matches into a summary using a caller-supplied result mapper."""

    def summarize(product: Column, staged_keys: Column) -> Column:
        categories = F.sort_array(F.collect_set(product["category"]))
        return F.struct(
            staged_keys, F.count(product), total(product["price"]), categories
        )

    catalog = Catalog(spark, data_dir)
    target = catalog.table("products").select(SCHEMA, "sku", "category", "price")
    workspace = Workspace(spark, out_dir)
    lookups = Lookups(
        catalog.keys(), ["sku"], target, workspace, catalog.customer_lookups()
    )
    summary_type = """struct<
        staged_keys: bigint, found_rows: bigint,
        price_total: decimal(38,2), categories: array<string>>"""
    return lookups.map_results(summarize, summary_type).select("lookup_id", "result.*")


def lookup_reference_closure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each requested maker and all of its ancestors, with the hop count to each."""
    catalog = Catalog(spark, data_dir)
    makers = catalog.table("makers")
    maker_keys = Lookups(
        catalog.keys(), ["maker_id"], makers, Workspace(spark, out_dir)
    ).key_set
    ancestors = hierarchy.find_ancestors(maker_keys, makers, "maker_id", "parent_id")
    return ancestors.select("wanted_id", "maker_id", "name", "hops")


def _cross_schema_lookups(
    catalog: Catalog, key: lookup.Key, out_dir: str | None
) -> Lookups:
    workspace = Workspace(catalog.spark, out_dir)
    return Lookups(catalog.keys(), key, catalog.table("products"), workspace)


def _schema_scoped_lookups(
    catalog: Catalog, key: lookup.Key, out_dir: str | None, *call_cols: str
) -> Lookups:
    workspace = Workspace(catalog.spark, out_dir)
    calls = catalog.customer_lookups(*call_cols)
    return Lookups(catalog.keys(), key, catalog.table("products"), workspace, calls)


def _estimate_distinct(hashes: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashes, _SKETCH_BITS))
