"""Jobs that use target-generated IDs: concurrent writers and parent-child inserts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from functools import partial
from itertools import chain, count
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.errors import InputError, verify_count
from bulkframe.functions import types
from bulkframe.functions.columns import total
from bulkframe.operators.constraints import UNIQUE_VIOLATION, Unique
from bulkframe.operators.mapping import ColumnSpec, TableMapping
from bulkframe.operators.merge import deduplicate_by_key
from bulkframe.plans.catalog import BUSINESS_KEY, PRODUCT, PRODUCT_TABLE, Catalog
from bulkframe.repository import BulkRepository
from bulkframe.sources.folders import save, temporary_steps
from bulkframe.sources.target_table import SCHEMA, commit_both
from bulkframe.sources.workspace import Workspace

CANDIDATE_PRODUCT = TableMapping(
    [
        PRODUCT["sku"],
        ColumnSpec("row_id", types.BIGINT, lambda _: F.lit(None)),
        ColumnSpec("writer", types.INT),
        ColumnSpec("item_id", types.BIGINT),
        PRODUCT["name"],
        PRODUCT["price"],
    ],
    id_column="row_id",
)

_ATTEMPT_COLUMNS = "writer int, attempt int, failed_batch bigint, affected_rows bigint"


def import_concurrent_writers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, writers: int = 8
) -> DataFrame:
    """Insert overlapping SKUs into one table from concurrent writers and return the table.

    Loads are assigned by ``load_id`` modulo ``writers``, and each writer inserts its first item per
    SKU. On a unique violation, the writer retries without the SKUs that already exist. The
    ``attempts`` report records the failed batch or affected row count of every attempt.
    """
    workspace = Workspace(spark, out_dir)
    table = workspace.table("product", CANDIDATE_PRODUCT.schema)
    repository = BulkRepository(
        table, CANDIDATE_PRODUCT, PRODUCT_TABLE, constraints=[Unique("sku")]
    )
    feed = (
        Catalog(spark, data_dir)
        .table("product_feed")
        .where(F.col("product.sku").isNotNull())
    )
    writer_id = F.pmod("load_id", writers).cast("int").alias("writer")
    items = feed.select(
        writer_id, "item_id", "product.sku", "product.name", "product.price"
    )

    initial_count = table.read().count()
    with temporary_steps(), ThreadPoolExecutor(writers) as pool:
        candidates = save(deduplicate_by_key(items, ["writer", "sku"], "item_id"))
        write = partial(_write, repository, candidates, Lock())
        attempts = list(chain(*pool.map(write, range(writers))))
    report = workspace.report(
        "attempts", spark.createDataFrame(attempts, _ATTEMPT_COLUMNS).coalesce(1)
    )
    [inserted_count] = report.agg(total("affected_rows")).first()
    verify_count(
        "rows in the table", initial_count + inserted_count, table.read().count()
    )
    return table.read()


def import_parents_then_children(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write products and their tags to two tables linked by generated IDs and return their join.

    Bulk inserts neither cascade nor return IDs, so parent rows are staged first and their IDs are
    looked up by schema and SKU. Either both tables are committed or neither is.
    """
    workspace = Workspace(spark, out_dir)
    columns = (
        f"{SCHEMA} string, sku string, parent_id string, item_id bigint, name string"
    )
    parents = workspace.table("product", columns, defaults={"parent_id": F.uuid()})
    children = workspace.table(
        "product_tag", "parent_id string, tag_no int, tag string"
    )
    valid_items = Catalog(spark, data_dir).usable_items(workspace, required=["sku"])
    items = valid_items.select(
        SCHEMA, "item_id", "product.sku", "product.name", "product.tags"
    )

    with temporary_steps():
        products = save(deduplicate_by_key(items, BUSINESS_KEY, "item_id"))
        with parents.stage(products.drop("tags")) as staged_parents:
            products_with_ids = products.join(staged_parents.rows, list(BUSINESS_KEY))
            tags = products_with_ids.select(
                "parent_id", F.posexplode("tags").alias("tag_no", "tag")
            )
            [expected_count] = products.agg(total(F.array_size("tags"))).first()
            one_based_tags = tags.withColumn("tag_no", F.col("tag_no") + 1)
            with children.stage(one_based_tags, expected_count) as staged_tags:
                orphans = staged_tags.rows.join(
                    staged_parents.rows, "parent_id", "left_anti"
                )
                verify_count("tags without their product", 0, orphans.count())
                commit_both(parents, staged_parents, children, staged_tags)

    joined = (
        parents.read().join(children.read(), "parent_id", "left").fillna({"tag_no": 0})
    )
    return joined.select(*parents.columns.names, "tag_no", "tag")


@temporary_steps()
def _write(
    repository: BulkRepository, offers: DataFrame, turn: Lock, writer: int
) -> list[tuple]:
    """Insert one writer's rows, retrying on unique violations, and return its attempts.

    Retries are bounded because each failure means another writer has committed. They are
    serialized by the ``turn`` lock, since most concurrent retries would conflict again.
    """
    writer_rows = offers.where(F.col("writer") == writer)
    attempts = []
    for attempt in count(1):
        with turn if attempts else nullcontext():
            existing = repository.table.read()
            pending = (
                save(writer_rows.join(existing, "sku", "left_anti"))
                if attempts
                else writer_rows
            )
            try:
                result = repository.insert(pending, order="item_id")
                break
            except InputError as error:
                if error.fault != UNIQUE_VIOLATION:
                    raise
                attempts.append((writer, attempt, error.batch, None))

    expected_count = writer_rows.count()
    row_count, sku_count = (
        repository.find(writer_rows, ["sku"])
        .agg(F.count("*"), F.count_distinct("sku"))
        .first()
    )
    verify_count(f"skus that writer {writer} finds", expected_count, sku_count)
    verify_count(f"rows that writer {writer} finds", expected_count, row_count)
    return [*attempts, (writer, attempt, None, result.affected_rows)]
