"""Handle caller-assigned ids and ids generated by the target."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from bulkframe.functions.columns import named
from bulkframe.operators.feed import Feed
from bulkframe.operators.positions import number_rows

GENERATED = "generated"
ASSIGNED = "assigned"

_MAX_ID = 2**63 - 1
_RANK_COLUMN = "_rank"


def is_generated(rows: DataFrame, id_column: str) -> Column:
    """Return whether a row needs a generated id: its id is null or, for integer types, 0."""
    if isinstance(rows.schema[id_column].dataType, IntegralType):
        return F.coalesce(named(id_column) == 0, F.lit(True))
    return named(id_column).isNull()


def infer_id_policies(feed: Feed, id_column: str) -> DataFrame:
    """Infer each call's ``id_policy`` from its first row, and count generated and assigned rows.

    ``fault_id`` is the order id of the first row that violates the policy, for `Feed.locate`.
    """
    generated = is_generated(feed.rows, id_column)
    first_generated = F.min(F.when(generated, F.col(feed.order)))
    first_assigned = F.min(F.when(~generated, F.col(feed.order)))
    is_mixed = first_generated.isNotNull() & first_assigned.isNotNull()
    return feed.rows.groupBy(feed.call).agg(
        F.when(F.min_by(generated, feed.order), GENERATED)
        .otherwise(ASSIGNED)
        .alias("id_policy"),
        F.count_if(generated).alias("generated_rows"),
        F.count_if(~generated).alias("assigned_rows"),
        F.when(is_mixed, F.greatest(first_generated, first_assigned)).alias("fault_id"),
    )


def generate_ids(
    rows: DataFrame,
    id_column: str,
    order_column: str,
    existing_ids: DataFrame,
    get_next_id: Callable[[int], int] = lambda max_id: max_id + 1,
) -> DataFrame:
    """Add unique positive ids, ordered by ``order_column``, that are not in ``existing_ids``.

    ``existing_ids`` must have a single column. New ids start at ``get_next_id`` of the largest
    existing id. If that risks overflow, they fill the gaps instead.
    """
    existing_ids = existing_ids.toDF("id")
    numbered = number_rows(rows, order_column, name=_RANK_COLUMN)
    max_id, existing_count = existing_ids.agg(
        F.greatest(F.max("id"), F.lit(0)), F.count("id")
    ).first()
    # Half of the id space exceeds any table's row count, so the rows need not be counted.
    if max_id <= _MAX_ID // 2:
        offset = F.lit(get_next_id(max_id) - 1).cast("bigint")
        return numbered.withColumn(id_column, offset + F.col(_RANK_COLUMN)).drop(
            _RANK_COLUMN
        )
    candidates = rows.sparkSession.range(1, rows.count() + existing_count + 1)
    unused_ids = number_rows(
        candidates.join(existing_ids.distinct(), "id", "left_anti"),
        "id",
        name=_RANK_COLUMN,
    )
    return numbered.join(
        unused_ids.withColumnRenamed("id", id_column), _RANK_COLUMN
    ).drop(_RANK_COLUMN)
