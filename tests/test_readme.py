"""Tests that the first README example runs as written."""

from __future__ import annotations

import re
from decimal import Decimal
from pathlib import Path

from tests.helpers import rows_of


def test_readme_example_inserts_and_looks_up_products(spark, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    example, *_ = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    rows = [(1, "A-1", Decimal("2.50"), ("Oslo",)), (2, "A-2", Decimal("1.00"), None)]
    schema = (
        "item_id long, sku string, price decimal(19,2), shipping struct<city: string>"
    )
    namespace = {
        "spark": spark,
        "warehouse": tmp_path,
        "items": spark.createDataFrame(rows, schema),
        "keys": spark.createDataFrame([("A-1",), ("A-9",)], "sku string"),
    }
    exec(example, namespace)
    assert rows_of(namespace["found"]) == [("north", "A-1", Decimal("2.50"), "Oslo")]
