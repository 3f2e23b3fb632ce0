"""A small synthetic catalog with far more edge cases and invalid values than real data.

Values are sampled from small pools, so nearly every load has key collisions with another. The
pools include the nulls, near-duplicates and boundary values that the jobs must distinguish.
"""

from __future__ import annotations

import itertools
import json
import random
from codecs import BOM_UTF8
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from bulkframe.sources.tables import SCHEMAS, table_path

START = datetime(2025, 3, 20, tzinfo=UTC)
SAMPLE_UUID = "123e4567-e89b-12d3-a456-426614174000"

ROUTES = {
    "ann": "shop",
    "Ann": "SHOP",
    "bob": "shop",
    "": "007",
    "cy": 'a/b="é"',
    "idle": "idle",
}
TEXTS = ["", " ", "\\N", "\\.", "a,b", '"', "x\r\ny", "é", "é", "straße 😀", "plain"]
SKUS = ["", "\\N", "A-1", "a-1", "A-1 ", *(f"S-{number}" for number in range(40))]
PRICES = [Decimal(text) for text in ("12.50", "0.01", "99999999999999999.99", "7.00")]
BLOCK_SIZES = [(0, 1, 1, 1), (7, 90), (4096,)]
MAKERS = {
    "root": None,
    "": "root",
    "kid": "",
    "self": "self",
    "r1": "r2",
    "r2": "r1",
    "tail": "r1",
}
MAKERS |= {"lost": "absent", "d0": "kid"} | {f"d{n + 1}": f"d{n}" for n in range(20)}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table, empty unless its rows are given. Requires an active SparkSession."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, table_path(str(folder), name))
    return str(folder)


class EdgeCaseCatalog(random.Random):
    """Random test data generator with one method per input table."""

    def write(self, folder: Path) -> str:
        return write_tables(folder, **{name: getattr(self, name)() for name in SCHEMAS})

    def rarely(
        self, edge_cases: list, default: object, probability: float = 0.03
    ) -> object:
        return self.choice(edge_cases) if self.random() < probability else default

    def moment(self) -> datetime:
        hours = self.randrange(96)
        micros = self.choice([0, 1, 250_000])
        return START + timedelta(hours=hours, microseconds=micros)

    def ids(self, count: int) -> list[int]:
        candidates = {
            self.randrange(-(2**bits), 2**bits) for bits in [9, 20, 62] * count
        }
        return self.sample(sorted(candidates), count)

    def resent(self, rows: list[dict]) -> list[dict]:
        rows = [row for row in rows for _ in range(self.rarely([2, 3, 5], 1, 0.06))]
        return self.sample(rows, len(rows))

    def call(self) -> dict:
        schema = self.choice(["shop", "SHOP", " shop", "new", "", " \t", None])
        table = self.rarely(["Product", None], "product", 0.3)
        target = {"schema_name": schema, "table_name": table}
        return {
            "customer": self.choice([*list(ROUTES)[:-1], None, None, "ann "]),
            "mapped_schema": self.choice([None, None, "shop", ""]),
            "runtime_target": self.choice([None, target]),
            "submitted_at": START + timedelta(hours=self.randrange(9)),
        }

    def tenant_routes(self) -> list[dict]:
        return [
            {"customer": name, "target_schema": schema}
            for name, schema in ROUTES.items()
        ]

    def makers(self) -> list[dict]:
        return [
            {"maker_id": m, "parent_id": parent, "name": "M"}
            for m, parent in MAKERS.items()
        ]

    def product(self, index: int) -> dict:
        return {
            "id": f"id-{index}",
            "sku": SKUS[index],
            "category": ["kitchen", "tools", "Tools", "😀", "～"][index % 5],
            "name": TEXTS[index % len(TEXTS)],
            "price": PRICES[index % len(PRICES)],
            "status": self.rarely(["DISABLED", "active", None], "ACTIVE", 0.3),
            "created_at": self.rarely([self.moment()], START, 0.2),
        }

    def products(self) -> list[dict]:
        schemas = ("public", "shop", "SHOP", "old")
        sampled = [
            (schema, index) for schema in schemas for index in self.sample(range(12), 7)
        ]
        return [
            self.product(index)
            | {"row_id": row_id, "target_schema": schema, "id": f"id-{index // 2 * 2}"}
            | {
                "priority": self.choice([9, 1, 0, None]),
                "shipping_city": self.choice(["", None]),
            }
            | {"shipping_geo_latitude": self.choice([1.5, None])}
            | {"maker_id": self.choice(["d20", "", "absent", None])}
            for row_id, (schema, index) in zip(self.ids(len(sampled)), sampled)
        ]

    def load_calls(self) -> list[dict]:
        sizes = [None, 1, 1, 2, 2, 3, 0, -(2**31), 2**31 - 1]
        return [
            self.call()
            | {
                "load_id": n,
                "batch_size": self.choice(sizes),
                "rolled_back": n % 4 == 0,
            }
            for n in range(-5, 120)
        ]

    def item(self) -> dict | None:
        item = self.product(self.randrange(len(SKUS)))
        item = {name: self.rarely([None], value, 0.015) for name, value in item.items()}
        address = {
            "city": self.choice(["", None]),
            "geo": self.choice([None, {}, {"latitude": 2.5}]),
        }
        item |= {
            "id": self.rarely(["id-0", "shared"], item["id"], 0.06),
            "price": self.rarely([Decimal(0), Decimal("-0.50")], item["price"]),
            "priority": self.choice(["LOW", "HIGH", "HIGH ", None]),
            "shipping": self.choice([None, address]),
            "maker": self.rarely(
                [{"id": "absent"}], self.choice([None, {}, {"id": ""}])
            ),
            "depot": self.choice(
                [None, {}, {"id": {"region": "n"}}, {"id": {"local_no": 0}}]
            ),
            "tags": self.choice([None, [], [None], ["a", None, "", "a"]]),
            "note": self.choice([None, *TEXTS]),
        }
        return self.rarely([None, None, {}], item)

    def product_feed(self) -> list[dict]:
        rows = [
            {"item_id": n, "load_id": self.rarely([3], self.randrange(125), 0.15)}
            | {"sent_at": self.moment(), "product": self.item()}
            for n in self.ids(350)
        ]
        return self.resent(rows)

    def inspection_feed(self) -> list[dict]:
        floats = [
            float("nan"),
            float("inf"),
            float("-inf"),
            -0.0,
            1e-3,
            9.99e-4,
            1e7,
            3e38,
        ]
        pools = {
            "remark": TEXTS,
            "grade": ["A", "😀", "", "é", ",", "\n"],
            "bay": [-128, 127],
            "lane": [-32768, 0],
            "units": [-(2**31), 5],
            "meter": [-(2**63), 2**63 - 1],
            "trace_no": ["9" * 45, "+007", "-0", "", "1\n", "-", "٣"],
            "fee": [Decimal("-0.0001"), Decimal("99999999.9999")],
            "mass": [Decimal(0), Decimal("1E-20"), Decimal("-999999999999999999.5")],
            "humidity": floats,
            "reading": [*floats, 5e-324, -9.5e100],
            "passed": [True, False],
            "device": [SAMPLE_UUID, SAMPLE_UUID.upper(), SAMPLE_UUID + "\n", ""],
            "stage": ["READY", "DONE", "done", "DONE "],
            "signature": [b"", b"\x00\xff", b'"\n' * 40],
            "due_date": [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)],
            "shift_nanos": [0, 10**10, 86_399_999_999_999, 86_400 * 10**9, -1],
            "local_at": [datetime(2025, 3, 9, 2, 30), datetime(1, 1, 1, 0, 0, 0, 10)],
            "checked_at": [START, datetime(1969, 12, 31, 23, 59, 59, 999_000, UTC)],
            "offset_seconds": [0, 1, -19_800, 64_800, -64_801, -(2**31)],
        }
        id_pools = [[None, 0], [1, 2, 4, -3, 2**63 - 1], [None, 0, 3]]
        return [
            {name: self.choice([None, *pool]) for name, pool in pools.items()}
            | {"record_id": n, "upload_id": n % 12, "id": self.choice(id_pools[n % 3])}
            for n in self.ids(150)
        ]

    def lookup_calls(self) -> list[dict]:
        return [self.call() | {"lookup_id": lookup_id} for lookup_id in range(-5, 60)]

    def key(self) -> dict:
        product = self.product(self.randrange(15))
        prices = ["12.5", "+012.50", "12.495", "12.494999", ".01", "7", "1e1", "0.005"]
        key = {
            name: self.rarely([None, "x"], product[name])
            for name in ("sku", "category", "name")
        }
        key["price_text"] = self.rarely(prices, "12.50", 0.4)
        return key | {
            "maker_id": self.rarely([None, "absent"], self.choice(list(MAKERS)))
        }

    def lookup_keys(self) -> list[dict]:
        rows = [
            self.key()
            | {"key_id": n, "lookup_id": self.randrange(65), "sent_at": self.moment()}
            for n in self.ids(300)
        ]
        return self.resent(rows)

    def ledger_record(self) -> str:
        pools = [
            (SAMPLE_UUID, [SAMPLE_UUID.upper(), f'"{SAMPLE_UUID}"', "\\N"]),
            ("", ["😀" * 32, "x" * 33, '"\\N"']),
            ('"a,""b""\r\n"', ["y" * 161, "\\N", 'stray"quote', "bare\rreturn"]),
            ("-0.50", ["1.5", "9" * 17 + ".99", "9" * 18 + ".00"]),
            ("true", ["false", "TRUE", "a,b"]),
            ("2024-02-29", ["2025-02-29", "0001-01-01", "2025-1-1"]),
            ("2025-03-09T02:30:00.5Z", ["2025-03-09T24:00:00Z", "2025-03-09T02:30:00"]),
            ("\\N", ["", "z" * 81, " "]),
        ]
        return ",".join(
            self.rarely(edge_cases, default, 0.07) for default, edge_cases in pools
        )

    def copy_files(self) -> list[dict]:
        files = []
        for file_id in self.ids(120):
            records = [self.ledger_record() for _ in range(self.randrange(4))]
            ending = self.rarely(["", "\n\n", '\n"cut'], "\n" if records else "", 0.15)
            declared = self.rarely([0, 9], len(records), 0.08)
            metadata = {
                "file_id": file_id,
                "written_at": self.moment(),
                "declared_rows": declared,
            }
            files.append(metadata | {"content": "\n".join(records) + ending})
        return self.resent(files)

    def operation_events(self) -> list[dict]:
        sql_states = [None, "", "23505", "08006", "25P02", "25p02", "42P01", "3F000"]
        rows = [
            {"event_id": n, "finished_at": self.moment(), "received_at": START}
            | {"operation": self.rarely(["Insert"], self.choice(["insert", "lookup"]))}
            | {"error_class": self.rarely(["", "Boom"], None, 0.3)}
            | {"sql_state": self.choice(sql_states)}
            | {
                "duration_us": self.randrange(10**6),
                "row_count": self.choice([None, 0, 5, 900]),
            }
            | {"batches": self.choice([None, 1, 2**31 - 1])}
            for n in self.ids(300)
        ]
        rows[0] |= {"operation": "doomed", "error_class": "Boom"}
        rows[1] |= {"finished_at": datetime(1969, 12, 31, 23, 30, tzinfo=UTC)}
        return self.resent(rows)

    def bench_result(self) -> dict:
        class_name = self.choice(["a.JpaInsert", "Lookup", "a.b.Names"])
        method = self.choice(
            ["defaultTarget", "other", "lowLevelDefaultTarget", "lowLevelOther"]
        )
        params = [
            None,
            {"size": "10", "batchSize": "x"},
            {"size": "1.5"},
            {"cardinality": "10"},
        ]
        metric = {
            "score": self.rarely(
                ["1.5", "NaN", None], self.choice([0, 2, 1.25e-7]), 0.01
            )
        }
        metric |= {"scoreError": self.choice(["NaN", 0.5, None]), "scoreUnit": "ms/op"}
        return {
            "benchmark": self.rarely(["undotted", 1.5], f"{class_name}.{method}", 0.01),
            "params": self.choice(params),
            "primaryMetric": metric,
            "secondaryMetrics": self.choice(
                [None, {}, {"gc.alloc.rate.norm": {"score": 8}}]
            ),
        }

    def bench_files(self) -> list[dict]:
        texts = [
            json.dumps([self.bench_result() for _ in range(16)], indent=1)
            for _ in range(24)
        ]
        result = json.dumps({"benchmark": "a.b", "primaryMetric": {"score": 1}})
        texts += [
            "[]",
            "",
            "[null]",
            result,
            f"[{result}] x",
            f"[{result}",
            f"[{result}, 1]",
        ]
        profiles = ["multi-schema-smoke", "multi-schema-baseline", "smoke"]
        return [
            {"file_id": n, "file_name": "f", "finished_at": START}
            | {"profile": self.choice(profiles), "content": text}
            for n, text in enumerate(texts)
        ]

    def bench_results(self) -> list[dict]:
        contenders = [
            "publicCopy",
            "directCopy",
            "metricsOn",
            "metricsOff",
            "PublicCopy",
        ]
        return [
            {
                "result_id": n,
                "campaign_id": n % 5,
                "run_no": self.choice([1, 1, 2, 2, 3]),
            }
            | {"suite": self.choice("ab"), "contender": self.choice(contenders)}
            | {"input_size": self.choice([None, 9, 1000, 2**62])}
            | {"batch_size": self.choice([None, None, None, 100, 1000])}
            | {
                "ms_per_op": Decimal(
                    self.choice(["0", "0.1", "0.1", "0.2", "0.3", "7.0001"])
                )
            }
            | {"bytes_per_op": self.choice([None, 0, 64])}
            for n in range(900)
        ]

    def copy_dump_blocks(self) -> list[dict]:
        rng = random.Random(0)
        embedded_csv = f"{SAMPLE_UUID},a,b,c,1.00,d\n" * 5
        texts = ["", "é😀", '""', '"\\N"', '"a"",\r\n""b"', f'"{embedded_csv}"']
        records = [
            f"{SAMPLE_UUID},{rng.choice(texts)},c,{text},-0.50,\\N\n" for text in texts
        ]
        valid = "".join(records).encode()
        dumps = [
            valid,
            valid[:-1],
            b"",
            b"\n",
            valid + b"\n",
            valid[:-30],
            BOM_UTF8 + valid,
        ]
        bad_fields = (
            b',a"b,',
            b',a"b",',
            b',"a"b,',
            b",\r,",
            b",\xc3,",
            b",\\N,",
            b",",
            b',"\xff",',
        )
        dumps += [
            valid + valid.replace(b",c,", bad_field, 1) for bad_field in bad_fields
        ]
        dumps.append(valid.replace(b"-0.50", b"0.5"))

        rows = []
        for dump_id, (sizes, dump) in enumerate(itertools.product(BLOCK_SIZES, dumps)):
            while not rows or rows[-1]["dump_id"] != dump_id or dump:
                size = rng.choice(sizes)
                block_id = len(rows) * 1000 + rng.randrange(1000) - 10**6
                rows.append(
                    {"block_id": block_id, "dump_id": dump_id, "content": dump[:size]}
                )
                dump = dump[size:]
        return rng.sample(rows + rows[::9], len(rows + rows[::9]))

    def documents(self) -> list[dict]:
        texts = [None, *TEXTS, 'line "one"\n\n' * 3000]
        return [{"doc_id": n, "text": text, "lang": ""} for n, text in enumerate(texts)]

    def orders(self) -> list[dict]:
        priorities = ["1-URGENT", "1-URGENT", "1-urgent", None]
        return [
            {"o_orderkey": n, "o_orderpriority": value}
            for n, value in enumerate(priorities)
        ]

    def lineitem(self) -> list[dict]:
        return [{"l_orderkey": n, "l_linenumber": 1} for n in (1, 1, 1, 2, 3, 9)]
