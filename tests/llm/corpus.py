"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.llm.texts import WORD_PATTERN

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "a b c\x1cd\x85e",
    "\0 😀 İ ẞ é",
    "12 ?!",
]

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "so", "ve"],
    "bb": ["sch", "ö", "berg", "ung", "heit", "pf", "zw", "ei"],
    "cc": ["да", "не", "ко", "ли", "шу", "ра", "мо", "ть"],
}

# Output and intermediate column names, added as unrelated input columns to test name collisions.
COLLIDING_COLUMNS = """
    a b block bucket carried chars component_id count epoch fingerprint given group_size hash ids
    keep_id kept label lang_pred length license_id mask n_tokens n_words name offset piece rest row
    score scope shard threshold unit weight words""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def in_fold(doc_id: int, num_folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def generate_prose(seed: object, num_words: int, lang: str = "aa") -> str:
    """Generate sentences in a synthetic language in which short words are frequent."""
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )
    return "".join(
        sentence.capitalize() + rng.choice([". ", ".\n"]) for sentence in sentences
    ).strip()


def make_documents_table(texts: Sequence[str | None], **columns: Sequence) -> pa.Table:
    """Build an Arrow table of documents, with IDs starting at 0 unless ``doc_id`` is given."""
    schema = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    nulls = [None] * len(texts)
    column_values = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": nulls,
        "source": nulls,
    } | columns
    return pa.table(
        {name: pa.array(column_values[name], dtype) for name, dtype in schema.items()}
    )


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build a DataFrame from `make_documents_table` and add all `COLLIDING_COLUMNS`."""
    df = spark.createDataFrame(make_documents_table(texts, **columns))
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("unrelated")))


def write_corpus(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
