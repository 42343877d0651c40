"""Small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "tab\tand\vvertical\ftab\r\nends ",
    "no break   wide　 space\u0085 next\x1c \x1f  line᠎  end",
    "Straße İstanbul ǅ ΣΟΦΟΣ é 日本語のテキスト 🙂👩‍👩‍👧",
    "nul\x00inside ﻿mark <|endoftext|> it's we'll DON'T '",
]
# Column names that the operators also use, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *"_0 _1 block class_id digest ids item_id Kept key label licenses line lines n_removed N_WORDS others".split(),
    *"row shard site size slot spans start title version a.b`c".split(),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "vas",
        "né",
        "or",
        "ble",
        "sti",
        "an",
        "ör",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_sentence(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words)).capitalize() + "."


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with `num_edits` random insertions, deletions or substitutions."""
    words = list(words)
    for i in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[position : position + num_removed] = [
            f"edit{i}x{rng.randrange(10**6)}"
        ] * num_added
    return words


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a hash-partitioned DataFrame with each text's index as its `doc_id`. Row order is not guaranteed."""
    texts = list(texts)
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(partitions, "doc_id")


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def read_sample_rows(data_dir, table_name: str = "documents") -> list[dict]:
    rows = pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()
    return sorted(rows, key=lambda row: next(iter(row.values())))
