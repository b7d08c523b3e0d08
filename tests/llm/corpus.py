"""Build small corpora. All texts here, including the malformed ones, are synthetic test data."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.session import create_local_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "one",
    "  Two  spaces,\ttabs\r\nand   line ends \n\n",
    "no break space \u0085 and \x1f \x00 controls",
    "ÉCOLE école Straße İstanbul ΟΔΟΣ é ́x J̌",
    "漢字かな 😀🧑‍🔬 \U0010fffd � ﻿",
    "▁marked▁▁ <s> </s> <unk> <0x41> <|endoftext|> a<|endoftext|>b",
    "it's ^ 12345 -- #*$%&|<> they'll x^2 ^",
    " " * 40 + "indented" + " " * 35,
    "a" * 300,
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWER))


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ka lo mi nu pe ra si to vu wy ban dor",
) -> str:
    """Generate random text with about ten words per line."""
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice("         \n") for word in words).strip()


def documents(
    spark: SparkSession, texts: Sequence[str | None], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of the texts with sequential `doc_id` values starting at 0."""
    return create_local_dataframe(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(n_partitions, "doc_id")


def with_conflicting_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with output or temporary columns, plus one whose name needs quoting."""
    return docs.withColumns(
        {name: lit("theirs") for name in (*column_names, "_fields", "odd.name")}
    )


def collect_by_doc_id(df: DataFrame, *column_names: str) -> list:
    """Collect rows sorted by `doc_id`, as scalars for one column or as tuples for several."""
    sorted_rows = sorted(
        df.select("doc_id", *column_names).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(column_names) == 1 else tuple(row[1:]) for row in sorted_rows]
