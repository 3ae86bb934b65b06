"""Small test corpora and helpers. All texts, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from musterbook.operators.rows import create_small_df

TEXTS_SCHEMA = "doc_id long, text string"

# Syllables of three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta to mi na shi ro".split(),
    "ol": "ol ber und zw ach ei pf ün sch".split(),
    "ру": "ра ко ли ст во ны ть ще жу".split(),
}

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c",
        "a",
        "a ",
        " a",
        "two  spaces   three",
        "end" + " " * 40,
    ),
    *(
        "line\nbreak \n\n next",
        "tab\tand\x0bform\x0cfeed",
        "no\xa0break\u2003em\x85next\x1cfile",
    ),
    *(
        "▁mark ▁▁twice▁",
        "<s> </s> <unk> <|endoftext|> <|ENDOFTEXT|>",
        "it's 'S don 't",
        "\0nul",
    ),
    *(
        "Zoë ZOË Zoe\u0308 \u0308 İ ΟΔΟΣ",
        "日本語のテキスト 🦊🦊",
        "12345 6.7 !?",
        "\ufffd\ufeff",
    ),
    *("x" * 30_000, "many words " * 30_000),
]


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    words = split_words((text or "").translate(lowercase_table))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def create_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_small_df(spark, enumerate(texts), TEXTS_SCHEMA)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add map columns, which Spark can neither hash nor sort, under the given names."""
    return df.withColumns(dict.fromkeys((*names, "a.b`c"), create_map(lit(1), lit(2))))


def read_column(data_dir: str, table: str, column: str) -> list:
    return pq.read_table(Path(data_dir, f"{table}.parquet"))[column].to_pylist()
