"""Synthetic test documents, covering both typical text and edge cases."""

import base64
import os
from pathlib import Path
from random import Random

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silthouse.llm.chunks import SPLIT_PATTERN
from tests.support import create_df

SYLLABLES = "ba ce di fo gu ha je ki lo mü né pa ro su ti".split()

# Column names the operators use internally, plus two that need quoting.
CLASHING_COLUMNS = (
    *(
        "size",
        "count",
        "key",
        "id",
        "row",
        "node",
        "doc",
        "variant",
        "start",
        "end",
        "starts",
    ),
    *(
        "digest",
        "payload",
        "shard",
        "ids",
        "terms",
        "label",
        "quality",
        "repeats",
        "found",
    ),
    *("a.b", "with space"),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One  TWO\tthree",
    "\ufeffa mark first, \0 a zero and 🎵 beyond the plane",
    "no\xa0break \u2003 \n em\u3000 \x85 \x1f ends in space  ",
    "it's 12'000 they'll <|endoftext|> l'été, é à ß",
    "漢字だけの長い行" * 40,
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words. Different seeds produce texts with little overlap."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def create_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_df(spark, "doc_id LONG, text STRING", *rows), partitions
    )


def with_clashing_columns(df: DataFrame, partitions: int = 3) -> DataFrame:
    return df.repartition(partitions).withColumns(
        {n: F.lit(n) for n in CLASHING_COLUMNS}
    )


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, get_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
