"""Small test corpora. All text here is synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "text_hash",
    "score",
    "kept",
    "size",
    "key",
    "copies",
    "content",
    "words",
    "start",
    "digest",
    "part",
    "position",
    "weight",
    "epoch",
    "_word",
    "_bits",
    "_slice",
    "_other_doc_id",
    "dotted.name",
)

_SYLLABLES = (
    "an",
    "be",
    "ció",
    "do",
    "er",
    "fu",
    "gä",
    "hi",
    "ko",
    "lu",
    "mé",
    "no",
    "ra",
    "st",
)


def generate_text(seed: object, words: int) -> str:
    """Generate the given number of synthetic words deterministically from ``seed``."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())


def make_shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    """Return all shingles of ``width`` words. Shorter, non-empty input yields a single shingle."""
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, non-ASCII and very long texts.

    Also covers null, negative and duplicate ids, and fully duplicated rows.
    """
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "İstanbul ΣΊΣΥΦΟΣ 漢字 é \U0001f600 \x00 \x1c it's <|endoftext|> 12"),
        (9005, generate_text("long", 30_000)),
        (9006, "x" * 70_000),
        (-7, generate_text("negative", 90)),
        (2**62, generate_text("large", 90)),
        (None, generate_text("nameless", 90)),
        (None, None),
        (9007, generate_text("repeated", 90)),
        (9007, generate_text("repeated", 90)),
        (9008, generate_text("one text", 90)),
        (9008, generate_text("another text", 90)),
    ]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal columns."""
    return create_df(spark, rows, schema).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without using Spark."""
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
