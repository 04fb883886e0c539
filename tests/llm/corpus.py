"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.tables import SCHEMAS
from pagetide.sources.tables import table_path
from tests.support import create_arrow_table, create_dataframe, get_physical_plan

SYLLABLES = "ka lo mi ré su ta ven or ul ñe bra".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_vocabulary(seed: int, word_count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(word_count)
    ]


def make_prose(seed: int, word_count: int = 120) -> str:
    """Generate ``word_count`` words of clean text, with ten words per sentence and two sentences per line."""
    words = make_vocabulary(seed, word_count)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, word_count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 2]) for i in range(0, len(sentences), 2)
    )


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return edge-case (doc_id, text) pairs that every operator must handle."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\v\f\r"),
        (-4, "a b c\x85d \x00 😀 İ K\r\n\n"),
        (-5, make_prose(5, 30_000)),
        (-6, make_prose(6)),
        (-6, make_prose(6)),
        (-6, make_prose(7)),
        (None, make_prose(8)),
        (None, None),
        (2**63 - 1, make_prose(9)),
        (-(2**63), "x" * 20_000),
    ]


def document_rows(texts: Iterable[tuple]) -> list[tuple]:
    """Build ``documents`` rows from (doc_id, text) or (doc_id, text, source) tuples."""
    return [
        (doc_id, text, None, next(iter(source), None), len(text or ""))
        for doc_id, text, *source in texts
    ]


def documents(spark: SparkSession, texts: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, document_rows(texts), SCHEMAS["documents"])


def write_corpus(
    data_dir: Path, texts: Iterable[tuple] = (), **tables: Iterable[tuple]
) -> str:
    """Write all text tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    tables["documents"] = document_rows(texts)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a string column for each space-separated name, plus one whose name requires quoting."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*column_names.split(), "odd.name"]}
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))
