"""Small test corpora. All words, addresses and corrupted texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from buyerlens.sources.workspace import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "block blocks claim confidence contaminated content count digest first group held_out host id"
    " key label language layout length n_hit n_tokens node offset payload row score size token"
    " vector verdict votes words"
).split()


def random_text(
    n_words: int, seed: object = 0, syllables: str = "ba de ki lo mu na po ri su te"
) -> str:
    """Generate random text in which word 5-grams rarely repeat."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with new synthetic words."""
    words = text.split()
    for position in positions:
        words[position] = f"new{tag}x{position}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, " oNE\n"),
    (6, "Émile émile İ K ß ΑΣ.Α no\u00a0break \U0001f600 nul\0byte"),
    (7, random_text(30_000, "long")),
    (8, "x" * 20_000),
    *[(9, random_text(40, "repeated"))] * 3,
    (9, random_text(40, "same id")),
    (None, random_text(40, "repeated")),
    (None, random_text(40, "no id")),
    (-(2**63), "it's <|endoftext|> we'll  \n\n end "),
    (2**63 - 1, "?!"),
]


def create_df_with_conflicting_columns(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with operator columns."""
    df = create_local_dataframe(spark, rows, schema).repartition(3)
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, lit("extra")))


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))
