"""Synthetic data for the corpus tests: prose, low-quality text, toxic text and edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ne su ta ri vo pe dü ñá zo".split()
_STOP_WORDS = "the of and a to in is it".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two  WORDS",
    "É é ß İ 漢字 🙂 x\x1cy\x85z",
    "it's we'll 'RE  \n\n x   \t<|endoftext|> 12345 ...",
    "same line\nsame line\n \n \nsame line\r\n# * $ % & | < >",
    "la " * 300,
    "nul\x00inside",
]

# Column names that the operators also use internally.
COLLIDING_COLUMNS = """
    row row_id row_hash start end length anchor digest spans cut fingerprint leader root node copy
    shard bucket lot pile position earlier count labels features number chunk ids block words
    canonical ruling listed twin query_id _lookup_route __ with.dot
""".split()


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        return rng.choice(_STOP_WORDS) if rng.random() < 0.3 else pseudoword

    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=words)
    return (
        "".join(generate_word() + separator for separator in separators).rstrip(" ,.\n")
        + "."
    )


def junk(seed: int, words: int = 120) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    tokens = prose(seed, words).split()
    if seed % 3 == 0:
        return " | ".join(tokens)
    if seed % 3 == 1:
        return " ".join(f"{token.upper()}!!" for token in tokens)
    return " ".join(token for token in tokens[::12] for _ in range(12))


def generate_toxic_text(seed: int, toxic_terms: Iterable[str], words: int = 120) -> str:
    tokens = prose(seed, words).split(" ")
    rng = random.Random(seed)
    for term in toxic_terms:
        tokens.insert(rng.randrange(len(tokens)), term)
    return " ".join(tokens)


def create_df(
    spark: SparkSession, schema: dict[str, pa.DataType], rows: Iterable[tuple]
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    return spark.createDataFrame(table).coalesce(3)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, {"doc_id": pa.int64(), "text": pa.string()}, rows)


def create_labels_df(
    spark: SparkSession, rows: Iterable[tuple], *label_columns: str
) -> DataFrame:
    return create_df(
        spark, {"doc_id": pa.int64(), **dict.fromkeys(label_columns, pa.int32())}, rows
    )


def generate_edge_case_rows(
    long_text_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (9100, prose(9100, long_text_words)),
        *[(9101, prose(9101))] * 2,
        *[(9102, prose(seed)) for seed in (9102, 9103)],
        (None, prose(9104)),
        (None, None),
        (-7, prose(9105)),
    ]


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def assert_colliding_columns_preserved(
    rows: list[dict], *overwritten_columns: str
) -> None:
    assert rows
    assert all(
        row[name] == name
        for row in rows
        for name in COLLIDING_COLUMNS
        if name not in overwritten_columns
    )
