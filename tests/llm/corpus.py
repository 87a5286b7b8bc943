"""Synthetic documents for testing the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "ka ki ko ta ti to ra ri ro na ni no".split(),
    "south": "blu bre gle fle mue vue zel pel dul sem".split(),
    "east": "жа ду ми ло це шу бы фе".split(),
}

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "two words",
    "12 345 !?",
    "a b   c\x00d",
    "漢字とかな 😀",
    "x" * 70_000,
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "id",
    "block",
    "rank",
    "size",
    "key",
    "row",
    "pattern",
    "label",
    "count",
    "_text",
    "_1",
    "a.b",
]


def prose(seed: int, words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in COLLIDING_COLUMNS])


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    assert {tuple(row[name] for name in COLLIDING_COLUMNS) for row in df.collect()} == {
        tuple(COLLIDING_COLUMNS)
    }


def ascii_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
