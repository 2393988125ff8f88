"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

# Intermediate and output column names that may collide with a caller's input columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "rank",
    "words",
    "leaf",
    "copy",
    "shape",
    "_route",
    "a.b",
    "score",
)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def runs(words: Sequence[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


class TextGenerator(random.Random):
    """Generate random words with a low collision probability."""

    def words(self, count: int) -> list[str]:
        letters = "abcdefghiéö語"
        return [
            "".join(self.choices(letters, k=self.randint(4, 12))) for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.text(1)
        return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty and very long texts, a null id, a duplicate row and an id with two texts."""
    generator = TextGenerator(99)
    duplicate_row = (-7, generator.text(60))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\v\f"),
        (-4, generator.text(20_000)),
        (-5, "x" * 70_000),
        (-6, "İSTANBUL ß \x00 a\u00a0b 😀 \u2028 1,5"),
        duplicate_row,
        duplicate_row,
        (-8, generator.text(60)),
        (-8, generator.text(61)),
        (None, generator.text(62)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with `doc_id`, `text`, any `extra_schema` columns and `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        make_df(spark, f"doc_id bigint, text string{extra_schema}", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def assert_same_multiset(actual: Iterable, expected: Iterable) -> None:
    """Assert that both inputs contain the same tuples with the same counts, ignoring order."""
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
