"""Synthetic test data and reference implementations for verifying the operators."""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from oddsmith.execution import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "é" * 70,
    "a b \U0001f600 \x00",
    "\n\n",
    "1 2 3",
]


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return create_local_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as tuples, or as scalars for a single column, sorted by the first column of ``df``."""
    sorted_rows = sorted(df.collect(), key=lambda row: row[0])
    return [
        tuple(row[name] for name in columns) if len(columns) > 1 else row[columns[0]]
        for row in sorted_rows
    ]


def make_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), count):
        words[position] = make_random_text(rng, 1)
    return " ".join(words)


def apply_random_edits(
    rng: random.Random, text: str, count: int, alphabet: str = "xyz"
) -> str:
    for _ in range(count):
        position = rng.randint(0, len(text))
        inserted, n_deleted = rng.choice(
            [(rng.choice(alphabet), 0), (rng.choice(alphabet), 1), ("", 1)]
        )
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance from ``pattern`` to ``text``, or to its closest substring if ``anywhere``."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def find_connected_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in combinations(range(n_nodes), 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def find_contiguous_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(i for i in positions if i - 1 not in positions)
    return list(zip(starts, sorted(i + 1 for i in positions if i + 1 not in positions)))
