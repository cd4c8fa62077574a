"""Small test corpora. All text, including the insults and corrupted copies, is synthetic."""

import random
import re
import string
from collections import Counter

SYLLABLES = [onset + vowel for onset in "bdfgklmnprstvz" for vowel in "aeiouéü"]
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "place",
    "finding",
    "score",
    "kept",
    "node",
    "_salt",
    "count",
    "pos",
    "col",
    "label",
    "a.b",
]
CONFLICTING_COLUMNS += [
    "_key",
    "_key_",
    "_FLAG",
    "_bits",
    "_finding",
    "_results",
    "_score",
]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def mutate_text(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2)
        ).split() or ["x"]
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP))


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_connected_components(sets: list[set], threshold_percent: int) -> list[int]:
    """Label each set with the lowest index in its connected component, using all-pairs Jaccard similarity."""
    labels = list(range(len(sets)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            if left and 100 * len(left & right) >= threshold_percent * len(
                left | right
            ):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    duplicate_text = generate_text(rng, 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, generate_text(rng, 20)),
        (9005, generate_text(rng, 21)),
        (None, generate_text(rng, 22)),
        (None, None),
        (-7, "İß \x00 😀 日本語 é"),
        (9006, "\n".join(generate_text(rng, 15) for _ in range(4000))),
    ]


def make_df(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def bag(rows) -> Counter:
    return Counter(map(tuple, rows))
