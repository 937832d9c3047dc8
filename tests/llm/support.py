"""Helpers for building small test corpora. All texts are synthetic, generated from random syllables."""

import re
from collections.abc import Hashable, Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [None, "", " \t\n\x0b\x0c\r", "one", "\n\nÜber  𝒳 b c\x00d \n"]

_SYLLABLES = (
    "an",
    "be",
    "ci",
    "do",
    "er",
    "fü",
    "ga",
    "hi",
    "lé",
    "mo",
    "nu",
    "or",
    "pa",
    "st",
    "th",
    "ña",
)


def split_words(text: str | None) -> list[str]:
    """Split `text` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, line_words: int = 25) -> str:
    """Generate random text that shares no passage with text from another seed."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = (
        "." + "\n" if n % line_words == 0 else rng.choice([" "] * 9 + [", "])
        for n in range(1, n_words + 1)
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(32):x}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None | dict]) -> DataFrame:
    """Build a `documents` DataFrame from texts or partial rows, with default IDs starting at 0."""
    rows = (text if isinstance(text, dict) else {"text": text} for text in texts)
    return make_dataframe(
        spark,
        (
            {"doc_id": doc_id, "lang": "en", "source": "a"} | row
            for doc_id, row in enumerate(rows)
        ),
        DOCUMENTS_SCHEMA,
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
