"""Synthetic documents and brute-force reference helpers shared across tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.made_up import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "12 34 !?",
    "ÉCOLE école İ 𝒳😀 \x00 \x1c   ￿ end",
]

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = (
    """row id node digest host wrapper nearest chances statistics draw rank weight kind
    step vector variant _salt _hash _tasks""".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ta re mi no lu ka so vi de pa"
) -> str:
    """Generate random sentences with twelve words per line."""
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, num_words, 12))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples; trailing fields are optional."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with internal or output names, plus a dotted name and a map."""
    extras = {
        name: lit("mine")
        for name in (*_INTERNAL_COLUMN_NAMES, *output_columns, "odd.name")
    }
    return df.withColumns(extras | {"tags": create_map(lit("a"), lit(1))})


def get_component_min_ids(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the smallest non-null id in each node's connected component. Edges index into `ids`."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min({ids[i] for i in component} - {None}, default=None)
        for component in components
    ]
