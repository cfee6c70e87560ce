"""Small test corpora. All words, sites and documents are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinerank.llm.support import tiles
from kinerank.tasks import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00",
    "a\xa0b\u2003c",
    "É é 😀 梦 ▁",
    " lead\x0btrail\x0c",
]

# The syllables of three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni ra".split(),
    "lo": "lor mel wen dol hes bry ow eg".split(),
    "zü": "zü pf sch ög äch tz uß ver".split(),
}

# Names that could collide with the operators' intermediate columns.
CLASHING_COLUMNS = (
    "block bucket key keys values result page places lines site line signatures terms tokens size "
    "offset content id group chunk route carried uses cut row_key count draw weight c0 a.b"
).split()


def generate_text(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    """Generate sentences of random words, with a few sentences per line."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, delete or duplicate words in the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"new{rng.randrange(30)}"], [], [words[index]] * 2]
        )
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents, using each text's index as its ``doc_id``."""
    return create_local_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS``, with the column name as its literal value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def preserves_clashing_columns(rows: list) -> bool:
    """Return whether ``rows`` is non-empty and retains the ``with_clashing_columns`` values."""
    return bool(rows) and all(
        row[name] == name for row in rows for name in CLASHING_COLUMNS
    )


def split(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def track_tile_row_counts(monkeypatch) -> list[int]:
    """Return a list that records how many rows each subsequent join sends to its tiles."""
    original_link = tiles.link_in_tiles
    row_counts = []

    def count_and_link(members_df, compare):
        row_counts.append(members_df.select(F.explode("partners")).count())
        return original_link(members_df, compare)

    monkeypatch.setattr(tiles, "link_in_tiles", count_and_link)
    return row_counts


def find_connected_components(adjacency: dict[int, set[int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids
