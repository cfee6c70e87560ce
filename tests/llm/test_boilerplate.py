"""Test line deduplication against hand-computed examples and a plain-Python reference."""

import random
from collections import Counter

import pytest

from kinerank.llm.boilerplate import drop_boilerplate, extract_host
from kinerank.tasks import create_local_dataframe
from tests.helpers import collect_sorted_tuples
from tests.llm import corpus


def test_drops_lines_only_from_hosts_where_they_are_frequent(spark):
    cases = {
        "http://a.example/1": ("menu\none\n\nhalf\n menu\r", "one\n\nhalf"),
        "https://A.example/2": ("two\n\nhalf\nmenu", "two\n\nhalf"),
        "http://a.example:80/3": ("menu\n\nrare\nrare\nrare", "\nrare\nrare\nrare"),
        "http://a.example/4": (None, None),
        "http://b.example/1": ("menu\nMenu", "menu\nMenu"),
        "http://b.example/2": ("", ""),
        "no address": ("footer", ""),
        None: ("footer\nown", "own"),
    }
    rows = [(url, text) for url, (text, _) in cases.items()]
    pages_df = create_local_dataframe(spark, rows, "url string, text string")
    cleaned_rows = drop_boilerplate(
        pages_df, extract_host("url"), max_ratio=0.5, min_pages=2
    ).collect()
    assert {row.url: row.text for row in cleaned_rows} == {
        url: text for url, (_, text) in cases.items()
    }
    line_counts = {row.url: (row.n_lines, row.n_dropped) for row in cleaned_rows}
    assert (line_counts["http://a.example/1"], line_counts["http://a.example/4"]) == (
        (5, 2),
        (0, 0),
    )


def test_counts_duplicate_rows_as_pages_and_skips_small_sites(spark):
    rows = [(1, "same", None, "copied")] * 3 + [(2, "same", None, "small")] * 2
    pages_df = corpus.with_clashing_columns(
        create_local_dataframe(spark, rows, corpus.DOCUMENTS_SCHEMA)
    )
    cleaned_rows = drop_boilerplate(pages_df).collect()
    text_counts = Counter((row.source, row.text) for row in cleaned_rows)
    assert text_counts == {("copied", ""): 3, ("small", "same"): 2}
    assert corpus.preserves_clashing_columns(cleaned_rows)


def test_counting_duplicates_once_drops_only_lines_shared_with_other_pages(spark):
    texts = ["menu\nstory"] * 20 + ["menu\none", "menu\ntwo", None, None]
    rows = [(doc_id, text, None, "site") for doc_id, text in enumerate(texts)]
    pages_df = create_local_dataframe(spark, rows, corpus.DOCUMENTS_SCHEMA)
    cleaned_rows = drop_boilerplate(
        pages_df, max_ratio=0.5, count_copies=False
    ).collect()
    assert Counter(row.text for row in cleaned_rows) == {
        "story": 20,
        "one": 1,
        "two": 1,
        None: 2,
    }


def test_drops_boilerplate_from_very_long_pages(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(50_000))
    rows = [(n, f"{boilerplate}\nown {n}", None, "site") for n in range(3)]
    cleaned_df = drop_boilerplate(
        create_local_dataframe(spark, rows, corpus.DOCUMENTS_SCHEMA)
    )
    assert collect_sorted_tuples(cleaned_df, "text", "n_dropped") == [
        (f"own {n}", 50_000) for n in range(3)
    ]


def test_retained_lines_match_brute_force(spark):
    rng = random.Random(0)
    lines = [
        "",
        " ",
        *(f"{indent}line {n}" for n in range(40) for indent in ("", "\t")),
    ]
    texts = [
        "\n".join(rng.choices(lines, range(len(lines), 0, -1), k=5)) for _ in range(400)
    ]
    pages = [(text, rng.choice(["a", "a", "b", None])) for text in texts]
    pages_per_host = Counter(host for _, host in pages)
    doc_frequencies = Counter(
        (host, line)
        for text, host in pages
        for line in set(map(str.strip, text.split("\n")))
        if line
    )

    def clean_text(text, host):
        line_counts = (
            (line, doc_frequencies[host, line.strip()]) for line in text.split("\n")
        )
        return "\n".join(
            line for line, n in line_counts if n < 12 or n / pages_per_host[host] <= 0.1
        )

    rows = [(doc_id, text, None, host) for doc_id, (text, host) in enumerate(pages)]
    cleaned_df = drop_boilerplate(
        create_local_dataframe(spark, rows, corpus.DOCUMENTS_SCHEMA), "source", 0.1, 12
    )
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (n, clean_text(*page)) for n, page in enumerate(pages)
    ]


@pytest.mark.parametrize("n_edits", [0, 1, 3])
def test_drops_only_boilerplate_when_a_third_of_pages_are_near_duplicates(
    spark, n_edits
):
    rng = random.Random(1)
    original = corpus.generate_text(rng, 150)
    texts = [
        f"{corpus.apply_random_edits(rng, original, n_edits)}\nviewed {n} times"
        for n in range(300)
    ]
    texts += [
        " ".join(corpus.split(corpus.generate_text(rng, 100))) for _ in range(600)
    ]
    rows = [
        (n, f"home about contact\n{text}", None, "site") for n, text in enumerate(texts)
    ]
    cleaned_df = drop_boilerplate(
        create_local_dataframe(spark, rows, corpus.DOCUMENTS_SCHEMA), count_copies=False
    )
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == list(enumerate(texts))
