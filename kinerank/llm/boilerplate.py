"""Remove boilerplate lines repeated across a site's pages, using only built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinerank.functions.evaluation import with_computed_columns
from kinerank.functions.names import unique_column_name
from kinerank.llm.support.columns import WHITE_SPACE, digest, words
from kinerank.operators.skew import skew_safe_join
from kinerank.scratch import materialize_as_parquet

# Page weights are integers so that sums do not depend on aggregation order.
_FULL_VOTE_WEIGHT = 1 << 20
# Pages are sketched by their bottom-k word shingle hashes; near-duplicates share most of them.
_SHINGLE_WORDS = 5
_SAMPLED_SHINGLES = 24
_COPIED_SHARE = 5 / 8


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host from a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def drop_boilerplate(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
    count_copies: bool = True,
) -> DataFrame:
    """Remove lines from ``text`` that occur on more than ``max_ratio`` of the host's pages.

    A line must also occur on at least ``min_pages`` pages, so that small sites keep their content.
    Lines are split on line feeds and trimmed for comparison; blank lines are preserved. Each line
    counts once per page, and boilerplate is removed from all of the host's pages. Adds ``n_lines``
    and ``n_dropped``.

    Every line of a heavily duplicated page looks like boilerplate. With ``count_copies=False``,
    exact and near-duplicates together count as one page, preserving their content for downstream
    deduplication. A page that shares 5/8 of its five-word shingles with ``n`` of its host's pages
    gets weight ``1 / n``. This also applies to pages with that proportion of template text, whose
    lines are removed only if they are also frequent on pages with more content.

    Every input row is treated as a page and returned, including duplicates, and text is never
    truncated. Null text has zero lines and stays null; boilerplate-only pages become empty. Pages
    with a null host are grouped as one site. Lines exactly at ``max_ratio`` are kept. Other columns
    are preserved unless overwritten by an output column. Empty input yields empty output.
    """
    keyed_pages = pages.select(*_key_columns(host))
    occurrences = keyed_pages.select(
        "site", "page", F.posexplode_outer("lines").alias("place", "line")
    )
    weighted_pages = (
        keyed_pages.withColumn("vote", F.lit(_FULL_VOTE_WEIGHT))
        if count_copies
        else _weight_distinct_pages(pages, host)
    )
    boilerplate = materialize_as_parquet(
        _frequent_lines(weighted_pages, max_ratio, min_pages)
    )
    page_col, positions_col, lines_col = (
        unique_column_name(name, pages) for name in ("page", "places", "lines")
    )
    drop_positions = (
        skew_safe_join(occurrences, boilerplate, ["site", "line"])
        .groupBy("page")
        .agg(F.collect_set("place"))
        .toDF(page_col, positions_col)
    )

    joined_df = skew_safe_join(
        pages.withColumn(page_col, digest(host, "text")),
        drop_positions,
        [page_col],
        "left",
    )
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), positions_col
    )
    cleaned_text = F.array_join(
        F.transform(keep_positions, lambda pos: F.col(lines_col)[pos]), "\n"
    )
    output_columns = {
        "text": F.when(F.isnull(positions_col), F.col("text")).otherwise(cleaned_text),
        "n_lines": F.zeroifnull(F.array_size(lines_col)).cast("bigint"),
        "n_dropped": F.zeroifnull(F.array_size(positions_col)).cast("bigint"),
    }
    return (
        with_computed_columns(joined_df, **{lines_col: _split_lines()})
        .withColumns(output_columns)
        .drop(page_col, positions_col, lines_col)
    )


def _key_columns(host: Column | str) -> list[Column]:
    return [
        digest(host).alias("site"),
        digest(host, "text").alias("page"),
        F.transform(_split_lines(), _line_key).alias("lines"),
    ]


def _weight_distinct_pages(pages: DataFrame, host: Column | str) -> DataFrame:
    """Deduplicate pages per host and split one page's weight (``vote``) among near-duplicates."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.array_size("words") - _SHINGLE_WORDS + 1, F.lit(1))
    )
    shingles = F.transform(
        starts, lambda start: F.xxhash64(F.slice("words", start, _SHINGLE_WORDS))
    )
    page_sketches = with_computed_columns(
        pages.select(*_key_columns(host), "text"),
        words=F.transform(words("text"), lambda word: F.xxhash64(word)),
        sample=F.slice(F.sort_array(F.array_distinct(shingles)), 1, _SAMPLED_SHINGLES),
    )
    distinct_pages = materialize_as_parquet(
        page_sketches.drop("text", "words").dropDuplicates(["page"])
    )
    page_shingles = distinct_pages.select(
        "page",
        F.ceil(F.array_size("sample") * _COPIED_SHARE).cast("int").alias("needed"),
        F.explode(
            F.transform("sample", lambda shingle: F.xxhash64("site", shingle))
        ).alias("shingle"),
    )
    shingle_counts = page_shingles.groupBy("shingle").count().filter("count > 1")
    cluster_sizes = (
        skew_safe_join(page_shingles, shingle_counts, ["shingle"])
        .groupBy("page", "needed")
        .agg(
            F.expr(
                "get(sort_array(collect_list(count), false), needed - 1) AS family_size"
            )
        )
    )
    weight = F.expr(f"{_FULL_VOTE_WEIGHT} DIV coalesce(family_size, 1) AS vote")
    return distinct_pages.join(cluster_sizes, "page", "left").select(
        "site", "lines", weight
    )


def _frequent_lines(
    weighted_pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    site_totals = weighted_pages.groupBy("site").agg(F.sum("vote").alias("site_votes"))
    candidate_lines = (
        weighted_pages.select(
            "site", "vote", F.explode(F.array_distinct("lines")).alias("line")
        )
        .filter(F.col("line") != _line_key(F.lit("")))
        .groupBy("site", "line")
        .agg(F.sum("vote").alias("line_votes"))
        .filter(F.col("line_votes") >= min_pages * _FULL_VOTE_WEIGHT)
    )
    ratio = F.col("line_votes") / F.col("site_votes")
    frequent_lines = skew_safe_join(candidate_lines, site_totals, ["site"]).filter(
        ratio > max_ratio
    )
    return frequent_lines.select("site", "line")


def _split_lines() -> Column:
    return F.split("text", "\n")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))
