"""Mix sources by target weight into shuffled shards of fixed-length token blocks.

1. Concatenate each source's documents in pseudorandom order and split them into blocks.
2. For each output shard, sample the number of blocks per source from a multinomial. Probabilities
   are proportional to each source's remaining quota, so the totals are exact.
3. Map each source's n-th draw through a pseudorandom permutation of its block indices, with a new
   permutation per epoch. Blocks are therefore sampled without replacement within an epoch.
4. Join the slots to the blocks by index.

Only counts and offsets are shuffled until the blocks, usage or texts are requested.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinerank.functions.evaluation import with_computed_columns
from kinerank.functions.names import unique_column_name
from kinerank.llm.support import arrays
from kinerank.llm.support.columns import WHITE_SPACE_PATTERN, WORD_PATTERN, digest
from kinerank.operators.ordering import with_running_sums
from kinerank.operators.skew import skew_safe_join
from kinerank.scratch import materialize_as_parquet
from kinerank.tasks import spread

# Consecutive shards sampled by one task, from its proportional share of every source's quota.
SHARDS_PER_RUN = 64

_FEISTEL_ROUNDS = 6
_STRICT_JSON_OPTIONS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}


def words_with_whitespace(text: Column | str = "text") -> Column:
    """Split text into words, keeping whitespace so that concatenating them restores the text."""
    return F.regexp_extract_all(
        text,
        F.lit(f"(?:^{WHITE_SPACE_PATTERN})?{WORD_PATTERN}(?:{WHITE_SPACE_PATTERN})?"),
        0,
    )


@dataclass(frozen=True)
class Mixture:
    """A sampled data mixture. ``slots`` maps each position in each shard to a source block."""

    documents: DataFrame
    tokens: Column
    sources: DataFrame
    packed: DataFrame
    slots: DataFrame
    block_tokens: int

    def segments(self) -> DataFrame:
        """Return each document's token range (``start``, ``length``) per ``shard`` and ``slot``."""
        block_size = self.block_tokens
        block_index = F.expr(
            f"explode(sequence(offset DIV {block_size}, (offset + size - 1) DIV {block_size}))"
        )
        start = F.greatest("offset", F.col("block") * block_size)
        end = F.least(
            F.col("offset") + F.col("size"),
            F.col("block") * block_size + F.col("n_tokens"),
        )
        # Force a sort-merge join: Spark estimates the size of the slots from the few rows that
        # generate them, and would otherwise broadcast them.
        return (
            self.packed.filter("size > 0")
            .withColumn("block", block_index)
            .join(self.slots.hint("merge"), ["source_key", "block"])
            .withColumns({"start": start - F.col("offset"), "length": end - start})
            .filter("length > 0")
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size`` and tokens ``taken``, and its source's size and ``target``.

        ``taken`` counts the row's tokens in the filled blocks, so this costs as much as ``blocks``.
        """
        join_keys = ["offset", "row_key"]
        pieces = self._filled_slots().select(F.inline("pieces"))
        token_counts = pieces.groupBy(*join_keys).agg(
            F.sum(F.array_size("tokens")).alias("taken")
        )
        joined = skew_safe_join(
            self.packed.join(token_counts, join_keys, "left"),
            self.sources,
            ["source_key"],
        )
        columns = ("doc_id", "size", "source_size", "target", "taken", "source")
        return joined.fillna(0, "taken").select(*columns)

    def blocks(self, pad: object = None) -> DataFrame:
        """Return the training data: ``shard``, ``slot``, ``source``, ``tokens`` and ``doc_ids``.

        If a ``pad`` token is given, partial blocks at the end of a source's epochs are padded.
        """
        tokens = F.flatten("pieces.tokens")
        if pad is not None:
            padding = F.array_repeat(
                F.lit(pad), self.block_tokens - F.array_size(tokens)
            )
            tokens = F.concat(tokens, padding)
        columns = {"tokens": tokens, "doc_ids": F.col("pieces.doc_id")}
        return self._filled_slots().withColumns(columns).drop("pieces")

    def texts(self) -> DataFrame:
        """Return each input row once per epoch that samples it, keeping only the sampled text.

        Requires tokens that concatenate to the original text, as with ``words_with_whitespace``.
        """
        key_col, ranges_col, tokens_col = (
            unique_column_name(name, self.documents) for name in ("key", "uses", "cut")
        )
        partial_ranges_sql = "IF(sum(length) < max(size), sort_array(collect_list((start, length))), NULL)"
        epoch_ranges = (
            self.segments()
            .groupBy(F.col("row_key").alias(key_col), "offset", "epoch")
            .agg(F.expr(partial_ranges_sql).alias(ranges_col))
            .select(key_col, ranges_col)
        )
        sampled = (
            self.documents.withColumn(key_col, _row_key())
            .dropDuplicates([key_col])
            .join(epoch_ranges, key_col)
        )
        tokenized = with_computed_columns(
            sampled, **{tokens_col: F.when(F.isnotnull(ranges_col), self.tokens)}
        )
        slices_sql = f"transform({ranges_col}, r -> slice({tokens_col}, int(r.start) + 1, int(r.length)))"
        text = F.coalesce(F.array_join(F.flatten(F.expr(slices_sql)), ""), "text")
        return tokenized.withColumn("text", text).drop(key_col, ranges_col, tokens_col)

    def _filled_slots(self) -> DataFrame:
        """Return each slot with its ordered document segments and their tokens, as ``pieces``."""
        # Arrays add 8 bytes plus padding per string, so tokenize the texts only after they are
        # shuffled, and serialize the pieces as JSON for their own shuffle.
        key_col = unique_column_name("key", self.documents)
        tokenized = (
            self.documents.withColumn(key_col, _row_key())
            .dropDuplicates([key_col])
            .select(
                F.col(key_col).alias("row_key"), "source", self.tokens.alias("tokens")
            )
        )
        tokens_type = tokenized.schema["tokens"].dataType

        def deserialize_tokens(piece: Column) -> Column:
            return piece.withField(
                "tokens", F.from_json(piece.tokens, tokens_type, _STRICT_JSON_OPTIONS)
            )

        to_json_sql = "to_json(slice(tokens, int(start) + 1, int(length)))"
        piece = F.expr(f"struct(offset, doc_id, row_key, {to_json_sql} AS tokens)")
        return (
            tokenized.join(self.segments(), "row_key")
            .select("shard", "slot", "source", piece.alias("piece"))
            .repartition("shard", "slot")
            .groupBy("shard", "slot", "source")
            .agg(
                F.transform(
                    F.sort_array(F.collect_list("piece")), deserialize_tokens
                ).alias("pieces")
            )
        )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    tokens: Column | None = None,
    share: float = 1.0,
    max_epochs: float = 3.0,
    block_tokens: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Sample ``share`` times the corpus's token count, allocated across sources by weight.

    ``weights`` has the columns ``source`` and ``weight``. ``tokens`` is an array expression over a
    row's ``text`` and defaults to its words. Each source is capped at ``max_epochs`` times its
    size, and any shortfall is redistributed to the others by weight. Each source contributes its
    target, rounded to a whole token, so the last block of an epoch and the last block sampled may
    be partial. Shards have about ``shard_blocks`` blocks. The result is deterministic given the
    rows and the ``seed``.

    A null source is treated as a separate source. Sources without a positive weight and null or
    empty texts contribute nothing. Every row counts as a document, even if its ``doc_id`` is null
    or duplicated. Long texts span as many blocks as needed. Other columns, whatever their names,
    are preserved only in ``texts``. Empty input produces an empty mixture.
    """
    if min(block_tokens, shard_blocks) < 1 or min(share, max_epochs) < 0:
        raise ValueError(
            "Blocks and shards cannot be empty, nor the share and epochs negative."
        )
    tokens = words_with_whitespace() if tokens is None else tokens
    doc_sizes = materialize_as_parquet(
        documents.select(
            "doc_id",
            "source",
            digest("source").alias("source_key"),
            _row_key().alias("row_key"),
            F.zeroifnull(F.array_size(tokens)).cast("bigint").alias("size"),
        )
    )
    sources = _with_token_targets(
        _join_source_weights(doc_sizes, weights), share, max_epochs
    )
    slots = _draw_slots(sources, block_tokens, shard_blocks, seed)
    return Mixture(
        documents,
        tokens,
        sources,
        _with_token_offsets(doc_sizes, seed),
        slots,
        block_tokens,
    )


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next even bit width, with cycle walking for out-of-range
    results. The full permutation is never materialized.
    """
    result = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(result))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left ^ arrays.hash_pairs(keys[pending] + round_index, right) & mask,
            )
        result[pending] = left << bits | right
        pending = pending[result[pending] >= sizes[pending]]
    return result.astype(np.int64)


def draw_counts(
    rng: np.random.Generator, n_slots: int, remaining: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to and capped at ``remaining``, redrawing any excess."""
    counts = np.zeros_like(remaining)
    while n_unfilled := n_slots - counts.sum():
        capacity = remaining - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, capacity / capacity.sum()), capacity
        )
    return counts


def _row_key() -> Column:
    return digest("doc_id", "source", "text")


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(digest("source").alias("source_key")).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    sources = source_sizes.join(source_weights, "source_key", "left")
    return materialize_as_parquet(sources.withColumn("weight", weight))


def _with_token_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add each source's token ``target`` by water-filling until the budget or every cap is reached."""
    weight = F.col("weight")
    max_tokens = F.col("source_size") * float(max_epochs)
    tokens_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (max_tokens <= weight * tokens_per_weight)
        remaining_budget = F.sum("source_size") * float(share) - F.zeroifnull(
            F.sum(F.when(is_capped, max_tokens))
        )
        n_capped, next_tokens_per_weight = sources.agg(
            F.count_if(is_capped),
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
        ).first()
        if next_tokens_per_weight is None or n_capped == prev_n_capped:
            return sources.withColumn(
                "target", F.least(max_tokens, weight * tokens_per_weight)
            )
        tokens_per_weight = max(tokens_per_weight, next_tokens_per_weight)
        prev_n_capped = n_capped


def _with_token_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's token ``offset`` within its source."""
    with_sort_key = doc_sizes.drop("source").withColumn(
        "place", F.xxhash64(F.lit(seed), "row_key")
    )
    cumulative = with_running_sums(
        with_sort_key, ["source_key"], ["place", "row_key"], end="size"
    )
    return cumulative.withColumn("offset", F.col("end") - F.col("size")).drop(
        "place", "end"
    )


def _draw_slots(
    sources: DataFrame, block_tokens: int, shard_blocks: int, seed: int
) -> DataFrame:
    def block_count_sql(tokens: str) -> str:
        return f"(({tokens} + {block_tokens - 1}) DIV {block_tokens})"

    full_epoch_blocks_sql = f"quota DIV source_size * {block_count_sql('source_size')}"
    n_draws_sql = f"{full_epoch_blocks_sql} + {block_count_sql('quota % source_size')}"
    quotas = (
        sources.withColumn("quota", F.round("target").cast("bigint"))
        .filter("quota > 0")
        .withColumns(
            {
                "n_draws": F.expr(n_draws_sql),
                "key": F.xxhash64(F.lit(seed), "source_key"),
            }
        )
        .select("source_key", "source_size", "quota", "n_draws", "key")
    )
    n_shards = ceil((quotas.agg(F.sum("n_draws")).first()[0] or 1) / shard_blocks)

    # A random per-source offset prevents rounding from assigning all small sources to the same run.
    def draws_before(run_sql: str) -> Column:
        shards_sql = f"least(({run_sql}) * {SHARDS_PER_RUN}, {n_shards})"
        return F.expr(
            f"(n_draws * {shards_sql} + pmod(key, {n_shards})) DIV {n_shards}"
        )

    # Explode sources with few draws only to the runs they use, so this scales to one source per host.
    n_runs = ceil(n_shards / SHARDS_PER_RUN)
    draw_run_sql = (
        f"(n * {n_shards} - pmod(key, {n_shards}) - 1) DIV n_draws DIV {SHARDS_PER_RUN}"
    )
    source_runs_sql = (
        f"array_distinct(transform(sequence(1L, n_draws), n -> {draw_run_sql}))"
    )
    runs = F.expr(
        f"IF(n_draws < {n_runs}, {source_runs_sql}, sequence(0L, {n_runs - 1}L))"
    )
    draw_ranges = (
        quotas.withColumn("run", F.explode(runs))
        .withColumns({"first": draws_before("run"), "beyond": draws_before("run + 1")})
        .filter("beyond > first")
    )
    fill_run = partial(
        _fill_run, n_shards=n_shards, block_tokens=block_tokens, seed=seed
    )
    schema = "shard long, slot long, source_key binary, epoch long, block long, n_tokens long"
    return (
        spread(draw_ranges, "run")
        .groupBy("run")
        .applyInArrow(lambda group: fill_run(group), schema)
    )


def _fill_run(parts: pa.Table, n_shards: int, block_tokens: int, seed: int) -> pa.Table:
    parts, run = parts.sort_by("source_key"), parts["run"][0].as_py()
    rng = np.random.default_rng([seed % 2**64, run])
    next_draw = parts["first"].to_numpy()
    end_draw = parts["beyond"].to_numpy()
    shards = np.arange(run * SHARDS_PER_RUN, min((run + 1) * SHARDS_PER_RUN, n_shards))
    shard_offsets = (
        (end_draw - next_draw).sum() * np.arange(len(shards) + 1) // len(shards)
    )

    source_indices, draw_indices = [], []
    for n_slots in np.diff(shard_offsets):
        counts = draw_counts(rng, n_slots, end_draw - next_draw)
        offsets = arrays.lengths_to_offsets(counts)
        order = rng.permutation(n_slots)
        source_indices.append(arrays.owners(offsets)[order])
        draw_indices.append(
            next_draw[source_indices[-1]] + arrays.positions_in_runs(offsets)[order]
        )
        next_draw = next_draw + counts

    slots = parts.take(np.concatenate(source_indices))
    return pa.table(
        {
            "shard": shards[arrays.owners(shard_offsets)],
            "slot": arrays.positions_in_runs(shard_offsets),
            "source_key": slots["source_key"],
            **_blocks_for_draws(slots, np.concatenate(draw_indices), block_tokens),
        }
    )


def _blocks_for_draws(
    sources: pa.Table, draw_indices: np.ndarray, block_tokens: int
) -> dict[str, np.ndarray]:
    """Map each draw to its epoch, block index and token count.

    The partial block always comes last in an epoch, so the token count before each draw is known.
    """
    source_size, quota, key = (
        sources[name].to_numpy() for name in ("source_size", "quota", "key")
    )
    epoch, position = np.divmod(draw_indices, -(-source_size // block_tokens))
    n_full_blocks = source_size // block_tokens
    epoch_keys = arrays.hash_pairs(key.view("u8"), epoch.view("u8"))
    block = position.copy()
    is_full = position < n_full_blocks
    block[is_full] = permute(
        position[is_full], n_full_blocks[is_full], epoch_keys[is_full]
    )
    remaining_tokens = (
        np.minimum(source_size, quota - epoch * source_size) - position * block_tokens
    )
    return {
        "epoch": epoch,
        "block": block,
        "n_tokens": np.minimum(remaining_tokens, block_tokens),
    }
