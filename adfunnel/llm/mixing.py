"""Mixing sources to target weights by a multivariate-hypergeometric splitting tree.

Documents are dealt into blocks within their source by a hash of their content, and only the blocks'
word counts reach the planner: at most ``BLOCKS`` per source, however large the corpus. For each
source the planner draws blocks in random order, some of them twice, until the source's target is met.
A binary tree then splits the number of drawn blocks of every source among the output shards, each
split a multivariate-hypergeometric draw, so every shard gets a fair sample of the mix while the
quotas stay exact. Each shard takes its own next blocks of every source and shuffles their documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.tables import row_key

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
BLOCKS = 1024
WORDS_PER_SHARD = 50_000_000
_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Mix:
    """A planned mix: documents with size and block, and what is drawn of each block."""

    sized: DataFrame  # the input's columns, then __size, __source, __block
    sources: DataFrame  # source, source_size, target
    draws: DataFrame  # source, block, copy, shard: one row for each time a block is drawn
    shards: int


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    trimmed = F.btrim(text, F.lit(_SPACE))
    words = F.size(F.split(trimmed, r"[ \t-\r]+")).cast("bigint")
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(0).cast("bigint")).otherwise(words)


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> dict[str | None, float]:
    """Words to take of each source.

    Sources, by code point with null last, get the weights in turn and share ``share`` times all
    words by weight. None gets more than ``most`` times its own words; what that leaves over goes to
    the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: set[str | None] = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        out = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        above = {s for s in order if s not in full and out[s] > most * sizes[s]}
        if not above:
            return {s: float(t) for s, t in out.items()}
        full |= above


def draw_blocks(words: np.ndarray, target: float, rng: np.random.Generator) -> list[int]:
    """Blocks, in drawing order, whose words add up to nearly ``target``; each comes at most
    ``ceil(target / total)`` times.

    Whole rounds come first. In the last round blocks are taken while they fit, and then one block is
    swapped for another if that brings the sum closer.
    """
    total = int(words.sum())
    if not total:
        return []
    rounds = int(target // total)
    drawn = [int(b) for _ in range(rounds) for b in rng.permutation(len(words))]
    left, order = target - rounds * total, rng.permutation(len(words))
    taken = np.zeros(len(words), bool)
    for block in order:
        if words[block] <= left:
            taken[block] = True
            left -= words[block]
    others = np.append(np.flatnonzero(~taken), -1)
    gain = np.append(words, 0)[others]
    outs = np.append(np.flatnonzero(taken), -1)
    misses = np.abs(left - (gain[None, :] - np.append(words, 0)[outs][:, None]))
    out, into = np.unravel_index(misses.argmin(), misses.shape)
    if misses[out, into] < left:
        for block, take in ((outs[out], False), (others[into], True)):
            if block >= 0:
                taken[block] = take
    return drawn + [int(b) for b in order if taken[b]]


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Split each source's number of blocks among the shards: a row per shard, a column per source."""
    if shards == 1:
        return quotas[None, :]
    left_shards = shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left_shards // shards, method="marginals")
    return np.vstack([split_quotas(left, left_shards, rng), split_quotas(quotas - left, shards - left_shards, rng)])


def plan_mix(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    seed: int = 17,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    blocks: int = BLOCKS,
    words_per_shard: int = WORDS_PER_SHARD,
) -> Mix:
    """Decide how often, and for which shard, every block of documents is drawn.

    The same rows and ``seed`` always give the same plan. The number of sources is taken to be
    small, as each has a weight of its own.
    """
    sized = docs.withColumns(
        {
            "__size": word_count(docs[text]),
            "__source": docs[source].cast("string"),
            "__block": F.pmod(F.xxhash64(row_key(docs), F.lit(seed)), F.lit(blocks)).cast("int"),
        }
    )
    counted = sized.groupBy("__source", "__block").agg(F.sum("__size").alias("words")).collect()
    of: dict[str | None, dict[int, int]] = {}
    for name, block, words in sorted(counted, key=lambda r: (r[0] is None, r[0] or "", r[1])):
        of.setdefault(name, {})[block] = words
    sizes = {name: sum(b.values()) for name, b in of.items()}
    wanted = targets(sizes, weights, share)
    rng = np.random.default_rng(seed)
    drawn = {name: [list(b)[i] for i in draw_blocks(np.array(list(b.values())), wanted[name], rng)] for name, b in of.items()}
    shards = max(1, round(share * sum(sizes.values()) / words_per_shard))
    quotas = split_quotas(np.array([len(d) for d in drawn.values()], np.int64), shards, rng) if drawn else np.zeros((1, 0))
    draws = []
    for k, (name, order) in enumerate(drawn.items()):
        shard_of = np.repeat(np.arange(shards), quotas[:, k])
        seen: dict[int, int] = {}
        for block, shard in zip(order, shard_of, strict=True):
            seen[block] = seen.get(block, 0) + 1
            draws.append((name, block, seen[block], int(shard)))
    spark = docs.sparkSession
    return Mix(
        sized,
        spark.createDataFrame([(s, sizes[s], wanted[s]) for s in sizes], "source string, source_size bigint, target double"),
        spark.createDataFrame(draws, "source string, block int, copy int, shard int"),
        shards,
    )


def words_taken(mix: Mix, doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` of every input row; ``taken`` counts repeats."""
    copies = mix.draws.groupBy("source", "block").agg(F.count("*").alias("copies"))
    rows = mix.sized.select(mix.sized[doc_id].alias("doc_id"), F.col("__size").alias("size"), "__source", "__block")
    drawn = rows["__source"].eqNullSafe(copies["source"]) & (rows["__block"] == copies["block"])
    with_copies = rows.join(copies, drawn, "left").drop("source", "block")
    return with_copies.join(mix.sources, with_copies["__source"].eqNullSafe(mix.sources["source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken")
    )


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", seed: int = 17, **options) -> DataFrame:
    """The mixed corpus: the input's columns, then ``mix_copy``, ``mix_shard`` and ``mix_order``.

    A document comes once for each time its block is drawn, or not at all. Rows of a shard lie
    together, ordered by the random ``mix_order``. Input columns of these names give way. Null
    sources form a source of their own; documents without words go with their block.
    """
    mix = plan_mix(docs, text, source, seed, **options)
    rows = mix.sized
    drawn = rows["__source"].eqNullSafe(mix.draws["source"]) & (rows["__block"] == mix.draws["block"])
    added = ("mix_copy", "mix_shard", "mix_order")
    order = F.xxhash64(row_key(docs), mix.draws["copy"], F.lit(seed + 1))
    # at most BLOCKS rows per source and copy
    mixed = rows.join(F.broadcast(mix.draws), drawn).select(
        *[rows[f"`{c}`"] for c in docs.columns if c not in added],
        mix.draws["copy"].alias("mix_copy"),
        mix.draws["shard"].alias("mix_shard"),
        order.alias("mix_order"),
    )
    return mixed.repartitionByRange("mix_shard", "mix_order").sortWithinPartitions("mix_shard", "mix_order")
