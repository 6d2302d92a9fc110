"""Semi and anti joins of a large table against a set of keys, without a full shuffle.

Keys take only a byte or two each on disk, so Spark would broadcast millions of them. This module
chooses the join strategy by row count instead. Above the limit, only a fixed-size Bloom filter is
broadcast, and the rows that pass it go through an exact shuffle join. A saturated filter yields
more false positives but never changes the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import IntegralType

from shelfcast.cluster import BROADCAST_ROWS, broadcast_if_small

# Blocked Bloom filter: each key sets one bit in every word of a single block.
FILTER_BLOCKS, BLOCK_WORDS = BROADCAST_ROWS, 8
# Changes span consecutive days, so this many consecutive integers share one filter entry.
NEIGHBOURS = 32


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if `df` has few rows, and a sort-merge join otherwise."""
    hinted_df = broadcast_if_small(df)
    return df.hint("merge") if hinted_df is df else hinted_df


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows matching `keys_df`, plus any false positives, without shuffling `df`."""
    probed_df, might_match = _probe_bloom_filter(df, keys_df)
    return probed_df.filter(might_match).select(df.columns)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a match in `keys_df`, using all its columns as the join key."""
    hinted_df = broadcast_if_small(keys_df)
    if hinted_df is not keys_df:
        return df.join(hinted_df, keys_df.columns, "semi")
    return bloom_prefilter(df, keys_df).join(
        keys_df.hint("merge"), keys_df.columns, "semi"
    )


def anti_join(
    df: DataFrame, keys_df: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Return the rows with no match in `keys_df`, using all its columns as the join key."""
    hinted_df = broadcast_if_small(keys_df, key_count)
    if hinted_df is not keys_df:
        return df.join(hinted_df, keys_df.columns, "anti").select(df.columns)
    probed_df, might_match = _probe_bloom_filter(df, keys_df)
    unmatched_df = probed_df.filter(might_match).join(
        keys_df.hint("merge"), keys_df.columns, "anti"
    )
    return (
        probed_df.filter(~might_match)
        .select(df.columns)
        .union(unmatched_df.select(df.columns))
    )


def _probe_bloom_filter(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, Column]:
    """Return `df` joined to the Bloom filter blocks of `keys_df`, and the membership predicate."""
    key_exprs = [
        (
            f"{field.name} div {NEIGHBOURS}"
            if isinstance(field.dataType, IntegralType)
            else f"cast({field.name} as {field.dataType.simpleString()})"
        )
        for field in df.select(keys_df.columns).schema
    ]

    def add_hash_columns(input_df: DataFrame) -> DataFrame:
        hashed_df = input_df.selectExpr(
            "*", f"xxhash64({', '.join(key_exprs)}) as _digest"
        )
        return hashed_df.selectExpr(
            "*", f"pmod(xxhash64(_digest), {FILTER_BLOCKS}) as _block"
        )

    bit_masks = {
        f"_word_{word}": f"shiftleft(1L, int(shiftright(_digest, {6 * word}) & 63))"
        for word in range(BLOCK_WORDS)
    }
    word_aggs = [expr(f"bit_or({mask}) as {word}") for word, mask in bit_masks.items()]
    blocks_df = broadcast(add_hash_columns(keys_df).groupBy("_block").agg(*word_aggs))
    might_match = " and ".join(
        f"(nvl({word}, 0) & {mask}) != 0" for word, mask in bit_masks.items()
    )
    return add_hash_columns(df).join(blocks_df, "_block", "left"), expr(might_match)
