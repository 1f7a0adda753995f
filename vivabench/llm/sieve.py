"""Join documents to a lookup table that few of them match, using a Bloom filter to avoid shuffling the rest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivabench.functions.sql import with_pushdown_barrier
from vivabench.operators.grouping import summarize
from vivabench.operators.skew import salted_join
from vivabench.storage import materialize

# Cap the Bloom filter at 16 MiB of 64-bit words. At 64 keys per word, its false positive rate is too high to be useful.
_MAX_WORDS = 1 << 21
_KEYS_PER_WORD, _TOO_MANY_KEYS_PER_WORD = 4, 64


def bloom_filtered_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str,
    *,
    spread_by: Sequence[str],
    census: DataFrame,
) -> DataFrame:
    """Run a salted 'left' or 'left_semi' join to a materialized lookup. Rows the Bloom filter rejects skip the join."""
    n_keys = lookup.count()
    if n_keys > _MAX_WORDS * _TOO_MANY_KEYS_PER_WORD:
        return salted_join(
            df, lookup, [join_key], how, spread_by=spread_by, census=census, wide=True
        )

    n_words = min(1 + n_keys // _KEYS_PER_WORD, _MAX_WORDS)
    word_index = f"INT(pmod(xxhash64({join_key}), {n_words}))"
    bitmask = f"({' | '.join(f'shiftleft(1L, hash({join_key}, {probe}))' for probe in range(3))})"
    zero_words = df.sparkSession.range(n_words, numPartitions=1).selectExpr(
        "id AS word", "0L AS bits"
    )
    filter_words = summarize(
        zero_words.union(lookup.selectExpr(word_index, bitmask)),
        ["word"],
        bits="bit_or(bits)",
    )
    bloom_filter = materialize(
        summarize(
            filter_words, [], words="sort_array(collect_list(struct(word, bits))).bits"
        )
    )

    # Avoid recomputing the join key: it is often a hash of the text, and the membership test uses it several times.
    with_filter = df.withColumn(
        join_key, F.expr(with_pushdown_barrier(join_key))
    ).select("*", bloom_filter.scalar().alias("_sieve"))
    may_match = f"{bitmask} & ~_sieve[{word_index}] = 0"
    candidates, unmatched = (
        with_filter.filter(condition).drop("_sieve")
        for condition in (may_match, f"NOT {may_match}")
    )
    joined = salted_join(
        candidates,
        lookup,
        [join_key],
        how,
        spread_by=spread_by,
        census=census,
        wide=True,
    )
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )
