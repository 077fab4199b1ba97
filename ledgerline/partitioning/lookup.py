"""Skew-aware lookup joins.

A lookup table is broadcast only if its measured size is small enough. Larger ones use a shuffle
join with hot keys salted. Adaptive query execution alone is not enough: it sees only average block
sizes once a shuffle has thousands of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ledgerline.functions.expressions import double, aliased_exprs, quoted
from ledgerline.settings import (
    MAX_GROUP_ROWS,
    MAX_LOOKUP_BYTES,
    get_shuffle_parallelism,
)
from ledgerline.sources.scratch import materialize

BYTES_PER_FIELD = 8
# Words per Bloom filter block. Each key sets one bit in every word of a single block.
BLOOM_WORDS = 4
MAX_FETCHED_ROWS = 10_000
# Keys beyond this limit each have less than 1/10,000 of the rows and are joined unsalted.
MAX_SALTED_KEYS = 10_000
SALTS_PER_TASK = 16
SAMPLES_PER_HOT_KEY = 64
SAMPLE_SEED = 29


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join, broadcasting or salting to avoid skew.

    ``lookup`` is read twice, so it should be materialized. So should ``rows`` if the lookup may
    be too large to broadcast.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return _join_salted(rows, lookup, keys, how)


def join_bounded(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, most_rows: int
) -> DataFrame:
    """Join an unmaterialized numeric lookup of at most ``most_rows`` rows. See ``join_lookup``."""
    max_bytes = most_rows * BYTES_PER_FIELD * (1 + len(lookup.columns))
    if max_bytes <= MAX_LOOKUP_BYTES.get(rows.sparkSession):
        return rows.join(broadcast(lookup), list(keys), how)
    return join_lookup(rows, materialize(lookup), keys, how)


def join_statistics(
    rows: DataFrame, statistics: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join an unmaterialized aggregate that is almost always small. See ``join_lookup``."""
    spark = rows.sparkSession
    head = statistics.limit(MAX_FETCHED_ROWS + 1).toArrow()
    if head.num_rows > MAX_FETCHED_ROWS or head.nbytes > MAX_LOOKUP_BYTES.get(spark):
        return join_lookup(rows, materialize(statistics), keys, how)
    return rows.join(
        broadcast(spark.createDataFrame(head, statistics.schema)), list(keys), how
    )


def prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df`` if it can be broadcast; otherwise return all rows."""
    if fits_broadcast(keys_df):
        return rows.join(broadcast(keys_df), keys_df.columns, "left_semi")
    return rows


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``rows`` into possible matches for ``keys`` and definite non-matches.

    The keys, including nulls, are added to a Bloom filter small enough to broadcast, so ``rows``
    is never shuffled. More keys only increase the false positive rate.
    """
    dtypes = dict(rows.dtypes)
    key_hash = f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys.columns)})"
    num_blocks = MAX_LOOKUP_BYTES.get(rows.sparkSession) // (
        (2 + BLOOM_WORDS) * BYTES_PER_FIELD
    )
    block_expr = f"pmod({key_hash}, {max(num_blocks, 1)})"
    bit_masks = {
        f"key_word_{i}": f"shiftleft(1L, int(({key_hash} >> {58 - 6 * i}) & 63))"
        for i in range(BLOOM_WORDS)
    }
    word_aggs = aliased_exprs(
        **{word: f"bit_or({mask})" for word, mask in bit_masks.items()}
    )
    bloom_df = materialize(
        keys.groupBy(*aliased_exprs(key_block=block_expr)).agg(*word_aggs)
    )
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in bit_masks.items()
    )
    join_condition = expr(f"{block_expr} = key_block AND {all_bits_set}")
    return tuple(
        rows.join(broadcast(bloom_df), join_condition, how)
        for how in ("left_semi", "left_anti")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within ``MAX_LOOKUP_BYTES``."""
    field_size_exprs = [
        _byte_size_expr(quoted(field.name), field.dataType) for field in df.schema
    ]
    row_size_expr = " + ".join([str(BYTES_PER_FIELD), *field_size_exprs])
    total_bytes = df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]
    return total_bytes <= MAX_LOOKUP_BYTES.get(df.sparkSession)


def find_hot_keys(keys: DataFrame) -> DataFrame:
    """Sample to find keys too frequent for one task, with estimated row counts in ``key_rows``."""
    max_group_rows = MAX_GROUP_ROWS.get(keys.sparkSession)
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / max_group_rows)
    return (
        keys.sample(fraction, SAMPLE_SEED)
        .groupBy(*keys.columns)
        .agg(*aliased_exprs(key_rows=f"bigint(count(*) / {double(fraction)})"))
        .where(f"key_rows > {max_group_rows}")
    )


def compute_salts_per_key(keys: DataFrame) -> DataFrame:
    """Return the number of ``salts`` per hot key, keeping only the top keys to allow broadcast."""
    spark = keys.sparkSession
    max_salts = SALTS_PER_TASK * get_shuffle_parallelism(spark)
    num_salts_expr = (
        f"int(least(ceil(key_rows / {MAX_GROUP_ROWS.get(spark)}), {max_salts}))"
    )
    hot_keys_df = find_hot_keys(keys).orderBy(desc("key_rows")).limit(MAX_SALTED_KEYS)
    return materialize(
        hot_keys_df.selectExpr(*keys.columns, f"{num_salts_expr} AS salts")
    )


def _byte_size_expr(value_expr: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's in-row size in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        payload_size = f"octet_length({value_expr})"
    elif isinstance(data_type, ArrayType):
        element_size = _byte_size_expr("element", data_type.elementType)
        payload_size = (
            f"aggregate({value_expr}, 0L, (total, element) -> total + {element_size})"
        )
    elif isinstance(data_type, StructType):
        payload_size = " + ".join(
            _byte_size_expr(f"{value_expr}.{quoted(f.name)}", f.dataType)
            for f in data_type
        )
    else:
        return f"{BYTES_PER_FIELD}L"
    return f"{BYTES_PER_FIELD}L + coalesce({payload_size}, 0)"


def _join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted by row hash, replicating their lookup rows for each salt.

    Identical rows get the same salt, so heavily duplicated input should be deduplicated first.
    """
    dtypes = dict(rows.dtypes)
    key_hash = f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys)})"
    salts_df = compute_salts_per_key(rows.selectExpr(f"{key_hash} AS key_hash"))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(broadcast(salts_df), expr(f"{key_hash} = key_hash"), "left")
        return joined_df.selectExpr(*df.columns, f"{salt_expr} AS salt")

    # Spark cannot hash map columns, so cast them to strings first.
    hash_inputs = [
        f"string({name})" if "map<" in dtypes[name] else name for name in rows.columns
    ]
    salted_df = add_salt(
        rows, f"pmod(hash({', '.join(hash_inputs)}), coalesce(salts, 1))"
    )
    replicated_lookup_df = add_salt(
        lookup, "explode(sequence(0, coalesce(salts, 1) - 1))"
    )
    return salted_df.join(replicated_lookup_df, [*keys, "salt"], how).drop("salt")
