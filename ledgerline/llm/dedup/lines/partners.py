"""A self semi-join that uses salting to stay parallel when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgerline.partitioning.lookup import compute_salts_per_key


def self_semi_join(
    df: DataFrame, join_key: str, id_cols: Sequence[str], condition: Column
) -> DataFrame:
    """Return the rows ``a`` for which some row ``b`` with the same join key meets ``condition``.

    The search for each row stops at its first match, and no pairs are emitted. Hot keys are salted
    with a hash of ``id_cols``. Rows probe their own salt first, and only unmatched rows are
    replicated to the other salts, so those may be returned more than once. ``df`` is read several
    times and should be materialized.
    """

    def probe(
        left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        on = [*(expr(f"a.{name} = b.{name}") for name in keys), condition]
        return left.alias("a").join(right.alias("b").hint("merge"), on, how)

    salts = compute_salts_per_key(df.select(join_key))
    if salts.isEmpty():
        return probe(df, df, [join_key], "left_semi")
    salt = expr(f"pmod(hash({', '.join(id_cols)}), coalesce(salts, 1))")
    salted = df.join(broadcast(salts), join_key, "left").withColumn("salt", salt)
    skewed = salted.where("salts > 1")
    keys = [join_key, "salt"]
    replicated = probe(skewed, skewed, keys, "left_anti").withColumn(
        "salt", expr("explode(array_remove(sequence(0, salts - 1), salt))")
    )
    same_salt_matches = probe(salted, salted, keys, "left_semi")
    return same_salt_matches.unionByName(
        probe(replicated, skewed, keys, "left_semi")
    ).select(*df.columns)
