"""Fill missing running balances and reconcile known balances against transaction amounts.

Both operations accumulate amounts from a known balance, in posting order and in integer cents.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerline.functions.expressions import aliased_exprs
from ledgerline.functions.money import to_cents
from ledgerline.operators.tables import union_all
from ledgerline.partitioning.lookup import fits_broadcast, join_bounded, split_by_keys
from ledgerline.partitioning.tallies import RunningTotal, add_running_totals
from ledgerline.sources.schemas import (
    TRANSACTION_COLUMNS,
    TRANSACTION_KEY,
    HAS_CUSTOMER_ID,
    ID,
)
from ledgerline.sources.scratch import materialize

HAS_BALANCE = "balance IS NOT NULL"
BALANCE_CENTS = to_cents("balance")
AMOUNT_CENTS = f"coalesce({to_cents('amount')}, 0)"
HAS_AMOUNT = "int(amount IS NOT NULL)"
REPAIRED_BALANCE = "if(was_repaired, balance, NULL)"
# Bucket an account's update range when it has more than this many stored rows per incoming row.
ROWS_PER_ARRIVAL = 8


def repair_balances(
    transactions: DataFrame,
    order_column: str = "row_index",
    exact_backfill: bool = False,
) -> DataFrame:
    """Fill null balances and add ``was_repaired``, one row per transaction with a customer id.

    Forward fill adds subsequent amounts to the last known balance, unless that known row has a
    null amount. Rows before the first known balance are backfilled by subtracting the amounts from
    the current row up to, but excluding, the known row, provided at least one is non-null. Amounts
    10, 20, 5 ending in a balance of 100 give 70 and 80. ``exact_backfill`` subtracts the amounts
    after each row instead, giving 75 and 95. Accounts with no known balance keep their nulls.

    Ties in ``order_column`` are broken by ``row_index``. Without that column it must be unique.
    """
    backfill_offset = "0" if exact_backfill else AMOUNT_CENTS
    running_totals = {
        "forwards": RunningTotal(BALANCE_CENTS, AMOUNT_CENTS),
        "known_has_amount": RunningTotal(HAS_AMOUNT, "0"),
        "backwards": RunningTotal(
            f"{BALANCE_CENTS} + {backfill_offset}", AMOUNT_CENTS, backwards=True
        ),
        "amounts_between": RunningTotal(
            f"-{HAS_AMOUNT}", f"-{HAS_AMOUNT}", backwards=True
        ),
    }
    order_by = [order_column]
    if order_column != "row_index" and "row_index" in transactions.columns:
        order_by.append("row_index")
    valid_txns = transactions.where(HAS_CUSTOMER_ID)
    with_totals = add_running_totals(
        valid_txns,
        [ID],
        order_by,
        HAS_BALANCE,
        running_totals,
        size=transactions.count(),
    )

    imputed_cents = f"""CASE
        WHEN known_has_amount = 1 THEN forwards
        WHEN forwards IS NULL AND amounts_between + {HAS_AMOUNT} > 0 THEN backwards - {backfill_offset}
    END"""
    columns = {name: name for name in transactions.columns}
    columns["balance"] = f"coalesce(balance, {imputed_cents} / 100)"
    columns["was_repaired"] = f"balance IS NULL AND {imputed_cents} IS NOT NULL"
    return with_totals.select(*aliased_exprs(**columns))


def find_continuity_breaks(transactions: DataFrame) -> DataFrame:
    """Return known balances that differ from the previous known balance plus the amounts since."""
    running_totals = {
        "expected": RunningTotal(BALANCE_CENTS, AMOUNT_CENTS),
        "rows_spanned": RunningTotal("0", "1"),
        "null_amounts": RunningTotal("0", f"1 - {HAS_AMOUNT}"),
    }
    valid_txns = transactions.where(HAS_CUSTOMER_ID)
    with_totals = add_running_totals(
        valid_txns,
        [ID],
        ["row_index"],
        HAS_BALANCE,
        running_totals,
        size=transactions.count(),
        at_marks=True,
    )
    return with_totals.where(f"{BALANCE_CENTS} != expected").selectExpr(
        *TRANSACTION_KEY,
        "balance",
        "expected / 100 AS expected_balance",
        f"({BALANCE_CENTS} - expected) / 100 AS difference",
        "rows_spanned",
        "null_amounts",
    )


def compute_balance_upserts(
    existing: DataFrame | None, updates: DataFrame, exact_backfill: bool = False
) -> DataFrame:
    """Return the rows to upsert into a repaired balance table for new or corrected transactions.

    ``existing`` is an earlier result of ``repair_balances``. A repair never crosses a known
    balance, so only the gaps around ``updates`` are recomputed and the work scales with the batch
    size. ``origin`` is 'added' or 'replaced' for an incoming row, and 'kept' for an existing row
    whose repaired balance has changed.

    If the batch is too large to broadcast, finding its gaps would shuffle the existing rows several
    times. The affected accounts are recomputed in full instead, which takes one shuffle.
    """
    updates = updates.select(*TRANSACTION_COLUMNS)
    if existing is None:
        repaired = repair_balances(updates, exact_backfill=exact_backfill)
        return repaired.selectExpr("*", "'added' AS origin")
    if fits_broadcast(updates):
        old = find_rows_to_repair(existing, updates)
        unmatched = existing.limit(0)
    else:
        affected, _ = split_by_keys(existing, updates.select(ID))
        old, unmatched = split_by_keys(affected, updates.select(*TRANSACTION_KEY))
    new = updates.where(HAS_CUSTOMER_ID).dropDuplicates(TRANSACTION_KEY).alias("new")
    merged_cols = aliased_exprs(
        txn_date="nvl2(new.row_index, new.txn_date, old.txn_date)",
        amount="nvl2(new.row_index, new.amount, old.amount)",
        balance="nvl2(new.row_index, new.balance, if(old.was_repaired, NULL, old.balance))",
        origin="nvl2(new.row_index, nvl2(old.row_index, 'replaced', 'added'), NULL)",
        stored_repair="if(old.was_repaired, old.balance, NULL)",
    )
    unmatched_cols = aliased_exprs(
        balance="if(was_repaired, NULL, balance)", stored_repair=REPAIRED_BALANCE
    )
    unrepaired = union_all(
        materialize(
            old.alias("old")
            .join(new, TRANSACTION_KEY, "full")
            .select(*TRANSACTION_KEY, *merged_cols)
        ),
        unmatched.select(*TRANSACTION_KEY, "txn_date", "amount", *unmatched_cols),
    )
    return (
        repair_balances(unrepaired, exact_backfill=exact_backfill)
        .where(
            f"origin IS NOT NULL OR {REPAIRED_BALANCE} IS DISTINCT FROM stored_repair"
        )
        .selectExpr(
            *TRANSACTION_COLUMNS, "was_repaired", "coalesce(origin, 'kept') AS origin"
        )
    )


def find_rows_to_repair(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return existing rows in gaps that contain an update, plus the bounding known balances.

    Rows between two known balances can be pruned if no update falls between them. This applies to
    all gaps outside an account's first and last update. If many rows remain, their range is split
    into as many buckets (``cells``) as there are updates, and each bucket is pruned the same way.
    This uses only aggregations and never sorts existing rows, at the cost of one extra gap per bucket.
    """
    join = partial(join_bounded, most_rows=updates.count())
    update_ranges = updates.groupBy(ID).agg(
        *aliased_exprs(
            earliest="min(row_index)", latest="max(row_index)", cells="count(*)"
        )
    )
    bound_aggs = aliased_exprs(
        lower=_known_balance_boundary("max", "row_index < earliest"),
        upper=_known_balance_boundary("min", "row_index > latest"),
        is_long=f"count_if(row_index BETWEEN earliest AND latest) > {ROWS_PER_ARRIVAL} * cells",
    )
    with_ranges = join(existing, update_ranges, [ID], "inner")
    bounds = materialize(with_ranges.groupBy(*update_ranges.columns).agg(*bound_aggs))
    relative_position = (
        "(double(row_index) - earliest) / (double(latest) - earliest + 1)"
    )
    bucket_expr = (
        f"least(greatest(floor({relative_position} * cells), 0), cells - 1) AS cell"
    )
    candidates = join(existing, bounds, [ID], "inner").where(
        "row_index BETWEEN coalesce(lower, row_index) AND coalesce(upper, row_index)"
    )
    large_ranges = bounds.where("is_long")
    if large_ranges.isEmpty():
        return candidates.select(existing.columns)

    bucket_ranges = (
        join(updates, large_ranges, [ID], "inner")
        .groupBy(ID, expr(bucket_expr))
        .agg(*aliased_exprs(first="min(row_index)", last="max(row_index)"))
    )
    before_updates = "(first IS NULL OR row_index < first)"
    after_updates = "row_index > last"
    pruning_aggs = aliased_exprs(
        before_from=_known_balance_boundary("min", before_updates),
        before_to=_known_balance_boundary("max", before_updates),
        after_from=_known_balance_boundary("min", after_updates),
        after_to=_known_balance_boundary("max", after_updates),
    )
    bucketed = materialize(
        candidates.selectExpr(*existing.columns, "is_long", bucket_expr)
    )
    with_bucket_ranges = join(
        bucketed.where("is_long"), bucket_ranges, [ID, "cell"], "left"
    )
    prunable_ranges = with_bucket_ranges.groupBy(ID, "cell").agg(*pruning_aggs)
    prune_conditions = [
        f"(row_index > {side}_from AND row_index < {side}_to)"
        for side in ("before", "after")
    ]
    return (
        join(bucketed.where("is_long"), prunable_ranges, [ID, "cell"], "left")
        .where(f"({' OR '.join(prune_conditions)}) IS NOT TRUE")
        .select(existing.columns)
        .union(bucketed.where("NOT is_long").select(existing.columns))
    )


def _known_balance_boundary(agg_func: str, condition: str) -> str:
    """Return SQL for the min or max matching ``row_index`` with a bank-reported balance."""
    return f"{agg_func}(if({HAS_BALANCE} AND NOT was_repaired AND {condition}, row_index, NULL))"
