"""How unusual a transaction is for its account and its customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bank's own spread counts like so many earlier transactions of every account and customer.
PRIOR_WEIGHT = 5.0


def unusual_transactions(txns: DataFrame) -> DataFrame:
    """Each transaction with ``account_score`` and ``customer_score``, by how many standard
    deviations its size lies above that of the other transactions of the same direction on
    the account or by the customer, and their mean, ``unusual_score``.

    Sizes are compared as logarithms, so doubling an amount counts alike for small and large
    accounts. A transaction is left out of what it is compared with. An account or customer
    with few others, or none, is judged mostly by the whole bank. Scores are NULL without an amount.
    """
    size = F.log1p("transaction_abs_amount")
    # Two rows, one for each direction.
    bank = txns.groupBy("transaction_direction").agg(F.avg(size).alias("_mean"), F.var_pop(size).alias("_var"))
    rows = txns.join(F.broadcast(bank), "transaction_direction").select(
        "transaction_id", "product_id", "customer_id", "transaction_ts", "transaction_amount", "transaction_direction",
        "_var", (size - F.col("_mean")).alias("_off"))
    off = F.col("_off")
    for key in ("product_id", "customer_id"):
        # Sums combine before the shuffle; adaptive execution splits the join of a very busy account.
        sums = rows.where(F.col(key).isNotNull()).groupBy(key, "transaction_direction").agg(
            F.count("_off").alias(f"_n_{key}"), F.sum("_off").alias(f"_sum_{key}"), F.sum(off * off).alias(f"_squares_{key}"))
        rows = rows.join(sums, [key, "transaction_direction"], "left")

    def score(key: str) -> Column:
        others = F.coalesce(f"_n_{key}", F.lit(1)) - 1 + PRIOR_WEIGHT
        mean = (F.coalesce(f"_sum_{key}", off) - off) / others
        squares = F.coalesce(f"_squares_{key}", off * off) - off * off + F.col("_var") * PRIOR_WEIGHT
        spread = F.sqrt(F.greatest(squares / others - mean * mean, F.lit(0.0)))
        # Where no two amounts of the bank differ, nothing is unusual.
        return F.when(spread > 0, (off - mean) / spread).when(off.isNotNull(), 0.0)

    scored = rows.withColumns({"account_score": score("product_id"), "customer_score": score("customer_id")})
    return scored.select(
        "transaction_id", "product_id", "customer_id", "transaction_ts", "transaction_amount", "account_score", "customer_score",
        ((F.col("account_score") + F.col("customer_score")) / 2).alias("unusual_score"))
