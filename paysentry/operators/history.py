"""What was known about a receiver at the moment of each payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions.columns import epoch_micros
from paysentry.operators.dedupe import distinct_payments
from paysentry.operators.enrich import MICROS_PER_MINUTE
from paysentry.session import checkpoint_root


def with_earlier_totals(rows: DataFrame, keys: list[str], time: str, bucket: str, totals: dict[str, Column]) -> DataFrame:
    """Append, for each name in ``totals``, the sum of its column over the rows of the same keys with a smaller ``time``.

    ``time`` is a number, and ``bucket`` rises with it. A key's rows are spread over tasks by bucket; one summary
    row for each bucket carries the sums on, so no task's share grows with a key's rows in all. Keys aren't null.
    """
    cut = rows.select("*", *(c.cast("long").alias(f"__{n}") for n, c in totals.items()))
    within = Window.partitionBy(*keys, bucket).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = (cut.groupBy(*keys, bucket).agg(*(F.sum(f"__{n}").alias(f"__{n}") for n in totals))
               .select(*keys, bucket, *(F.sum(f"__{n}").over(before).alias(f"__carried_{n}") for n in totals)))
    summed = cut.select(*rows.columns, *(F.sum(f"__{n}").over(within).alias(f"__within_{n}") for n in totals))
    none = F.lit(0).cast("long")
    return summed.join(carried, [*keys, bucket], "left").select(*rows.columns, *(
        (F.coalesce(f"__within_{n}", none) + F.coalesce(f"__carried_{n}", none)).alias(n) for n in totals))


def receiver_history(payments: DataFrame) -> DataFrame:
    """For each payment, the earlier payments to its receiver: all, frauds, different senders, and those of its own sender.

    Only payments with a smaller timestamp count, so neither a payment's own label nor one of the same moment has
    an influence. A receiver is a ``receiver_type`` and ``receiver_id``.
    """
    checkpoint_root(payments.sparkSession)
    receiver = ["receiver_type", "receiver_id"]
    rows = (distinct_payments(payments, [*receiver, "user_id", "timestamp", "is_fraud"])
            .select("transaction_id", *receiver, "user_id", "is_fraud", epoch_micros(F.col("timestamp")).alias("at"))
            .withColumn("minute", F.floor(F.col("at") / F.lit(MICROS_PER_MINUTE))))
    # Of a sender's first payments to a receiver, which may be made at the same moment, one stands for the sender.
    nth = F.row_number().over(Window.partitionBy(*receiver, "user_id", "minute").orderBy("at", "transaction_id"))
    by_sender = with_earlier_totals(rows.withColumn("nth", nth), [*receiver, "user_id"], "at", "minute", {"paid_before": F.lit(1)}).checkpoint()
    return with_earlier_totals(by_sender, receiver, "at", "minute", {
        "received_before": F.lit(1), "frauds_before": F.col("is_fraud") == 1,
        "senders_before": (F.col("paid_before") == 0) & (F.col("nth") == 1),
    }).select("transaction_id", "received_before", "frauds_before", "senders_before", "paid_before")
