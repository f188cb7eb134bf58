"""Users who are linked by fraudulent payments, and where the money went."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.functions.columns import epoch_micros
from paysentry.operators.components import connected_components
from paysentry.operators.dedupe import distinct_payments
from paysentry.plans.reports import MONEY
from paysentry.session import checkpoint_root
from paysentry.sources.tables import read_table

MICROS_PER_HOUR = 3_600_000_000


def fraud_rings(payments: DataFrame) -> DataFrame:
    """Each user of a fraudulent payment between users, with the ring that such payments connect.

    A ring is named by its smallest user id. ``ring_users``, ``ring_payments`` and ``ring_amount`` are the whole
    ring's. A user who only paid themselves is a ring of one.
    """
    checkpoint_root(payments.sparkSession)
    columns = ["user_id", "receiver_id", "receiver_type", "amount", "is_fraud"]
    # A small part of all payments, which every round of the search reads.
    links = (distinct_payments(payments, columns).where((F.col("receiver_type") == "User") & (F.col("is_fraud") == 1))
             .groupBy("user_id", "receiver_id").agg(F.count(F.lit(1)).alias("payments"), F.sum(F.col("amount").cast(MONEY)).alias("amount"))
             .checkpoint())
    users = links.select(F.explode(F.array("user_id", "receiver_id")).alias("user_id")).distinct()
    members = connected_components(links, "user_id", "receiver_id").withColumnRenamed("node", "user_id")
    rings = users.join(members, "user_id", "left").select("user_id", F.coalesce("component", "user_id").alias("ring_id"))
    sent = links.groupBy("user_id").agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
    totals = rings.join(sent, "user_id", "left").groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("ring_users"), F.sum("payments").alias("ring_payments"), F.sum("amount").cast("double").alias("ring_amount"))
    return rings.join(totals, "ring_id").select("user_id", "ring_id", "ring_users", "ring_payments", "ring_amount")


def fraud_rings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud_rings(read_table(spark, data_dir, "payments"))


def _earliest_ids(received: DataFrame, paid: DataFrame, hours: int) -> DataFrame:
    """Each row of ``paid`` with the smallest id that its account received at most ``hours`` before, if there is one.

    ``received`` has account, at (microseconds) and id; ``paid`` has account, at and payment. Both are cut by
    account and hour. Of the hours between, only the smallest id counts, so a busy account is spread over tasks.
    """
    hour = F.floor(F.col("at") / F.lit(MICROS_PER_HOUR)).alias("hour")
    no_id, no_payment = F.lit(None).cast("string").alias("id"), F.lit(None).cast(paid.schema["payment"].dataType).alias("payment")
    ids = received.select("account", hour, "at", "id", no_payment, F.lit(False).alias("late"))
    late = paid.select("account", hour, "at", no_id, "payment", F.lit(True).alias("late"))
    early = (paid.withColumn("at", F.col("at") - F.lit(hours * MICROS_PER_HOUR))
             .select("account", hour, "at", no_id, "payment", F.lit(False).alias("late")))
    between = Window.partitionBy("account").orderBy("hour").rangeBetween(1 - hours, -1)
    whole = (ids.select("account", "hour", "id").unionByName(late.select("account", "hour", "id")).groupBy("account", "hour")
             .agg(F.min("id").alias("id")).withColumn("id", F.min("id").over(between)).where("id IS NOT NULL"))
    # It stands before the hour's first moment, where only the payments of that hour look back to.
    whole = whole.select("account", "hour", (F.col("hour") * MICROS_PER_HOUR - 1).alias("at"), "id", no_payment, F.lit(False).alias("late"))
    rows = ids.unionByName(late).unionByName(early).unionByName(whole)
    group = Window.partitionBy("account", "hour")
    before = F.min("id").over(group.orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    since = F.min("id").over(group.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.select("payment", "late", before.alias("before"), since.alias("since")).where("payment IS NOT NULL")
            .groupBy("payment").agg(F.min(F.when(F.col("late"), F.col("before")).otherwise(F.col("since"))).alias("id")).where("id IS NOT NULL"))


def follow_stolen_money(payments: DataFrame, hours: int = 168) -> DataFrame:
    """Fraudulent payments to users, and all payments that pass their money on within ``hours``, step by step.

    ``step`` is the number of accounts between a payment and the nearest fraud, ``source_id`` the payment that it
    passes on: of the fewest steps and then the smallest id. Only successful payments count. Each step scans the
    payments for the senders who received money in the last one, and shuffles these payments alone.
    """
    checkpoint_root(payments.sparkSession)
    columns = ["transaction_id", "user_id", "receiver_id", "receiver_type", "amount", "timestamp"]
    done = payments.where(F.col("status") == "Success")
    last = (done.where((F.col("is_fraud") == 1) & (F.col("receiver_type") == "User")).select(*columns).distinct()
            .select("*", F.lit(0).alias("step"), F.lit(None).cast("string").alias("source_id")).checkpoint())
    found, step = last, 0
    while not last.isEmpty():
        step += 1
        received = last.where(F.col("receiver_type") == "User").select(
            F.col("receiver_id").alias("account"), epoch_micros(F.col("timestamp")).alias("at"), F.col("transaction_id").alias("id"))
        senders = received.select(F.col("account").alias("user_id")).distinct()
        paid = (done.select(*columns).join(senders, "user_id", "left_semi").join(found.select("transaction_id"), "transaction_id", "left_anti")
                .distinct().select(F.col("user_id").alias("account"), epoch_micros(F.col("timestamp")).alias("at"), F.struct(*columns).alias("payment")))
        last = _earliest_ids(received, paid, hours).select(
            "payment.*", F.lit(step).alias("step"), F.col("id").alias("source_id")).checkpoint()
        found = found.unionByName(last)
    return found


def follow_stolen_money_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_stolen_money(read_table(spark, data_dir, "payments"))
