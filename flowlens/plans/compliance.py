"""Checks of contribution limits."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.relational import sized_broadcast

#: What one person may give to one candidate committee for one election.
LIMIT = Decimal(2800)


def excess_contributions(con: DataFrame, cand: DataFrame, clusters: DataFrame, limit: Decimal = LIMIT) -> DataFrame:
    """People whose gifts to a candidate's committee for one election add up to more than ``limit``.

    ``clusters`` says which person gave each record.  An earmarked gift counts for the
    committee it is meant for, refunds are taken off, and gifts reported again count once.
    The gifts of people to candidates are filtered out before they are joined with ``clusters``.
    """
    committees, _ = sized_broadcast(cand.where("cand_pcc is not null").select(F.col("cand_pcc").alias("recipient_id")).distinct())
    gifts = (con.where("entity_tp = 'IND' and name is not null and transaction_amt is not null")
             .select("sub_id", F.coalesce("other_id", "cmte_id").alias("recipient_id"), "tran_id", "transaction_amt", "transaction_dt", "transaction_pgi")
             .join(committees, "recipient_id", "left_semi").distinct())
    per_person = gifts.join(clusters.select("sub_id", F.col("cluster_id").alias("person_id")), "sub_id").drop("sub_id").distinct()
    totals = per_person.groupBy("person_id", "recipient_id", "transaction_pgi").agg(
        F.count("*").alias("gifts"), F.sum("transaction_amt").cast("decimal(24,2)").alias("total_amt"))
    most = F.lit(limit).cast("decimal(24,2)")
    return totals.where(F.col("total_amt") > most).withColumn("excess_amt", (F.col("total_amt") - most).cast("decimal(24,2)"))
