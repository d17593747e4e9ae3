"""How records and published figures changed over time.

Both jobs rebuild the past from what is stored now: figures from the load times
of the records behind them, versions of a record from the bulk files that
amended it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.plans import facts
from flowlens.plans.dimensions import DEDUP_KEY, DEFAULT_OFFICES, with_donor_key
from flowlens.plans.reports import AMT, CANDIDATE_KEYS
from flowlens.sources.bulk_lines import LINE_FIELDS

AMOUNT = "decimal(24,2)"
DAY_MICROS = 86_400_000_000
#: Fields whose change makes a new version of a record.
VERSIONED = [c for c in LINE_FIELDS if c != "sub_id"]


def published_figures_history(con: DataFrame, cand: DataFrame, offices: Sequence[str] | None = DEFAULT_OFFICES) -> DataFrame:
    """Per candidate group and month in which records of it were first loaded: its figures at the month's end.

    A record counts from the UTC month of the first load of any of its copies, so a
    record reported again changes nothing.  ``entered_amount`` is what the month added and
    ``earlier_months_amount`` the part of it that restates earlier months.
    """
    dims = facts.filer_dims(cand, offices)
    relevant = con.join(dims.filer_ids, F.col("cmte_id") == F.col("filer_key"), "left_semi")
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.min("load_ts")) / DAY_MICROS).cast("int"))  # in UTC, whatever the session's zone
    records = with_donor_key(relevant).groupBy(*DEDUP_KEY).agg(F.trunc(day, "month").alias("month"))
    rows = facts.out_of_state_of_matched(facts.match_records(records, dims), extra=["transaction_dt", "month"])
    entered = rows.groupBy(*CANDIDATE_KEYS, "month").agg(
        F.sum(AMT).cast(AMOUNT).alias("entered"), F.sum(F.when(F.col("transaction_dt") < F.col("month"), F.col(AMT))).cast(AMOUNT).alias("earlier"))
    # a donor counts from the first month in which one of their gifts to the group was loaded
    new_donors = (rows.where("unique_donor is not null").groupBy(*CANDIDATE_KEYS, "unique_donor").agg(F.min("month").alias("month"))
                  .groupBy(*CANDIDATE_KEYS, "month").agg(F.count("*").alias("new_donors")))
    months = entered.unionByName(new_donors, allowMissingColumns=True).groupBy(*CANDIDATE_KEYS, "month").agg(
        *(F.max(c).alias(c) for c in ("entered", "earlier", "new_donors")))
    so_far = Window.partitionBy(*CANDIDATE_KEYS).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    none = F.lit(0).cast(AMOUNT)
    return months.select(
        "month", *CANDIDATE_KEYS, F.coalesce(F.sum("new_donors").over(so_far), F.lit(0)).cast("long").alias("donors"),
        F.sum("entered").over(so_far).cast(AMOUNT).alias("contributions"),
        F.coalesce("entered", none).alias("entered_amount"), F.coalesce("earlier", none).alias("earlier_months_amount"))


def contribution_version_history(con: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every version of each record: as stored in ``con``, then as each file of ``parsed`` lines amended it.

    Files are loads in the order of their names, in which the last line of a record
    counts.  A line that changes no field, an empty one being equal to a missing one,
    adds no version.
    """
    fields = F.struct(*VERSIONED)
    stored = con.groupBy("sub_id").agg(F.min(F.struct("load_ts", fields.alias("record"))).alias("first"))  # copies are equal
    stored = stored.select("sub_id", F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no"), "first.record", "first.load_ts")
    amended = parsed.groupBy("sub_id", "file_name").agg(F.max("line_no").alias("line_no"), F.max_by(fields, "line_no").alias("record"))
    loads = stored.unionByName(amended, allowMissingColumns=True)
    content = F.struct(*(F.when(F.col(f"record.{c}").cast("string") != "", F.col(f"record.{c}")).alias(c) for c in VERSIONED))
    in_order = Window.partitionBy("sub_id").orderBy(F.asc_nulls_first("file_name"))
    known = loads.withColumns({"content": content, "place": F.row_number().over(in_order)}).withColumn("before", F.lag("content").over(in_order))
    versions = known.where((F.col("place") == 1) | ~F.col("content").eqNullSafe(F.col("before")))
    return versions.select(
        "sub_id", F.row_number().over(in_order).alias("version"), "file_name", "line_no", F.lead("file_name").over(in_order).alias("replaced_by"), "record.*", "load_ts")
