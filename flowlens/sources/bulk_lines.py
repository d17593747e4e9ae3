"""Parsing raw pipe-delimited bulk-file lines into typed contribution records.

Each input row is one line of a bulk file: (file_name, line_no, line).  A line
is classified, after one trailing carriage return is removed, as

* ``empty``   nothing left;
* ``header``  first field is ``CMTE_ID``;
* ``valid``   21 fields that pass the format rules below;
* ``invalid`` anything else, with the first rule it breaks as the reason.

Everything is column expressions over the lines (split, regex tests and
``try_`` casts), so parsing runs inside whole-stage code generation with no
Python per line and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field order of a bulk-file line: the contributions columns without load_ts.
LINE_FIELDS = ["cmte_id", "amndt_ind", "rpt_tp", "transaction_pgi", "image_num", "transaction_tp", "entity_tp",
               "name", "city", "state", "zip_code", "employer", "occupation", "transaction_dt",
               "transaction_amt", "other_id", "tran_id", "file_num", "memo_cd", "memo_text", "sub_id"]

HEADER_FIRST_FIELD = "CMTE_ID"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
DATE_PATTERN = r"^[0-9]{8}\z"
DIGITS_PATTERN = r"^[0-9]+\z"

PARSED_COLUMNS = ["file_name", "line_no"] + LINE_FIELDS


def _field(i: int) -> Column:
    return F.get(F.col("__f"), i)


def _blank_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``text`` (one trailing CR removed), ``kind`` and ``reason`` (NULL unless invalid),
    plus the typed values of every field (NULL where a field is empty or the line is not valid)."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    df = lines.select("file_name", "line_no", "line", text.alias("text"))
    df = df.withColumn("__f", F.split(F.col("text"), r"\|", -1))
    idx = {name: i for i, name in enumerate(LINE_FIELDS)}
    raw = {name: _field(i) for name, i in idx.items()}
    sub, fnum, dt, amt = raw["sub_id"], raw["file_num"], raw["transaction_dt"], raw["transaction_amt"]
    sub_v = F.expr("try_cast(get(__f, {}) AS BIGINT)".format(idx["sub_id"]))
    fnum_v = F.expr("try_cast(get(__f, {}) AS BIGINT)".format(idx["file_num"]))
    dt_v = F.expr("try_to_date(get(__f, {}), 'MMddyyyy')".format(idx["transaction_dt"]))
    amt_v = F.expr("try_cast(get(__f, {}) AS DECIMAL(14,2))".format(idx["transaction_amt"]))
    reason = (F.when(F.size("__f") != len(LINE_FIELDS), F.lit("field_count"))
              .when(raw["cmte_id"] == "", F.lit("missing_cmte_id"))
              .when(~sub.rlike(DIGITS_PATTERN) | sub_v.isNull(), F.lit("bad_sub_id"))
              .when((fnum != "") & (~fnum.rlike(DIGITS_PATTERN) | fnum_v.isNull()), F.lit("bad_file_num"))
              .when((dt != "") & (~dt.rlike(DATE_PATTERN) | dt_v.isNull()), F.lit("bad_transaction_dt"))
              .when((amt != "") & (~amt.rlike(AMOUNT_PATTERN) | amt_v.isNull()), F.lit("bad_transaction_amt")))
    kind = (F.when(F.col("text") == "", F.lit("empty"))
            .when(_field(0) == HEADER_FIRST_FIELD, F.lit("header"))
            .when(reason.isNull(), F.lit("valid"))
            .otherwise(F.lit("invalid")))
    df = df.withColumn("kind", kind).withColumn(
        "reason", F.when(F.col("kind") == "invalid", reason))
    typed = {
        "transaction_dt": dt_v, "transaction_amt": amt_v, "file_num": fnum_v, "sub_id": sub_v,
    }
    values = []
    for name in LINE_FIELDS:
        v = typed.get(name, _blank_to_null(raw[name]))
        values.append(F.when(F.col("kind") == "valid", v).alias(name))
    return df.select("file_name", "line_no", "line", "text", "kind", "reason", *values)


def parsed_records(classified: DataFrame) -> DataFrame:
    """The valid lines as typed records: (file_name, line_no) and the 21 fields."""
    return classified.where(F.col("kind") == "valid").select(*PARSED_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The invalid lines as read, with the first rule each breaks."""
    return classified.where(F.col("kind") == "invalid").select("file_name", "line_no", "line", "reason")


def line_quality(classified: DataFrame) -> DataFrame:
    """Per file: lines, header/empty/valid/invalid lines, and lines repeating an earlier line's text.

    A text seen c times in a file contributes c - 1 repeats, so the repeat count
    is a sum over (file, text) groups: no window ordered by line number and no
    hot group collected in one task.
    """
    per_text = classified.groupBy("file_name", "text").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in ("header", "empty", "valid", "invalid")])
    return per_text.groupBy("file_name").agg(
        F.sum("n").cast("long").alias("lines"),
        F.sum("header").cast("long").alias("header_lines"),
        F.sum("empty").cast("long").alias("empty_lines"),
        F.sum("valid").cast("long").alias("valid_lines"),
        F.sum("invalid").cast("long").alias("invalid_lines"),
        F.sum(F.col("n") - 1).cast("long").alias("repeated_lines"))


def latest_per_record(parsed: DataFrame) -> DataFrame:
    """One parsed record per sub_id: the one at the greatest (file_name, line_no).

    ``max_by`` over the position is a partial aggregate, so a record id
    repeated many times is combined before the shuffle.
    """
    pos = F.struct("file_name", "line_no")
    return (parsed.groupBy("sub_id")
            .agg(F.max_by(F.struct(*LINE_FIELDS), pos).alias("r"))
            .select(*[F.col("r." + c).alias(c) for c in LINE_FIELDS]))


def merge_records(con: DataFrame, batch: DataFrame, batch_ts: Column) -> DataFrame:
    """Contributions with every record of ``batch`` replacing all rows of its sub_id.

    Rows whose sub_id is absent from the batch stay as they are, repeats
    included; each batch record is added once with ``load_ts = batch_ts``.
    Applying the same batch again yields the same table.
    """
    ids = batch.select(F.col("sub_id").alias("__sub"))
    kept = con.join(ids, con["sub_id"] == ids["__sub"], "left_anti")
    added = batch.select(*LINE_FIELDS, batch_ts.cast("timestamp").alias("load_ts"))
    return kept.unionByName(added.select(*con.columns))
