"""Learned and statistical jobs: donor-type classifier, receipt anomaly scores and receipt forecasts.

All three are distributed: the classifier is a Spark ML pipeline (hashed traits
and naive Bayes, trained in one aggregation pass), the
anomaly scores use mergeable quantile sketches per filer, and the forecast
fits each candidate's trend from grouped sums (closed-form least squares), so
no series or group is ever collected to the driver or to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.expressions import ENTITY_CODES
from flowlens.operators.relational import safe_ratio
from flowlens.session import work_root

AMT = "transaction_amt"

# ---- donor type ------------------------------------------------------------------------------

HASH_FEATURES = 1 << 16
SMOOTHING = 0.1


def _with_traits(records: DataFrame) -> DataFrame:
    """Add ``traits``: words and word pairs of the name, and how the record's other fields look.

    Committees, companies and parties are told by their names, candidates by the transaction type.
    """
    words = F.filter(F.split(F.lower(F.coalesce("name", F.lit(""))), r"[^a-z0-9]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, 1_000), lambda w, after: F.concat_ws("_", w, F.coalesce(after, F.lit("end"))))
    looks = F.array(*(F.concat(F.lit(f"{name}="), F.lower(F.coalesce(value.cast("string"), F.lit("")))) for name, value in (
        ("comma", F.contains("name", F.lit(","))), ("employed", F.col("employer").isNotNull()), ("type", F.col("transaction_tp")), ("occupation", F.col("occupation")))))
    return records.withColumn("traits", F.concat(words, pairs, looks))


def coded_records(records: DataFrame) -> DataFrame:
    """One row per record id of those with a known entity type code (exact, upper-case)."""
    return records.dropDuplicates(["sub_id"]).where(F.col("entity_tp").isin(ENTITY_CODES))


def is_held_out(zip_code: str = "zip_code") -> F.Column:
    """A fixed fifth of the ZIP areas, whose records can measure a model that has not seen them."""
    return F.coalesce(F.substring(zip_code, 5, 1).isin("0", "5"), F.lit(False))


def train_entity_type_model(coded: DataFrame) -> PipelineModel:
    """Naive Bayes over the traits of ``coded`` records."""
    traits = _with_traits(coded).select("traits", "entity_tp").persist()
    try:
        return Pipeline(stages=[
            HashingTF(inputCol="traits", outputCol="features", numFeatures=HASH_FEATURES, binary=True),
            StringIndexer(inputCol="entity_tp", outputCol="label", stringOrderType="alphabetAsc"),
            NaiveBayes(smoothing=SMOOTHING)]).fit(traits)
    finally:
        traits.unpersist()


def predicted_entity_types(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Add ``predicted_entity_tp`` and ``confidence``; the records' own codes are not looked at."""
    hashing, codes, bayes = model.stages
    scored = bayes.transform(hashing.transform(_with_traits(records)))
    code = F.array(*map(F.lit, codes.labels))[F.col("prediction").cast("int")]
    return scored.withColumns({"predicted_entity_tp": code, "confidence": F.array_max(vector_to_array("probability"))}).select(
        *records.columns, "predicted_entity_tp", "confidence")


def entity_type_accuracy(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source and code: held-out records, records given the code, those in both, recall and precision.

    The model learns from the records of all ``sources`` outside the held-out ZIP areas.
    """
    columns = ["sub_id", "entity_tp", "name", "employer", "occupation", "transaction_tp", "zip_code"]
    coded = None
    for source, records in sources.items():
        own = coded_records(records).select(*columns, F.lit(source).alias("source"))
        coded = own if coded is None else coded.union(own)
    predicted = predicted_entity_types(train_entity_type_model(coded.where(~is_held_out())), coded.where(is_held_out()))
    counted = predicted.groupBy("source", "entity_tp", "predicted_entity_tp").agg(F.count("*").alias("n"))
    both = counted.select("source", F.explode(F.array(
        F.struct(F.col("entity_tp").alias("code"), F.col("n").alias("records"), F.lit(0).cast("long").alias("predicted"),
                 F.when(F.col("entity_tp") == F.col("predicted_entity_tp"), F.col("n")).otherwise(0).alias("correct")),
        F.struct(F.col("predicted_entity_tp").alias("code"), F.lit(0).cast("long").alias("records"), F.col("n").alias("predicted"), F.lit(0).cast("long").alias("correct")))).alias("part"))
    every = predicted.sparkSession.createDataFrame([(s, c, 0, 0, 0) for s in sources for c in ENTITY_CODES], "source string, code string, records long, predicted long, correct long")
    totals = both.select("source", "part.*").union(every).groupBy("source", F.col("code").alias("entity_tp")).agg(*(F.sum(c).alias(c) for c in ("records", "predicted", "correct")))
    return totals.withColumns({"recall": safe_ratio(F.col("correct"), F.col("records")), "precision": safe_ratio(F.col("correct"), F.col("predicted"))})


def fill_entity_types(model: PipelineModel, con: DataFrame) -> DataFrame:
    """Records whose entity_tp is blank, NULL or not a known code, with the predicted code."""
    unknown = con.dropDuplicates(["sub_id"]).where(F.col("entity_tp").isNull() | ~F.col("entity_tp").isin(ENTITY_CODES))
    return predicted_entity_types(model, unknown).select(
        "sub_id", "cmte_id", "name", "employer", "occupation", "transaction_tp", F.col("entity_tp").alias("raw_entity_tp"), "predicted_entity_tp", "confidence")


# ---- anomaly scores --------------------------------------------------------------------------

SKETCH_ACCURACY = 10_000
MAD_SCALE = 1.4826  # makes the median absolute deviation comparable to a standard deviation
FLAG_SCORE = 3.5
#: Least spreads, for filers whose gifts are mostly equal: about a third of an amount, and half a gift per donor.
LEAST_SPREAD, LEAST_GIFT_SPREAD = 0.3, 0.5


def _robust_z(value: F.Column, median: F.Column, mad: F.Column, least: float) -> F.Column:
    return F.abs(value - median) / (F.lit(MAD_SCALE) * F.greatest(mad, F.lit(least)))


def amount_anomaly_scores(ded: DataFrame, cycle_start: str = "2019-01-01", cycle_end: str = "2020-12-31") -> DataFrame:
    """Per deduplicated receipt: robust z-scores of its (log) amount within its filer and of the donor's
    number of gifts to that filer, an out-of-cycle date flag, and the combined score.

    Medians and deviations come from ``percentile_approx`` (a bounded, mergeable
    sketch), so the filer that takes a tenth of all receipts is summarized
    map-side like any other.
    """
    # amounts are compared on a signed log scale: gifts span six orders of magnitude
    a = F.col(AMT).cast("double")
    rows = ded.where(F.col(AMT).isNotNull()).withColumn("__a", F.signum(a) * F.log1p(F.abs(a)))
    gifts = (rows.where(F.col("unique_donor").isNotNull()).groupBy("cmte_id", "unique_donor")
             .agg(F.count(F.lit(1)).alias("donor_gifts")))
    work_root(ded.sparkSession)
    # read three times below, and the deduplication would be repeated each time
    rows = rows.join(gifts, ["cmte_id", "unique_donor"], "left").checkpoint()
    med = rows.groupBy("cmte_id").agg(
        F.percentile_approx("__a", 0.5, SKETCH_ACCURACY).alias("__med"),
        F.percentile_approx("donor_gifts", 0.5, SKETCH_ACCURACY).alias("__gmed"))
    rows = rows.join(med, "cmte_id")
    mad = rows.groupBy("cmte_id").agg(
        F.percentile_approx(F.abs(F.col("__a") - F.col("__med")), 0.5, SKETCH_ACCURACY).alias("__mad"),
        F.percentile_approx(F.abs(F.col("donor_gifts") - F.col("__gmed")), 0.5, SKETCH_ACCURACY).alias("__gmad"))
    rows = rows.join(mad, "cmte_id")
    dt = F.col("transaction_dt")
    out_of_cycle = dt.isNull() | (dt < F.lit(cycle_start).cast("date")) | (dt > F.lit(cycle_end).cast("date"))
    amount_z = _robust_z(F.col("__a"), F.col("__med"), F.col("__mad"), LEAST_SPREAD)
    donor_z = _robust_z(F.col("donor_gifts").cast("double"), F.col("__gmed").cast("double"),
                        F.col("__gmad").cast("double"), LEAST_GIFT_SPREAD)
    scored = rows.select(
        "cmte_id", "tran_id", "state", "entity_tp", "unique_donor", "transaction_dt", AMT,
        (F.signum("__med") * F.expm1(F.abs(F.col("__med")))).alias("filer_median_amt"), amount_z.alias("amount_z"),
        "donor_gifts", donor_z.alias("donor_gifts_z"), out_of_cycle.alias("out_of_cycle"))
    score = F.greatest(F.coalesce("amount_z", F.lit(0.0)), F.coalesce("donor_gifts_z", F.lit(0.0)),
                       F.when(F.col("out_of_cycle"), F.lit(FLAG_SCORE)).otherwise(F.lit(0.0)))
    return scored.withColumn("score", score).withColumn("flagged", F.col("score") >= FLAG_SCORE)


# ---- forecast --------------------------------------------------------------------------------

FIT_DAYS = 56
HORIZON_DAYS = 28


def receipts_forecast(rows: DataFrame, keys: Sequence[str], end_date: str,
                      fit_days: int = FIT_DAYS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per key, a linear trend of daily amount over the last ``fit_days`` days, projected
    ``horizon`` days past the end of the data (forecasts below zero are clipped to zero).

    Days without receipts count as zero.  The fit uses the grouped sums of x, y,
    x*y and x*x over the observed days and adds the zero days in closed form, so
    no per-key series is materialized.  ``end_date`` (``YYYY-MM-DD``) is the
    last day of data; receipts dated after it are outside the fit.  Keys without a
    receipt in these days get a forecast of zero; rows without a date or amount only name their key.
    """
    end = F.lit(end_date).cast("date")
    x = F.datediff("transaction_dt", end).cast("double") + fit_days
    amount = F.when((x > 0) & (x <= fit_days), F.col(AMT).cast("double"))
    n = float(fit_days)
    sx = n * (n + 1) / 2.0
    sxx = n * (n + 1) * (2 * n + 1) / 6.0
    fit = rows.groupBy(*keys).agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias("__sy"), F.coalesce(F.sum(x * amount), F.lit(0.0)).alias("__sxy"))
    slope = (F.lit(n) * F.col("__sxy") - F.lit(sx) * F.col("__sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("__sy") - slope * F.lit(sx)) / F.lit(n)
    fit = fit.select(*keys, end.alias("__end"), slope.alias("slope_per_day"), intercept.alias("__b"),
                     (F.col("__sy") / F.lit(n)).alias("mean_daily_amount"))
    days = F.sequence(F.lit(1), F.lit(horizon))
    out = fit.select(*keys, "__end", "slope_per_day", "__b", "mean_daily_amount", F.explode(days).alias("h"))
    return out.select(
        *keys, F.date_add("__end", F.col("h")).alias("forecast_date"), F.col("h").alias("days_ahead"),
        F.greatest(F.lit(0.0), F.col("__b") + F.col("slope_per_day") * (F.lit(n) + F.col("h"))).alias("forecast_amount"),
        "mean_daily_amount", "slope_per_day")
