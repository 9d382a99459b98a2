"""The billing ledger: validated billables appended once, with a stable id.

A ledger row records one billed lead: the caller, the toll the caller
dialed, the campaign (answering-service account), the practice, the caller's
names, when and through which channel the lead was first delivered. Rows
missing a required field or carrying an unknown delivery code are kept out
and reported, never silently dropped. The id is a 64-bit hash of the billing
key, so appending the same billables again adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.functions.domains import DELIVERY_CODES
from leadflow.functions.temporal import CENTRAL, instant_to_wall_clock
from leadflow.plans import leads as lead_plans
from leadflow.plans.reconcile import lead_source_call_asof

LEDGER_SCHEMA = T.StructType([
    T.StructField("client_callerid", T.LongType(), False),
    T.StructField("toll_dialed", T.LongType(), False),
    T.StructField("campaign_id", T.IntegerType(), False),
    T.StructField("practice_id", T.IntegerType(), False),
    T.StructField("names", T.ArrayType(T.StringType()), True),
    T.StructField("lead_delivery_date", T.TimestampNTZType(), False),
    T.StructField("lead_delivery_code", T.StringType(), False),
    T.StructField("id", T.LongType(), False),
])

REQUIRED = ("client_callerid", "toll_dialed", "campaign_id", "practice_id", "lead_delivery_date",
            "lead_delivery_code")

KEY = ["af_acct", "callerid", "practice_id", "af_practice"]


def deliveries_with_toll(calls: DataFrame, live: DataFrame, history: DataFrame,
                         cutover: dt.date = lead_plans.CUTOVER, tz: str = CENTRAL) -> DataFrame:
    """Spliced deliveries with the toll dialed: history carries it; a live
    lead takes the toll of the caller's latest call at or before it."""
    live_rows = (lead_source_call_asof(calls, live, tz)
                 .where(F.col("lead_delivery_date") >= F.lit(cutover))
                 .select("af_acct", "callerid", "practice_id", "delivery_code", "processed",
                         "lead_delivery_date", F.col("call_toll").alias("toll")))
    old = (history.where(F.col("lead_delivery_date") < F.lit(cutover))
                  .select("af_acct", "callerid", F.col("af_prac_id").alias("practice_id"),
                          "delivery_code", instant_to_wall_clock(F.col("processed"), tz).alias("processed"),
                          "lead_delivery_date", "toll"))
    return live_rows.unionByName(old)


def ledger_candidates(billables: DataFrame, deliveries: DataFrame, calls: DataFrame, history: DataFrame,
                      practices: DataFrame, cutover: dt.date = lead_plans.CUTOVER) -> DataFrame:
    """One ledger row per unique billable that ``ledger_rejects`` doesn't list, from its earliest delivery.

    The toll is that of the earliest delivery with a known one, or else of the
    caller's first call to the account, which then came after the lead.
    """
    names = practices.select("practice_id", "af_practice")
    order = F.struct("lead_delivery_date", "processed")
    first = (deliveries.join(names, "practice_id", "left")
                       .groupBy(*KEY)
                       .agg(F.min_by(F.struct("processed", "lead_delivery_date"), order).alias("first"),
                            *(F.min_by(c, F.struct(F.col(c).isNull(), "lead_delivery_date", "processed")).alias(c) for c in ("delivery_code", "toll"))))
    checked = with_missing_fields(billables, calls, history, cutover).where(F.size("missing_fields") == 0)
    joined = checked.alias("b").join(first.alias("d"), F.expr(" AND ".join(f"b.{k} <=> d.{k}" for k in KEY)), "left")
    when = F.coalesce(F.col("first.processed"), F.col("first.lead_delivery_date").cast("timestamp_ntz"))
    return joined.select(
        F.col("b.callerid").alias("client_callerid"), F.coalesce("d.toll", "called").alias("toll_dialed"),
        F.col("b.af_acct").alias("campaign_id"), F.col("b.practice_id").alias("practice_id"),
        F.col("caller_names").alias("names"), when.alias("lead_delivery_date"),
        F.col("d.delivery_code").alias("lead_delivery_code"), F.xxhash64(*(f"b.{k}" for k in KEY)).alias("id"))


def validate(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split candidates into valid rows and rejects with their reasons."""
    problems = F.filter(F.array(
        *[F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in REQUIRED],
        F.when(F.col("lead_delivery_code").isNotNull()
               & ~F.col("lead_delivery_code").isin(*DELIVERY_CODES),
               F.lit("unknown lead_delivery_code"))), lambda x: x.isNotNull())
    checked = candidates.withColumn("problems", problems)
    valid = checked.where(F.size("problems") == 0).drop("problems")
    rejects = checked.where(F.size("problems") > 0)
    return valid, rejects


def with_missing_fields(billables: DataFrame, calls: DataFrame, history: DataFrame,
                        cutover: dt.date = lead_plans.CUTOVER) -> DataFrame:
    """Unique billables with the names of the required fields they lack
    (``missing_fields``), and ``called``, the toll of the caller's first call to the account.

    The toll is known from a historical delivery of the billable or from any call
    of its caller to its account. Both sides are reduced to distinct keys first, so
    a frequent caller adds one row to each join.
    """
    delivered = (history.where((F.col("lead_delivery_date") < F.lit(cutover)) & F.col("toll").isNotNull())
                        .select(F.col("af_acct").alias("h_acct"), F.col("callerid").alias("h_caller"),
                                F.col("af_prac_id").alias("h_practice"), F.lit(True).alias("delivered")).distinct())
    called = (calls.where(F.col("number_orig").isNotNull() & F.col("acct_af").isNotNull())
                   .groupBy(F.col("acct_af").alias("af_acct"), F.col("number_orig").alias("callerid"))
                   .agg(F.min_by("number_dial", F.struct("connected", "number_dial")).alias("called")))
    same = (F.col("af_acct").eqNullSafe(F.col("h_acct")) & F.col("callerid").eqNullSafe(F.col("h_caller"))
            & F.col("practice_id").eqNullSafe(F.col("h_practice")))
    known = billables.join(called, ["af_acct", "callerid"], "left").join(delivered, same, "left")
    lacks = {"client_callerid": F.col("callerid").isNull(),
             "toll_dialed": F.col("called").isNull() & F.col("delivered").isNull(),
             "campaign_id": F.col("af_acct").isNull(),
             "practice_id": F.col("practice_id").isNull(),
             "lead_delivery_date": F.col("first_lead_delivery_date").isNull(),
             "lead_delivery_code": F.col("delivery_codes").isNull()}
    missing = F.filter(F.array(*[F.when(lacks[name], F.lit(name)) for name in REQUIRED]), lambda x: x.isNotNull())
    return known.withColumn("missing_fields", missing).select(*billables.columns, "called", "missing_fields")


def ledger_rejects(billables: DataFrame, calls: DataFrame, history: DataFrame,
                   cutover: dt.date = lead_plans.CUTOVER) -> DataFrame:
    """Unique billables that lack a field the ledger requires; all others are in the ledger."""
    return (with_missing_fields(billables, calls, history, cutover).where(F.size("missing_fields") > 0)
            .select("af_acct", "callerid", "practice_id", "af_practice", "first_lead_delivery_date",
                    "caller_names", "caller_phones", "delivery_codes", "missing_fields"))


def append_to_ledger(spark: SparkSession, candidates: DataFrame, ledger_path: str,
                     rejects_path: str) -> DataFrame:
    """Append valid candidates whose billing key the ledger does not hold yet; write
    the rejects of this run; returns the ledger."""
    valid, rejects = validate(candidates)
    try:
        # The id is a hash of the key: equal ids may, though rarely, name different billables.
        held = ["id", "campaign_id", "client_callerid", "practice_id"]
        existing = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).select(*held)
        new = valid.join(existing, held, "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        new = valid
    typed = new.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])
    typed = typed.checkpoint()
    typed.write.mode("append").parquet(ledger_path)
    rejects.write.mode("overwrite").parquet(rejects_path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
