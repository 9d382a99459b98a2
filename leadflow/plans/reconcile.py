"""What became of each call: calls paired with the leads of the same caller
and account.

``reconcile_calls`` is the full pairing (a caller with m calls and n leads
gives m x n rows, by definition). ``call_master`` is one row per call with
the distinct details of its leads; it never materialises the pairs: leads are
first reduced to one row of distinct-value arrays per (caller, account), and
each distinct call key then joins that single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.temporal import CENTRAL, instant_to_wall_clock, time_of_day_text
from leadflow.lake import stored
from leadflow.operators.relational import distinct_sorted

RECONCILE_COLUMNS = ("call_date", "att_connected", "att_callerid", "toll_af_acct", "att_af_acct",
                     "att_caller_state", "practice_id", "af_practice", "client_lead_id",
                     "client_comp_name", "lead_delivery_date", "caller_phone", "caller_name",
                     "delivery_code", "processed", "af_dispo", "af_logs")

# call_master array columns: (output, source column of the paired rows).
MASTER_ARRAYS = (("deliveries", "delivery_code"), ("practice_ids", "practice_id"),
                 ("clients", "af_practice"), ("client_lead_ids", "client_lead_id"),
                 ("client_comp_name", "client_comp_name"), ("caller_phone_given", "caller_phone"),
                 ("caller_name", "caller_name"), ("lead_delivery_dates", "lead_delivery_date"),
                 ("processed", "processed"), ("af_dispos", "af_dispo"), ("af_logs", "af_logs"))

MASTER_KEYS = ("af_group", "connect_date", "connect_time", "caller_number", "toll_dialed",
               "att_caller_state")


def call_side(calls: DataFrame, tz: str = CENTRAL) -> DataFrame:
    """Typed calls with reconciliation column names."""
    return calls.select(
        "call_date", instant_to_wall_clock(F.col("connected"), tz).alias("att_connected"),
        F.col("number_orig").alias("att_callerid"), F.col("number_dial").alias("toll_af_acct"),
        F.col("acct_af").alias("att_af_acct"), F.col("state").alias("att_caller_state"))


def practice_attributes(practices: DataFrame) -> DataFrame:
    return practices.select("practice_id", "af_practice",
                            F.col("lead_ref_id").alias("client_lead_id"),
                            F.col("lead_company").alias("client_comp_name"))


def _match(calls: DataFrame, leads: DataFrame):
    return ((calls["att_callerid"] == leads["callerid"])
            & (calls["att_af_acct"] == leads["af_acct"]))


def reconcile_calls(calls: DataFrame, leads: DataFrame, practices: DataFrame,
                    tz: str = CENTRAL) -> DataFrame:
    """Every call with every eligible lead of the same caller and account,
    plus unmatched calls and unmatched leads, with practice attributes.

    Written as matched pairs plus the two unmatched sides rather than one
    full outer join: adaptive execution can split a hot (caller, account)
    key across tasks in inner and anti joins, never in a full outer join.
    """
    return _with_practices(_paired(calls, leads, tz), practices)


def _with_practices(paired: DataFrame, practices: DataFrame) -> DataFrame:
    return paired.join(practice_attributes(practices), "practice_id", "left").select(*RECONCILE_COLUMNS)


def _paired(calls: DataFrame, leads: DataFrame, tz: str) -> DataFrame:
    c = call_side(calls, tz)
    lead_cols = [F.col(x) for x in leads.columns]
    pairs = c.join(leads, _match(c, leads), "inner").select(*c.columns, *lead_cols)
    lead_keys = _lead_keys(leads).toDF("att_callerid", "att_af_acct")
    calls_only = c.join(lead_keys, ["att_callerid", "att_af_acct"], "left_anti")
    leads_only = unmatched_leads(calls, leads)
    return pairs.unionByName(calls_only, allowMissingColumns=True).unionByName(leads_only, allowMissingColumns=True)


def paired_in_buckets(calls: DataFrame, leads: DataFrame, tz: str = CENTRAL) -> DataFrame:
    """Full outer pairing of calls and leads that both lie in buckets of caller
    and account: each task reads one bucket of either side and nothing is shuffled."""
    c = call_side(calls, tz)
    return c.join(leads, _match(c, leads), "full_outer")


def reconcile_bucketed_calls(calls: DataFrame, leads: DataFrame, practices: DataFrame, tz: str = CENTRAL) -> DataFrame:
    """``reconcile_calls`` of tables in buckets of caller and account.

    A bucket can't be split among tasks. Withheld callers, who all share the
    number 0, are therefore paired apart, by joins that can be.
    """
    withheld = F.col("number_orig").eqNullSafe(F.lit(0)), F.col("callerid").eqNullSafe(F.lit(0))
    paired = paired_in_buckets(calls.where(~withheld[0]), leads.where(~withheld[1]), tz) \
        .unionByName(_paired(calls.where(withheld[0]), leads.where(withheld[1]), tz))
    return _with_practices(paired, practices)


def _lead_details(leads: DataFrame, practices: DataFrame) -> DataFrame:
    return leads.join(practice_attributes(practices), "practice_id", "left")


def call_master(calls: DataFrame, leads: DataFrame, practices: DataFrame,
                tz: str = CENTRAL) -> DataFrame:
    """One row per call key with the distinct details of its leads; all
    unmatched leads fall into one row with NULL call keys.

    Leads are reduced once to one stored row of arrays per (caller, account);
    the distinct call keys left-join that table, so adaptive skew handling can
    split a hot caller's calls across tasks. The details of leads without a
    call form the NULL-key row; each task sends every distinct value once.
    """
    details = _lead_details(leads, practices)
    per_caller = stored(details.groupBy("callerid", "af_acct").agg(
        *[distinct_sorted(src).alias(out) for out, src in MASTER_ARRAYS]), "lead-details")
    keys = call_side(calls, tz).select(
        F.col("att_af_acct").alias("af_group"), F.col("call_date").alias("connect_date"),
        "att_connected", F.col("att_callerid").alias("caller_number"),
        F.col("toll_af_acct").alias("toll_dialed"), "att_caller_state").distinct()
    matched = keys.join(per_caller, (keys["caller_number"] == per_caller["callerid"])
                        & (keys["af_group"] == per_caller["af_acct"]), "left")
    call_rows = matched.select(
        "af_group", "connect_date", time_of_day_text("att_connected").alias("connect_time"),
        "caller_number", "toll_dialed", "att_caller_state",
        *[out for out, _ in MASTER_ARRAYS])
    orphan = (_lead_details(unmatched_leads(calls, leads), practices)
              .groupBy().agg(*[distinct_sorted(src).alias(out) for out, src in MASTER_ARRAYS],
                             F.count(F.lit(1)).alias("_n"))
                       .where(F.col("_n") > 0)
                       .select(*[F.lit(None).cast(t).alias(k) for k, t in
                                 (("af_group", "int"), ("connect_date", "date"),
                                  ("connect_time", "string"), ("caller_number", "bigint"),
                                  ("toll_dialed", "bigint"), ("att_caller_state", "string"))],
                               *[out for out, _ in MASTER_ARRAYS]))
    return call_rows.unionByName(orphan)


def call_master_from_pairs(reconciled: DataFrame) -> DataFrame:
    """call_master grouped directly from reconcile_calls rows; the plain
    definition, used to check the pre-aggregated form."""
    grouped = reconciled.groupBy(
        F.col("att_af_acct").alias("af_group"), F.col("call_date").alias("connect_date"),
        "att_connected", F.col("att_callerid").alias("caller_number"),
        F.col("toll_af_acct").alias("toll_dialed"), "att_caller_state").agg(
        *[distinct_sorted(src).alias(out) for out, src in MASTER_ARRAYS])
    return grouped.select("af_group", "connect_date",
                          time_of_day_text("att_connected").alias("connect_time"),
                          "caller_number", "toll_dialed", "att_caller_state",
                          *[out for out, _ in MASTER_ARRAYS])


def _call_keys(calls: DataFrame) -> DataFrame:
    """Distinct (callerid, af_acct) of the calls, stored: adaptive execution
    splits a hot key only where the other side isn't aggregated just before the join."""
    return stored(calls.where(F.col("number_orig").isNotNull() & F.col("acct_af").isNotNull())
                       .select(F.col("number_orig").alias("callerid"), F.col("acct_af").alias("af_acct"))
                       .distinct(), "call-keys")


def _lead_keys(leads: DataFrame) -> DataFrame:
    """Distinct (number_orig, acct_af) of the leads, stored for the same reason."""
    return stored(leads.where(F.col("callerid").isNotNull() & F.col("af_acct").isNotNull())
                       .select(F.col("callerid").alias("number_orig"), F.col("af_acct").alias("acct_af"))
                       .distinct(), "lead-keys")


def unmatched_leads(calls: DataFrame, leads: DataFrame) -> DataFrame:
    """Eligible live leads that no call matches, repeats included."""
    return leads.join(_call_keys(calls), ["callerid", "af_acct"], "left_anti").select(*leads.columns)


def calls_without_leads(calls: DataFrame, leads: DataFrame) -> DataFrame:
    """Calls without an eligible live lead of the same caller and account."""
    return calls.join(_lead_keys(leads), ["number_orig", "acct_af"], "left_anti").select(*calls.columns)


def flag_matched_calls(calls: DataFrame, leads: DataFrame) -> DataFrame:
    """Calls with ``matched``: whether an eligible lead of the same caller
    and account exists. Lead keys are distinct, so the join never multiplies
    calls."""
    keys = _lead_keys(leads).withColumn("matched", F.lit(True))
    return (calls.join(keys, ["number_orig", "acct_af"], "left")
                 .withColumn("matched", F.coalesce(F.col("matched"), F.lit(False))))


def lead_source_call_asof(calls: DataFrame, leads: DataFrame, tz: str = CENTRAL) -> DataFrame:
    """Each lead with the latest call by the same caller to the same account
    at or before the lead was processed (ties: the smallest toll).

    An as-of join without pairing, split by day so that a hot caller and
    account spreads over many tasks:

    1. within each (caller, account, local day) calls and leads form one
       time-ordered sequence and each lead takes the last call before it
       (calls sort before leads at the same instant; among calls of one
       instant the smallest toll sorts last);
    2. a lead with no such call that day takes the last call of the latest
       earlier day, found in a sequence of one summary row per key and day.

    Calls of callers with no lead are dropped before any shuffle.
    """
    keys = ["callerid", "af_acct"]
    c = (calls.join(_lead_keys(leads), ["number_orig", "acct_af"], "left_semi")
              .select(F.col("number_orig").alias("callerid"), F.col("acct_af").alias("af_acct"),
                      instant_to_wall_clock(F.col("connected"), tz).alias("t"),
                      F.col("number_dial").alias("toll"))
              .withColumn("day", F.to_date("t")))
    lead_cols = ["af_acct", "callerid", "practice_id", "delivery_code", "processed", "lead_delivery_date"]
    matchable = (leads.where(F.col("callerid").isNotNull() & F.col("af_acct").isNotNull()
                             & F.col("processed").isNotNull())
                      .select(*lead_cols).withColumn("day", F.to_date("processed")))
    unmatchable = (leads.where(F.col("callerid").isNull() | F.col("af_acct").isNull()
                               | F.col("processed").isNull()).select(*lead_cols))

    # 1. same-day as-of
    call_events = c.select(*keys, "day", "t", F.lit(0).alias("kind"), "toll",
                           *[F.lit(None).cast(matchable.schema[x].dataType).alias(x)
                             for x in ("practice_id", "delivery_code", "processed", "lead_delivery_date")])
    lead_events = matchable.select(*keys, "day", F.col("processed").alias("t"), F.lit(1).alias("kind"),
                                   F.lit(None).cast("bigint").alias("toll"), "practice_id",
                                   "delivery_code", "processed", "lead_delivery_date")
    w = (Window.partitionBy(*keys, "day")
               .orderBy("t", "kind", F.col("toll").desc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last_call = F.last(F.when(F.col("kind") == 0, F.struct(F.col("t").alias("at"), "toll")),
                       ignorenulls=True).over(w)
    same_day = (call_events.unionByName(lead_events).withColumn("_call", last_call)
                           .where(F.col("kind") == 1))

    # 2. latest call of an earlier day, over one row per key and day
    daily = (c.groupBy(*keys, "day")
              .agg(F.max_by(F.struct(F.col("t").alias("at"), "toll"),
                            F.struct("t", -F.col("toll"))).alias("_last"))
              .withColumn("kind", F.lit(1)))
    lead_days = (same_day.where(F.col("_call").isNull()).select(*keys, "day").distinct()
                         .withColumn("kind", F.lit(0))
                         .withColumn("_last", F.lit(None).cast(daily.schema["_last"].dataType)))
    wd = (Window.partitionBy(*keys).orderBy("day", "kind")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (daily.unionByName(lead_days)
                    .withColumn("_prev", F.last("_last", ignorenulls=True).over(wd))
                    .where(F.col("kind") == 0).select(*keys, "day", "_prev"))

    tied = (same_day.join(earlier, [*keys, "day"], "left")
                    .withColumn("_c", F.coalesce("_call", "_prev"))
                    .select(*lead_cols, F.col("_c.at").alias("call_connected"),
                            F.col("_c.toll").alias("call_toll")))
    out = tied.unionByName(unmatchable.select(
        *lead_cols, F.lit(None).cast("timestamp_ntz").alias("call_connected"),
        F.lit(None).cast("bigint").alias("call_toll")))
    lag = F.timestamp_diff("SECOND", F.col("call_connected"), F.col("processed"))
    return out.withColumn("lag_seconds", lag.cast("bigint"))
