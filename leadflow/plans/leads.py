"""Eligible leads across channels and history, and the billing reports.

* ``gather_leads``: eligible answering-service and web-form deliveries in one
  ten-column shape (bag union; repeats stay).
* ``gather_all_leads``: history before the cutover spliced with live leads on
  or after it.
* ``unique_billables``: one row per account, caller, practice id and practice
  name with the first delivery date and the distinct details of every
  delivery. Billing never expires: a repeat caller is billed once.
* ``client_billables``: unique billables of known practices with the client's
  reference id and company in front.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.temporal import CENTRAL, instant_to_wall_clock
from leadflow.operators.relational import distinct_sorted

CUTOVER = dt.date(2022, 11, 4)

LEAD_COLUMNS = ("af_acct", "lead_delivery_date", "practice_id", "callerid", "caller_name",
                "caller_phone", "processed", "af_logs", "af_dispo", "delivery_code")

ALL_LEAD_COLUMNS = ("af_acct", "lead_delivery_date", "practice_id", "callerid", "caller_name",
                    "processed", "delivery_code", "af_dispo", "af_logs", "caller_phone")

BILLABLE_ARRAYS = (("caller_names", "caller_name"), ("caller_phones", "caller_phone"),
                   ("lead_delivery_dates", "lead_delivery_date"),
                   ("delivery_codes", "delivery_code"), ("processed", "processed"),
                   ("af_dispos", "af_dispo"), ("af_logs", "af_logs"))

BILLABLE_COLUMNS = ("first_lead_delivery_date", "af_acct", "callerid", "caller_names",
                    "practice_id", "af_practice", "caller_phones", "lead_delivery_dates",
                    "delivery_codes", "processed", "af_dispos", "af_logs")


def message_leads(messages: DataFrame) -> DataFrame:
    """Messages with a real practice and a caller id, in lead shape."""
    eligible = messages.where(F.col("practice_id").isNotNull() & (F.col("practice_id") != 0)
                              & F.col("callerid").isNotNull())
    return eligible.select(
        F.col("acct").alias("af_acct"), F.col("call_date").alias("lead_delivery_date"),
        "practice_id", "callerid", "caller_name", F.col("phone").alias("caller_phone"),
        F.col("connected").alias("processed"), F.col("history").alias("af_logs"),
        F.col("dispo").alias("af_dispo"), F.lit("AF").alias("delivery_code"))


def form_leads(forms: DataFrame) -> DataFrame:
    """Form submissions with practice, name, account and caller, in lead
    shape. Practice 0 passes."""
    eligible = forms.where(F.col("practice_id").isNotNull() & F.col("lead_name").isNotNull()
                           & F.col("af_acct").isNotNull() & F.col("af_msg_id").isNotNull())
    return eligible.select(
        "af_acct", "lead_delivery_date", "practice_id", F.col("af_msg_id").alias("callerid"),
        F.col("lead_name").alias("caller_name"), F.col("lead_phone").alias("caller_phone"),
        F.col("submitted").alias("processed"), F.lit(None).cast("string").alias("af_logs"),
        F.lit(None).cast("string").alias("af_dispo"), F.lit("IH").alias("delivery_code"))


def gather_leads(messages: DataFrame, forms: DataFrame) -> DataFrame:
    """Eligible live leads of both channels (bag union)."""
    return message_leads(messages).unionByName(form_leads(forms)).select(*LEAD_COLUMNS)


def ineligible_leads(messages: DataFrame, forms: DataFrame) -> DataFrame:
    """Messages and labelled form submissions that :func:`gather_leads` leaves
    out, with the names of the fields that keep each out (``missing``) and what
    the source says about the practice (``practice_text``)."""
    def missing(**absent: Column) -> Column:
        return F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in absent.items()]), lambda x: x.isNotNull())

    practice = F.col("practice_id")
    from_messages = messages.select(
        F.lit("AF").alias("delivery_code"), F.col("acct").alias("af_acct"),
        F.col("call_date").alias("lead_delivery_date"), F.col("connected").alias("processed"), "practice_id",
        F.col("client").alias("practice_text"), "callerid", "caller_name", F.col("phone").alias("caller_phone"),
        F.col("dispo").alias("af_dispo"),
        missing(callerid=F.col("callerid").isNull(), practice_id=practice.isNull() | (practice == 0)).alias("missing"))
    from_forms = forms.select(
        F.lit("IH").alias("delivery_code"), "af_acct", "lead_delivery_date", F.col("submitted").alias("processed"),
        "practice_id", F.col("practice").alias("practice_text"), F.col("af_msg_id").alias("callerid"),
        F.col("lead_name").alias("caller_name"), F.col("lead_phone").alias("caller_phone"),
        F.lit(None).cast("string").alias("af_dispo"),
        missing(af_acct=F.col("af_acct").isNull(), caller_name=F.col("lead_name").isNull(),
                callerid=F.col("af_msg_id").isNull(), practice_id=practice.isNull()).alias("missing"))
    return from_messages.unionByName(from_forms).where(F.size("missing") > 0)


def first_deliveries(all_leads: DataFrame) -> DataFrame:
    """One row per account, caller and practice id with its first delivery: the
    unique billables without the directory's names, which can repeat them."""
    return all_leads.groupBy("af_acct", "callerid", "practice_id").agg(
        F.min("lead_delivery_date").alias("first_lead_delivery_date"))


def history_leads(history: DataFrame, tz: str = CENTRAL) -> DataFrame:
    """Typed history rows in the spliced lead shape, ``processed`` as wall
    clock."""
    return history.select(
        "af_acct", "lead_delivery_date", F.col("af_prac_id").alias("practice_id"), "callerid",
        "caller_name", instant_to_wall_clock(F.col("processed"), tz).alias("processed"),
        "delivery_code", F.lit(None).cast("string").alias("af_dispo"),
        F.lit(None).cast("string").alias("af_logs"),
        F.lit(None).cast("string").alias("caller_phone"))


def gather_all_leads(history: DataFrame, live: DataFrame, cutover: dt.date = CUTOVER,
                     tz: str = CENTRAL) -> DataFrame:
    """History strictly before ``cutover`` plus live leads on or after it.
    Rows without a delivery date fall out of both sides."""
    cut = F.lit(cutover)
    old = history_leads(history, tz).where(F.col("lead_delivery_date") < cut)
    new = live.where(F.col("lead_delivery_date") >= cut).select(*ALL_LEAD_COLUMNS)
    return old.unionByName(new)


def unique_billables(all_leads: DataFrame, practices: DataFrame) -> DataFrame:
    """Bill each caller once per account, practice id and practice name.

    Each lead takes the name of every directory row with its practice id
    (none gives NULL), then one aggregation keyed by account, caller,
    practice id and name collects the first delivery date and sorted
    distinct arrays. The directory is a fixed-size dimension, so the
    planner broadcasts it from its measured size.
    """
    names = practices.select("practice_id", "af_practice")
    named = all_leads.join(names, "practice_id", "left")
    agg = named.groupBy("af_acct", "callerid", "practice_id", "af_practice").agg(
        F.min("lead_delivery_date").alias("first_lead_delivery_date"),
        *[distinct_sorted(src).alias(out) for out, src in BILLABLE_ARRAYS])
    return agg.select(*BILLABLE_COLUMNS)


def client_billables(billables: DataFrame, practices: DataFrame) -> DataFrame:
    """Unique billables of known practices, one row per matching directory row,
    with the client's lead reference id and company in front."""
    clients = practices.select("practice_id", F.col("lead_ref_id").alias("client_lead_id"),
                               F.col("lead_company").alias("client_company"))
    return (billables.join(clients, "practice_id", "inner")
                     .select("client_lead_id", "client_company", *BILLABLE_COLUMNS))


def unknown_practice_leads(all_leads: DataFrame, directory: DataFrame) -> DataFrame:
    """Spliced deliveries whose practice id is missing from the directory."""
    ids = (directory.where(F.col("af_prac_id").isNotNull())
                    .select(F.col("af_prac_id").alias("practice_id")).distinct())
    return (all_leads.where(F.col("practice_id").isNotNull())
                     .join(ids, "practice_id", "left_anti").select(*ALL_LEAD_COLUMNS))


def already_billed_leads(history: DataFrame, live: DataFrame, cutover: dt.date = CUTOVER,
                         tz: str = CENTRAL) -> DataFrame:
    """Callers billed in history before the cutover who came again live, per
    account and practice."""
    keys = ["af_acct", "callerid", "practice_id"]
    cut = F.lit(cutover)
    old = (history_leads(history, tz).where(F.col("lead_delivery_date") < cut)
           .dropna(subset=keys)
           .groupBy(*keys).agg(F.min("lead_delivery_date").alias("first_history_date")))
    new = (live.where(F.col("lead_delivery_date") >= cut).dropna(subset=keys)
           .groupBy(*keys).agg(F.min("lead_delivery_date").alias("first_live_date"),
                               F.count(F.lit(1)).alias("live_deliveries")))
    return old.join(new, keys, "inner").select(*keys, "first_history_date", "first_live_date",
                                              "live_deliveries")


def cross_channel_duplicates(live: DataFrame) -> DataFrame:
    """Callers delivered to the same practice through both channels."""
    keys = ["af_acct", "callerid", "practice_id"]
    code = F.col("delivery_code")
    agg = live.groupBy(*keys).agg(
        F.min(F.when(code == "AF", F.col("lead_delivery_date"))).alias("first_af_date"),
        F.min(F.when(code == "IH", F.col("lead_delivery_date"))).alias("first_ih_date"),
        F.count(F.when(code == "AF", 1)).alias("_af"),
        F.count(F.when(code == "IH", 1)).alias("_ih"),
        F.count(F.lit(1)).alias("deliveries"))
    return (agg.where((F.col("_af") > 0) & (F.col("_ih") > 0))
               .select(*keys, "first_af_date", "first_ih_date", "deliveries"))


def history_cutover_overlap(history: DataFrame, live: DataFrame,
                            cutover: dt.date = CUTOVER) -> DataFrame:
    """Rows each side of the splice keeps or leaves out, per account."""
    cut = F.lit(cutover)
    d = F.col("lead_delivery_date")

    def side(df: DataFrame, name: str, keep) -> DataFrame:
        return (df.groupBy("af_acct").agg(
                    F.count(F.when(d.isNotNull() & keep, 1)).alias("kept"),
                    F.count(F.when(d.isNotNull() & ~keep, 1)).alias("dropped_by_date"),
                    F.count(F.when(d.isNull(), 1)).alias("dropped_null_date"))
                  .select(F.lit(name).alias("side"), "af_acct", "kept", "dropped_by_date",
                          "dropped_null_date"))

    return side(history, "history", d < cut).unionByName(side(live, "live", d >= cut))


def inactive_practice_leads(live: DataFrame, directory: DataFrame) -> DataFrame:
    """Practices receiving eligible leads while no directory row marks them
    Active."""
    status = (directory.where(F.col("af_prac_id").isNotNull())
                       .groupBy(F.col("af_prac_id").alias("practice_id"))
                       .agg(F.max(F.coalesce(F.col("status") == "Active", F.lit(False))).alias("active"),
                            distinct_sorted("status").alias("statuses"))
                       .where(~F.col("active")))
    per_practice = live.groupBy("practice_id").agg(
        F.count(F.lit(1)).alias("leads"), F.min("lead_delivery_date").alias("first_date"),
        F.max("lead_delivery_date").alias("last_date"))
    return per_practice.join(status, "practice_id", "inner").select(
        "practice_id", "statuses", "leads", "first_date", "last_date")
