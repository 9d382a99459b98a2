"""Typed calls from raw call report lines, and the audits around them.

Load order per call:

1. drop empty reports, banner lines, and total or blank-date lines;
2. per raw ``(date, time, caller, toll)`` text keep the first line by
   ``(file_path, line_no)`` (re-sent reports and calls repeated in the next
   day's report collapse here);
3. quarantine that line when a field cannot be typed or its Central wall
   clock falls in a clock-change gap or overlap;
4. type the rest and take the account from the toll map.

Step 2 is one aggregation keyed by the raw call key with a map-side partial
minimum, so repeated copies of a hot call never leave their map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.temporal import (CENTRAL, DURATION_PATTERN, duration_seconds,
                                         wall_clock_to_instant, with_clock_change)
from leadflow.functions.text import digits_only_long
from leadflow.operators.relational import keep_first
from leadflow.plans.lookups import toll_lookup
from leadflow.sources.call_reports import (BANNER_LINES, EMPTY_REPORT_MARKER, FIELD_POSITIONS,
                                           LINE_ORDER, RAW_CALL_KEY, call_lines, file_account, is_sentinel)

CALL_COLUMNS = ("number_orig", "number_dial", "number_term", "duration_seconds", "dispo_code",
                "state", "connected", "call_date", "acct_af")

#: Why a call line is rejected: its wall clock, or the first field that can't be typed.
REJECT_REASONS = ("nonexistent", "ambiguous", "connected_date", "connected_time", "number_orig", "number_dial", "number_term", "duration", "dispo_code")

DATE_PATTERN = r"^(\d{2})/(\d{2})/(\d{4})$"
TIME_PATTERN = r"^([01]\d|2[0-3]):([0-5]\d):([0-5]\d)$"


def _iso_date(date_col: Column) -> Column:
    """'MM/DD/YYYY' text as 'YYYY-MM-DD'."""
    return F.concat(F.substring(date_col, 7, 4), F.lit("-"), F.substring(date_col, 1, 2), F.lit("-"),
                    F.substring(date_col, 4, 2), F.substring(date_col, 11, 10))


def wall_clock_of(date_col: Column, time_col: Column) -> Column:
    """Wall clock from 'MM/DD/YYYY' and 'HH:MM:SS' text, NULL unless both
    are well formed and name a real time."""
    iso = F.concat(_iso_date(date_col), F.lit(" "), time_col)
    ok = date_col.rlike(DATE_PATTERN) & time_col.rlike(TIME_PATTERN)
    return F.when(ok, iso.try_cast("timestamp_ntz"))


def _date_ok(date_col: Column) -> Column:
    return F.coalesce(date_col.rlike(DATE_PATTERN) & _iso_date(date_col).try_cast("date").isNotNull(), F.lit(False))


def field_failures() -> Column:
    """Array of (field, value) for every field of the line that cannot be
    typed; empty when the line types cleanly."""
    def fail(name: str, bad: Column) -> Column:
        return F.when(bad, F.struct(F.lit(name).alias("field"), F.col(name).alias("value")))

    def not_long(name: str) -> Column:
        return digits_only_long(F.col(name)).isNull()

    dispo = F.col("dispo_code")
    checks = [
        fail("connected_date", ~_date_ok(F.col("connected_date"))),
        fail("connected_time", ~F.coalesce(F.col("connected_time").rlike(TIME_PATTERN), F.lit(False))),
        fail("number_orig", not_long("number_orig")),
        fail("number_dial", not_long("number_dial")),
        fail("number_term", not_long("number_term")),
        fail("duration", F.col("duration").isNotNull() & ~F.col("duration").rlike(DURATION_PATTERN)),
        fail("dispo_code", dispo.isNotNull() & ~(dispo.rlike(r"^-?\d+$") & dispo.try_cast("int").isNotNull())),
    ]
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    # Few lines fail, and plain conditions cost much less than building the array.
    return F.when(F.coalesce(*checks).isNotNull(), found).otherwise(F.array().cast("array<struct<field: string, value: string>>"))


def first_call_lines(lines: DataFrame) -> DataFrame:
    """The first line of each raw call key among data lines of non-empty
    reports, ordered by file path (binary) then line number, with its field
    failures, wall clock and clock-change kind."""
    first = (keep_first(call_lines(lines).drop("file_acct"), RAW_CALL_KEY, LINE_ORDER)
             .withColumn("file_acct", file_account("file_path")))
    wall = wall_clock_of(F.col("connected_date"), F.col("connected_time"))
    checked = first.withColumn("failures", field_failures()).withColumn("wall_clock", wall)
    return with_clock_change(checked, "wall_clock", "clock_change", CENTRAL)


def with_reject_reason(first: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the clock-change kind or the first failing
    field of a first call line, NULL when the line is accepted.

    One column rather than two conditions: a test that reads only grouping
    columns could be pushed below the deduplication into the scan, where it
    would run for every raw line instead of once per call key.
    """
    reason = F.coalesce(F.col("clock_change"), F.get(F.col("failures"), 0).getField("field"))
    return first.withColumn("reject_reason", reason)


def _accepted(first: DataFrame, strict: bool = False) -> DataFrame:
    checked = with_reject_reason(first)
    if strict:
        message = F.concat(F.lit("call line cannot be loaded ("), F.col("reject_reason"),
                           F.lit("): "), F.col("file_path"), F.lit(" line "),
                           F.col("line_no").cast("string"))
        return checked.where(F.when(F.col("reject_reason").isNotNull(),
                                    F.raise_error(message)).isNull())
    return checked.where(F.col("reject_reason").isNull())


def typed_columns(accepted: DataFrame, *more: str) -> DataFrame:
    """Typed call columns of accepted first lines (all but ``acct_af``),
    with the line they came from, their wall clock and the columns ``more``."""
    return accepted.select(
        F.col("number_orig").cast("bigint").alias("number_orig"),
        F.col("number_dial").cast("bigint").alias("number_dial"),
        F.col("number_term").cast("bigint").alias("number_term"),
        duration_seconds("duration").alias("duration_seconds"),
        F.col("dispo_code").cast("int").alias("dispo_code"),
        "state",
        wall_clock_to_instant(F.col("wall_clock"), CENTRAL).alias("connected"),
        F.to_date("wall_clock").alias("call_date"),
        "wall_clock", "file_path", "line_no", "file_acct",
        *more)


def typed_calls(lines: DataFrame, toll_accounts: DataFrame, strict: bool = False) -> DataFrame:
    """Accepted calls with typed columns plus the line they came from
    (``file_path``, ``line_no``, ``file_acct``) and the ``wall_clock``.

    Lenient (default): a first line that fails a field check or falls in a
    clock-change gap or overlap is quarantined (see ``call_cast_rejects`` and
    ``dst_ambiguous_calls``). Strict: such a line fails the job."""
    typed = typed_columns(_accepted(first_call_lines(lines), strict))
    tolls = toll_lookup(toll_accounts).select(F.col("toll").alias("number_dial"),
                                               F.col("account").alias("acct_af"))
    return typed.join(tolls, "number_dial", "left")


def load_calls(lines: DataFrame, toll_accounts: DataFrame, strict: bool = False) -> DataFrame:
    """One typed row per call (the ``att_data`` table)."""
    return typed_calls(lines, toll_accounts, strict).select(*CALL_COLUMNS)


def judged_calls(lines: DataFrame, toll_accounts: DataFrame) -> DataFrame:
    """The first line of every call, accepted or not: the columns of
    ``load_calls``, the line's place, and for a rejected one ``reject_reason``
    and its fields as text (``raw``) in place of typed values."""
    first = with_reject_reason(first_call_lines(lines))
    fields = [f for f in FIELD_POSITIONS if f in first.columns]
    ok = F.col("reject_reason").isNull()
    split = first.withColumn("raw", F.when(~ok, F.struct(*fields))).withColumns({c: F.when(ok, F.col(c)) for c in (*fields, "wall_clock")})
    tolls = toll_lookup(toll_accounts).select(F.col("toll").alias("number_dial"), F.col("account").alias("acct_af"))
    return typed_columns(split, "reject_reason", "raw").join(tolls, "number_dial", "left").select(*CALL_COLUMNS, "file_path", "line_no", "reject_reason", "raw")


def call_cast_rejects(lines: DataFrame) -> DataFrame:
    """One row per field of a first call line that cannot be typed."""
    first = keep_first(call_lines(lines), RAW_CALL_KEY, LINE_ORDER)
    return (first.select("file_path", "line_no", F.explode(field_failures()).alias("f"))
                 .select("file_path", "line_no", "f.field", "f.value"))


def dst_ambiguous_calls(lines: DataFrame) -> DataFrame:
    """First call lines whose Central wall clock does not exist or occurs
    twice because of a clock change."""
    first = first_call_lines(lines)
    return (first.where(F.col("wall_clock").isNotNull() & F.col("clock_change").isNotNull())
                 .select("file_path", "line_no", "wall_clock",
                         F.col("clock_change").alias("kind")))


def call_report_audit(lines: DataFrame) -> DataFrame:
    """Per report file, how every line was accounted for: banner, sentinel,
    duplicate (a later copy of a raw call key), rejected (a first copy that
    cannot be loaded) or kept.

    Files are counted twice, over the raw lines and over the first copies;
    the duplicates are what remains, so lines are never joined to lines.
    """
    first_cell = F.substring_index(F.col("line"), "\t", 1)
    date = F.get(F.split(F.col("line"), "\t", -1), F.lit(FIELD_POSITIONS["connected_date"]))
    banner = F.col("line_no") < BANNER_LINES
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(banner).alias("banner_lines"),
        F.count_if(~banner & is_sentinel(date)).alias("sentinel_lines"),
        F.bool_or((F.col("line_no") == 0) & first_cell.contains(EMPTY_REPORT_MARKER)).alias("empty"))
    rejected = F.col("reject_reason").isNotNull()
    first = (with_reject_reason(first_call_lines(lines)).groupBy("file_path")
             .agg(F.count_if(rejected).alias("rejected_lines"), F.count_if(~rejected).alias("kept_lines")))
    counted = per_file.join(first, "file_path", "left").na.fill(0, ["rejected_lines", "kept_lines"])
    duplicate = F.col("lines") - sum(F.col(f"{k}_lines") for k in ("banner", "sentinel", "rejected", "kept"))
    return counted.withColumn("duplicate_lines", duplicate).select(
        "file_path", "lines", "empty",
        *[F.when(F.col("empty"), F.lit(0).cast("bigint")).otherwise(F.col(f"{k}_lines")).alias(f"{k}_lines")
          for k in ("banner", "sentinel", "duplicate", "rejected", "kept")])


def resent_call_conflicts(lines: DataFrame) -> DataFrame:
    """Raw call keys reported on more than one line, and whether the copies
    disagree on duration."""
    calls = call_lines(lines)
    first = F.min(F.struct("file_path", "line_no", "duration"))
    agg = calls.groupBy(*RAW_CALL_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("file_path").alias("files"),
        (F.countDistinct("duration")
         + F.max(F.when(F.col("duration").isNull(), 1).otherwise(0))).cast("bigint").alias("durations"),
        first.alias("_first"))
    return (agg.where(F.col("copies") > 1)
               .select(*RAW_CALL_KEY, "copies", "files", "durations",
                       F.col("_first.duration").alias("kept_duration"),
                       F.col("_first.file_path").alias("kept_file")))


def late_reported_calls(lines: DataFrame, toll_accounts: DataFrame) -> DataFrame:
    """Kept calls whose first report is dated after the call."""
    calls = typed_calls(lines, toll_accounts)
    report_date = F.try_to_date(F.regexp_extract(
        F.regexp_extract(F.col("file_path"), r"([^/]*)$", 1), r".*(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    return (calls.select("file_path", "line_no", "call_date", report_date.alias("report_date"))
                 .where(F.col("call_date") < F.col("report_date"))
                 .select("file_path", "line_no", "call_date", "report_date",
                         F.date_diff("report_date", "call_date").alias("days_late")))


def filename_toll_account_mismatch(lines: DataFrame, toll_accounts: DataFrame) -> DataFrame:
    """Kept calls whose toll account is unknown or differs from the account
    in the report's file name."""
    calls = typed_calls(lines, toll_accounts)
    bad = calls.where(F.col("acct_af").isNull() | (F.col("acct_af") != F.col("file_acct"))
                      | F.col("file_acct").isNull())
    return (bad.groupBy("file_acct", "number_dial", F.col("acct_af").alias("toll_acct"))
               .agg(F.count(F.lit(1)).alias("calls"),
                    F.min("call_date").alias("first_call_date"),
                    F.max("call_date").alias("last_call_date")))


def unmapped_toll_calls(lines: DataFrame, toll_accounts: DataFrame) -> DataFrame:
    """Tolls dialed in the reports that the toll map does not know."""
    calls = typed_calls(lines, toll_accounts)
    tolls = toll_lookup(toll_accounts).select(F.col("toll").alias("number_dial"))
    unknown = calls.join(tolls, "number_dial", "left_anti")
    return (unknown.groupBy("number_dial")
                   .agg(F.count(F.lit(1)).alias("calls"),
                        F.countDistinct(F.when(F.col("number_orig") != 0, F.col("number_orig"))).alias("callers"),
                        F.min("call_date").alias("first_call_date"),
                        F.max("call_date").alias("last_call_date")))


__all__ = ["CALL_COLUMNS", "call_cast_rejects", "call_report_audit", "dst_ambiguous_calls",
           "filename_toll_account_mismatch", "first_call_lines",
           "late_reported_calls", "load_calls", "resent_call_conflicts", "typed_calls",
           "unmapped_toll_calls"]
