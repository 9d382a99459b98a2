"""Typed answering-service messages and the audits around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.domains import STATE_CODES, YES_NO, outside_domain, remap
from leadflow.functions.temporal import ISO_SPACE_SECONDS, parse_wall_clock, spreadsheet_serial_to_wall_clock
from leadflow.functions.text import strict_integer
from leadflow.sources.message_sheets import (cell, data_rows_with_cells,
                                             parse_message_sheets, workbook_account)

# Declared workbook columns: header text, output column, declared type.
MESSAGE_SPEC = (
    ("Date/Time", "connected", "timestamp_ntz"),
    ("Recording#", "recording_id", "int"),
    ("Caller ID", "callerid", "bigint"),
    ("CallType", "call_for_ad", "boolean"),
    ("Caller", "caller_name", "string"),
    ("Phone", "phone", "string"),
    ("Extension", "ext", "string"),
    ("State", "addr_state", "string"),
    ("City", "addr_city", "string"),
    ("PracticeID", "practice_id", "int"),
    ("BestTime", "besttime", "string"),
    ("SentEmailsTo", "sent_emails_to", "string"),
    ("Reference", "reference", "string"),
    ("CityID", "city_id", "string"),
    ("Email", "email", "string"),
    ("StateCheck", "statecheck", "string"),
    ("PostalCode", "zipcode", "int"),
    ("MajorCity", "majorcity", "string"),
    ("_DISPOSITION", "dispo", "string"),
    ("History", "history", "string"),
    ("PracticeName", "client", "string"),
)

MESSAGE_COLUMNS = tuple(out for _, out, _ in MESSAGE_SPEC) + ("acct", "call_date")

SERIAL_PATTERN = r"^\d+(\.\d+)?$"


def message_timestamp(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' or a spreadsheet serial day number."""
    return F.coalesce(parse_wall_clock(text, [ISO_SPACE_SECONDS]),
                      F.when(text.rlike(SERIAL_PATTERN), spreadsheet_serial_to_wall_clock(text)))


def _type_cell(raw: Column, sql_type: str) -> Column:
    if sql_type == "timestamp_ntz":
        return message_timestamp(raw)
    if sql_type in ("int", "bigint"):
        return strict_integer(raw, sql_type)
    if sql_type == "boolean":
        return remap(raw, YES_NO)
    return raw


def _raw_cells(bound: DataFrame) -> DataFrame:
    """One text column per declared header (``raw_<output>``), located once
    per row so that typing does not search the header again."""
    return bound.select("file_path", "sheet_name", "row_no",
                        *[cell(h).alias(f"raw_{out}") for h, out, _ in MESSAGE_SPEC])


def _sheet_cells(rows: DataFrame) -> DataFrame:
    """The columns of ``_raw_cells`` for the data rows of whole sheets that have a Date/Time cell."""
    cells = data_rows_with_cells(rows, {f"raw_{out}": h for h, out, _ in MESSAGE_SPEC})
    return cells.where(F.col("raw_connected").isNotNull())


def typed_bound_rows(bound: DataFrame, strict: bool = False) -> DataFrame:
    """:func:`typed_messages` of data rows that already carry their sheet's ``header``."""
    return _typed_cells(_raw_cells(bound).where(F.col("raw_connected").isNotNull()), strict)


def _typed_cells(raw: DataFrame, strict: bool) -> DataFrame:
    """Typed messages from their text cells.

    Lenient (default): a cell that cannot take its type becomes NULL and is
    listed by ``message_cast_rejects``. Strict: such a cell fails the job."""
    if strict:
        bad = None
        for _, out, t in MESSAGE_SPEC:
            if t in ("timestamp_ntz", "int", "bigint"):
                c = F.col(f"raw_{out}").isNotNull() & _type_cell(F.col(f"raw_{out}"), t).isNull()
                bad = c if bad is None else bad | c
        message = F.concat(F.lit("message row cannot be typed: "), F.col("file_path"), F.lit(" "),
                           F.col("sheet_name"), F.lit(" row "), F.col("row_no").cast("string"))
        raw = raw.where(F.when(bad, F.raise_error(message)).isNull())
    return _typed(raw)


def _typed(raw: DataFrame, *more: Column) -> DataFrame:
    typed = raw.select("file_path", "sheet_name", "row_no",
                       *[_type_cell(F.col(f"raw_{out}"), t).alias(out) for _, out, t in MESSAGE_SPEC],
                       workbook_account("file_path").alias("acct"), *more)
    return typed.withColumn("call_date", F.to_date("connected"))


def typed_messages(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Kept message rows typed by the declared spec, with their sheet row
    identity (``file_path``, ``sheet_name``, ``row_no``) alongside; rows
    without a Date/Time cell are dropped."""
    return _typed_cells(_sheet_cells(rows), strict)


def load_messages(rows: DataFrame, strict: bool = False) -> DataFrame:
    """One typed row per workbook data row (the ``af_message_data`` table);
    never deduplicated."""
    return typed_messages(rows, strict).select(*MESSAGE_COLUMNS)


def cast_failures() -> Column:
    """Array of (column_name, value) for every raw cell that cannot take its declared type."""
    entries = []
    for header, out, sql_type in MESSAGE_SPEC:
        if sql_type not in ("timestamp_ntz", "int", "bigint"):
            continue
        text = F.col(f"raw_{out}")
        bad = text.isNotNull() & _type_cell(text, sql_type).isNull()
        entries.append(F.when(bad, F.struct(F.lit(header).alias("column_name"), text.alias("value"))))
    return F.filter(F.array(*entries), lambda x: x.isNotNull())


def judged_messages(rows: DataFrame) -> DataFrame:
    """The rows of ``load_messages`` with their place in the workbooks and
    ``failures``, the cells that could not be typed."""
    raw = _sheet_cells(rows)
    return _typed(raw, cast_failures().alias("failures")).select(*MESSAGE_COLUMNS, "file_path", "sheet_name", "row_no", "failures")


def message_cast_rejects(rows: DataFrame) -> DataFrame:
    """Cells of typed columns whose text cannot take the declared type."""
    raw = _sheet_cells(rows)
    return listed_failures(raw.withColumn("failures", cast_failures()))


def listed_failures(judged: DataFrame) -> DataFrame:
    """One row per cell of ``failures``."""
    return (judged.select("file_path", "sheet_name", "row_no", F.explode("failures").alias("f"))
                  .select("file_path", "sheet_name", "row_no", "f.column_name", "f.value"))


def invalid_message_states(rows: DataFrame) -> DataFrame:
    """StateCheck values of kept rows outside the state and territory codes."""
    msgs = typed_messages(rows)
    return (msgs.where(outside_domain("statecheck", STATE_CODES))
                .select(F.lit("messages").alias("source"), "file_path", "sheet_name",
                        F.col("row_no").alias("position"), F.col("statecheck").alias("value")))


# Value shapes tried in order when inferring a column's type.
INFERENCE_ORDER = (
    ("bigint", r"^-?\d+(\.0)?$"),
    ("double", r"^-?(\d+(\.\d*)?|\.\d+)$"),
    ("boolean", r"^(True|False)$"),
    ("timestamp", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
)


def message_column_types(rows: DataFrame) -> DataFrame:
    """A type for each workbook column from all its non-null cells."""
    cells = parse_message_sheets(rows)
    aggs = [F.bool_and(F.col("value").rlike(p)).alias(name) for name, p in INFERENCE_ORDER]
    per_header = cells.groupBy("header").agg(
        F.count(F.lit(1)).alias("non_null"),
        F.countDistinct("value").alias("distinct_values"),
        *aggs)
    inferred = None
    for name, _ in INFERENCE_ORDER:
        inferred = (F.when(F.col(name), F.lit(name)) if inferred is None
                    else inferred.when(F.col(name), F.lit(name)))
    inferred = inferred.otherwise(F.lit("string"))
    return per_header.select("header", inferred.alias("inferred_type"), "non_null",
                             "distinct_values")


HISTORY_LINE = r"(?s)^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}) ([^ ]+): (.*)$"


def message_history_entries(rows: DataFrame) -> DataFrame:
    """One row per operator action written in a message's History cell."""
    msgs = typed_messages(rows).select("file_path", "sheet_name", "row_no", "history")
    lines = F.filter(F.split(F.col("history"), "\n", -1), lambda x: x.rlike(HISTORY_LINE))
    entries = msgs.select("file_path", "sheet_name", "row_no",
                          F.posexplode(lines).alias("entry_no", "line"))

    def part(i: int) -> Column:
        return F.regexp_extract(F.col("line"), HISTORY_LINE, i)

    when = F.try_make_timestamp_ntz(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                                    part(4).cast("int"), part(5).cast("int"), F.lit(0))
    return entries.select("file_path", "sheet_name", "row_no", "entry_no",
                          when.alias("entry_time"), part(6).alias("operator"),
                          part(7).alias("action"))


def operator_daily_workload(rows: DataFrame) -> DataFrame:
    """Operator actions and distinct messages touched per operator and day."""
    entries = message_history_entries(rows)
    return (entries.groupBy("operator", F.to_date("entry_time").alias("entry_date"))
                   .agg(F.count(F.lit(1)).alias("entries"),
                        F.countDistinct("file_path", "sheet_name", "row_no").alias("messages")))


def practice_name_domain(rows: DataFrame) -> DataFrame:
    """Distinct practice names used by the answering service, ranked in
    binary order. The ranking window runs over the distinct names only,
    a set bounded by the number of client practices."""
    names = typed_messages(rows).select("client").where(F.col("client").isNotNull()).distinct()
    w = Window.orderBy(F.col("client"))
    return names.select("client", (F.row_number().over(w) - 1).cast("int").alias("position"))


def disposition_summary(rows: DataFrame) -> DataFrame:
    """Outcomes per account and disposition, with how many became leads."""
    msgs = typed_messages(rows)
    eligible = (F.col("practice_id").isNotNull() & (F.col("practice_id") != 0)
                & F.col("callerid").isNotNull())
    return (msgs.groupBy("acct", "dispo")
                .agg(F.count(F.lit(1)).alias("messages"),
                     F.count(F.when(eligible, 1)).alias("eligible"),
                     F.countDistinct("callerid").alias("callers")))
