"""Find credentials in texts, also those told only by the parts around them.

Keywords with a value, access keys and long hexadecimal runs are reported
wherever they stand. A random-looking run, an account name or an endpoint
proves nothing alone; such a weak part is reported when its complements stand
within the same stretch of text. All of it runs as column expressions on each
row, so no text is shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.tables import documents

#: Code points between parts of one credential.
SCOPE = 200
VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


class Kind(NamedTuple):
    name: str
    pattern: str
    keep: str = "true"   # condition on the match m


#: Reported wherever found, in the order that breaks ties. Values under 12
#: characters still take part in the search, so that matches don't shift.
STRONG = (
    Kind("assign", r"(?i:password|passwd|secret|token|api_?key)" + VALUE, "length(regexp_extract(m, '{pattern}', 1)) >= 12"),
    Kind("access", r"AKIA[A-Z0-9]{14,}"),
    Kind("hex", r"[0-9a-f]{16,}"),
)
#: Reported only beside their complements.
WEAK = (
    Kind("account", r"(?i:user(?:name)?|login|account|client_?id|access_?key_?id)" + VALUE),
    Kind("key", r"[A-Za-z0-9+/_-]{20,}={0,2}", "m RLIKE '[0-9]' AND m RLIKE '[A-Z]' AND m RLIKE '[a-z]'"),
    Kind("endpoint", r"(?:https?://[^\s\"'<>]+|\b\d{1,3}(?:\.\d{1,3}){3}\b)"),
)
NAMES = [k.name for k in (*STRONG, *WEAK)]
SPANS = "array<struct<start:int,kind:int,end:int>>"


def spans(text: Column, found: Column, kind: int) -> Column:
    """Places of the matches ``found`` of a kind's pattern, failing ones left out.

    The pieces between matches and the matches themselves add up to the text,
    so their lengths give every start.
    """
    kind_of = (*STRONG, *WEAK)[kind]
    literal = kind_of.pattern.replace("\\", "\\\\").replace("'", "\\'")
    gaps = F.split(text, F.lit(kind_of.pattern), -1)
    empty = F.array().cast(SPANS)

    def step(state: Column, part: Column) -> Column:
        start = (state["at"] + F.length(part["gap"])).cast("int")
        end = (start + F.length(part["m"])).cast("int")
        own = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part["keep"], F.concat(state["spans"], F.array(own))).otherwise(state["spans"]).alias("spans"))

    checked = F.expr(f"transform(_found{kind}, m -> named_struct('m', m, 'keep', {kind_of.keep.replace('{pattern}', literal)}))")
    parts = F.zip_with(checked, F.slice(gaps, 1, F.size(found)), lambda c, gap: F.struct(gap.alias("gap"), c["m"].alias("m"), c["keep"].alias("keep")))
    return F.when(F.size(found) > 0, F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)["spans"]).otherwise(empty)


def _of(kind: str) -> Column:
    return F.col(f"_spans{NAMES.index(kind)}")


def _near(parts: Column, others: Column, scope: int) -> Column:
    """The ``parts`` with one of ``others`` in reach that doesn't overlap them."""
    return F.filter(parts, lambda a: F.exists(others, lambda b: (b["start"] < a["end"] + scope) & (b["end"] > a["start"] - scope)
                                                                & ((b["start"] >= a["end"]) | (b["end"] <= a["start"]))))


def listed(found: Column) -> Column:
    """Spans as text, like ``hex:10:42,access:50:70``, by start and then kind."""
    names = F.array(*map(F.lit, NAMES))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Add strong and credentials, sorted arrays of (start, kind, end), to every row with a text.

    ``strong`` holds what is reported anywhere, ``credentials`` that and the
    linked weak parts: keys and accounts within ``scope`` of each other, and
    endpoints within reach of both. Kinds count through STRONG and WEAK;
    places are code points, the end exclusive. A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = range(len(NAMES))
    patterns = [k.pattern for k in (*STRONG, *WEAK)]
    found = docs.withColumns({f"_found{k}": F.regexp_extract_all(text, F.lit(patterns[k]), F.lit(0)) for k in kinds})
    placed = found.withColumns({f"_spans{k}": spans(text, F.col(f"_found{k}"), k) for k in kinds})
    strong = F.array_sort(F.concat(*(_of(k.name) for k in STRONG)))
    linked = placed.withColumns({"strong": strong, "_ids": F.concat(_of("access"), _of("account")),
                                 "_keys": F.concat(_of("assign"), _of("hex"), _of("key"))})
    weak = linked.withColumns({
        "_key": _near(_of("key"), F.col("_ids"), scope), "_account": _near(_of("account"), F.col("_keys"), scope),
        "_endpoint": _near(_near(_of("endpoint"), F.col("_ids"), scope), F.col("_keys"), scope)})
    return weak.withColumn("credentials", F.array_sort(F.concat("strong", "_key", "_account", "_endpoint"))) \
               .select(*(c for c in docs.columns if c not in ("strong", "credentials")), "strong", "credentials")


def without_credentials(docs: DataFrame, mark: str = "[credential]") -> DataFrame:
    """All rows and columns of ``docs``, each credential in the text replaced by ``mark``."""
    def step(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        between = F.substring(state["text"], state["at"] + 1, span["start"] - state["at"])
        return F.struct(state["text"].alias("text"), F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(new, F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.col("text").alias("text"), F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("credentials", start, step, lambda s: F.concat(s["out"], F.substring(s["text"], s["at"] + 1, F.length(s["text"]))))
    return find_credentials(docs).withColumn("text", F.when(F.size("credentials") > 0, clean).otherwise(F.col("text"))).select(*docs.columns)


def document_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts per kind, a digest of the strong ones, and all places."""
    def count(kind: int) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long")

    found = find_credentials(documents(spark, root).select("doc_id", "text"))
    return found.select("doc_id", *(count(k).alias(f"n_{kind.name}") for k, kind in enumerate(STRONG)),
                        F.sha2(listed(F.col("strong")), 256).alias("base_sha256"), listed(F.col("credentials")).alias("spans"))
