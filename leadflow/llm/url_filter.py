"""Judge web addresses by rules and by templates learnt from what the rules say.

Paths form a tree per host. A segment that varies, or whose branch is judged
like its siblings, becomes a wildcard; the templates that remain are rejected
when most of their labelled addresses are bad. Hosts with few labels lean on
the same template elsewhere, and rare templates on all addresses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.lake import stored
from leadflow.llm.tables import pages

#: (address prefix, verdict): the host with all its subdomains, and the start of the path.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
#: A segment is common on a host if it has so many addresses there, or this share of those
#: beside it. It can stay fixed if the hosts where it is common have so many addresses with it.
FIXED_SHARE, FIXED_ADDRESSES = 0.01, 5
#: Labelled addresses that the wider group counts as.
PRIOR = 5.0
#: Standard errors by which a branch must differ from its siblings to stay.
DIFFERENCE = 2.0


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, query or fragment, in lower case; else empty."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct (rule, verdict); null if none does."""
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(f"/{start}")

    return F.coalesce(*(F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
                        for rule, verdict in sorted(rules, key=lambda r: -len(r[0]))))


def _totals(*names: str) -> list[Column]:
    return [F.sum(n).alias(n) for n in names]


def path_templates(paths: DataFrame) -> DataFrame:
    """Add template to (host, path, n, labelled, bad), one row per path with its numbers of addresses.

    Level by level, until no path has a further segment, a segment stays only
    if it is common on its host and its share of bad labels, smoothed by the
    same branch on other hosts, differs from that of its siblings; the others
    become ``*``.
    """
    left = paths.withColumns({"_parts": F.filter(F.split("path", "/"), lambda s: s != ""), "template": F.lit("")})
    done, left = left.where(F.size("_parts") == 0), left.where(F.size("_parts") > 0)
    level = 0
    while left.head(1):
        left = left.withColumn("segment", F.get("_parts", F.lit(level)))
        counts = stored(left.groupBy("host", "template", "segment").agg(*_totals("n", "labelled", "bad")), "urls-segments")
        siblings = stored(counts.groupBy("host", "template").agg(F.sum("n").alias("host_n"), F.sum("labelled").alias("host_labelled"),
                                                                 F.sum("bad").alias("host_bad")), "urls-siblings")
        common = stored(counts.join(siblings, ["host", "template"]).where((F.col("n") >= FIXED_ADDRESSES) | (F.col("n") >= FIXED_SHARE * F.col("host_n"))), "urls-common")
        everywhere = stored(common.groupBy("template", "segment").agg(*_totals("n", "labelled", "bad")).where(F.col("n") >= FIXED_ADDRESSES)
                            .join(siblings.groupBy("template").agg(F.sum("host_labelled").alias("all_labelled"), F.sum("host_bad").alias("all_bad")), "template")
                            .withColumn("rate", (F.col("bad") + PRIOR * (F.col("all_bad") + 1) / (F.col("all_labelled") + 2)) / (F.col("labelled") + PRIOR))
                            .select("template", "segment", "rate", "all_labelled", "all_bad", F.col("labelled").alias("known")), "urls-branches")
        own = (F.col("bad") + PRIOR * F.col("rate")) / (F.col("labelled") + PRIOR)
        pooled = (F.col("host_bad") - F.col("bad") + PRIOR * (F.col("all_bad") + 1) / (F.col("all_labelled") + 2)) \
            / (F.col("host_labelled") - F.col("labelled") + PRIOR)
        error = F.sqrt(F.greatest(pooled * (1 - pooled), F.lit(0.01)) / (F.col("labelled") + F.least("known", F.lit(PRIOR)) + 1))
        fixed = stored(common.join(everywhere, ["template", "segment"]).where(F.abs(own - pooled) > DIFFERENCE * error)
                       .select("host", "template", "segment", F.col("segment").alias("_fixed")), "urls-fixed")
        placed = stored(left.join(fixed, ["host", "template", "segment"], "left")
                        .withColumn("template", F.concat("template", F.lit("/"), F.coalesce("_fixed", F.lit("*"))))
                        .drop("segment", "_fixed"), "urls-placed")
        level += 1
        done, left = done.unionByName(placed.where(F.size("_parts") <= level)), placed.where(F.size("_parts") > level)
    return done.drop("_parts")


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add host, path, rule, template, badness and verdict to rows with a url.

    The longest rule that fits decides. For other addresses it is ``badness``,
    the share of blocked addresses among the template's labelled ones, smoothed
    by the same template on all hosts and by all addresses: over a half blocks.
    Labels are the rules' own verdicts. An address without :// has an empty
    host and path. Earlier columns of these names are replaced.
    """
    new = ["host", "path", "rule", "template", "badness", "verdict"]
    parsed = urls.drop(*new).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}) \
                 .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)) \
                 .withColumn("_bad", (F.col("_rule.verdict") == "block").cast("int"))
    paths = stored(parsed.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.count("_bad").alias("labelled"),
                                                      F.coalesce(F.sum("_bad"), F.lit(0)).alias("bad")), "urls-paths")
    placed = path_templates(paths)
    counts = stored(placed.groupBy("host", "template").agg(*_totals("labelled", "bad")), "urls-templates")
    labelled, bad = counts.agg(F.sum("labelled"), F.sum("bad")).first()
    overall = ((bad or 0) + 1) / ((labelled or 0) + 2)
    wider = counts.groupBy("template").agg(((F.sum("bad") + PRIOR * overall) / (F.sum("labelled") + PRIOR)).alias("_wider"))
    purity = stored(counts.join(wider, "template").select("host", "template", ((F.col("bad") + PRIOR * F.col("_wider"))
                                                                              / (F.col("labelled") + PRIOR)).alias("badness")), "urls-badness")
    judged = stored(placed.select("host", "path", "template").join(purity, ["host", "template"]), "urls-judged")
    return (parsed.join(judged, ["host", "path"])
                  .withColumn("rule", F.col("_rule.rule"))
                  .withColumn("verdict", F.coalesce("_rule.verdict", F.when(F.col("badness") > 0.5, "block").otherwise("allow")))
                  .select(*urls.drop(*new).columns, *new))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block the address of every page, and why."""
    return judge_urls(pages(spark, root).select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "template", "badness")
