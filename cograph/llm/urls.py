"""URL filtering by given rules and by rules mined from their verdicts.

Given rules decide what they fit.  Their verdicts label those pages, and
FP-growth mines, over all pages, which combinations of URL tokens go with a block.  Rules that
hold often enough and surely enough judge the remaining pages; they are
matched through an inverted index from token to rule.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.session import save_table, scratch_path
from cograph.sources.tables import read_table

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9
BLOCK, ALLOW = "block", "allow"
_VERDICT = "verdict="


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, lower-cased, and the path up to ``?`` or ``#``; empty if there is none."""
    shape = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, shape, i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def given_rule(rules) -> Column:
    """The longest of the rules that fits columns ``host`` and ``path``, as (rule, verdict); null if none does."""
    fits = [F.when(F.concat(F.lit("."), F.col("host")).endswith("." + r.host) & F.col("path").startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits)


def url_tokens() -> Column:
    """Distinct host labels and path segments of ``host`` and ``path``; an IP address is a single label."""
    address = F.col("host").rlike(r"\A[0-9.]+(:[0-9]+)?\z")
    labels = F.when(address, F.array("host")).otherwise(F.split("host", r"\."))
    tag = lambda kind, parts: F.transform(parts, lambda t: F.concat(F.lit(kind), t))
    tokens = F.concat(tag("host:", labels), tag("path:", F.split("path", "/")))
    return F.array_distinct(F.filter(tokens, lambda t: ~t.isin("host:", "path:")))


def matches(rows: DataFrame, keys: list[str], rules: DataFrame) -> DataFrame:
    """(keys, held, needed): for each distinct row with ``tokens`` the rules all of whose tokens it holds.

    ``held`` is the row's number of tokens, ``needed`` the rule's.
    """
    index = rules.select("rule_no", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    found = (rows.select(*keys, "tokens").distinct()
             .select(*keys, F.size("tokens").alias("held"), F.explode("tokens").alias("token")).join(index, "token"))
    return (found.groupBy(*keys, "held", "rule_no", "needed").agg(F.count(F.lit(1)).alias("met"))
            .where("met = needed").select(*keys, "held", "needed"))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(rule_no, tokens): token combinations that go with a block, from (tokens, verdict).

    Pages without a verdict speak against a combination, like allowed ones: a
    rule learned from a few labelled hosts must not block everybody else.
    A combination that contains another one would add nothing and is left out.
    """
    verdict = F.concat(F.lit(_VERDICT), F.col("verdict"))
    baskets = labelled.select(F.when(verdict.isNull(), F.col("tokens")).otherwise(F.array_append("tokens", verdict)).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == _VERDICT + BLOCK).select(
        F.xxhash64(F.array_sort("antecedent")).alias("rule_no"), F.col("antecedent").alias("tokens"))
    rules = save_table(rules, scratch_path(labelled.sparkSession, "url-rules"))
    wider = matches(rules.withColumnRenamed("rule_no", "wider"), ["wider"], rules).where("needed < held")
    return rules.join(wider, F.col("rule_no") == F.col("wider"), "left_anti")


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of (page_id, url).

    ``rule`` is the given rule that decided, null where the mined ones did.
    Urls that are null or have no ``://`` have an empty host and path and are
    allowed, like all that no rule speaks against.  Repeated rows stay.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path")).select(
        "*", given_rule(rules).alias("given"), url_tokens().alias("tokens"))
    parsed = save_table(parsed, scratch_path(pages.sparkSession, "urls"))
    mined = mine_rules(parsed.select("tokens", "given.verdict"))
    blocked = (matches(parsed.where("given is null"), ["url"], mined)
               .select("url", F.lit(BLOCK).alias("mined")).distinct())
    return parsed.join(blocked, "url", "left").select(
        "page_id", "host", "path", "given.rule", F.coalesce("given.verdict", "mined", F.lit(ALLOW)).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
