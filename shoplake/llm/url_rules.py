"""Judge urls by given path rules and, where none fits, by mined token combinations.

The given rules are the longest-prefix kind (host with all its subdomains, then a path
prefix). The urls that they decide serve as labelled examples: FP-growth finds token
combinations that go with one verdict, combinations with too little support or
confidence are pruned, and the rest decide the other urls. Mined rules are matched
through an inverted index on one token of each rule.

A set of n tokens has 2^n combinations, so each labelled url is mined by its ``MINED_TOKENS``
most frequent tokens; rare ones could not support a rule in any case.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

from shoplake.operators.joins import join_small, materialize, materialize_counted

VERDICTS = ("allow", "block")
MINED_TOKENS = 10
# Urls that must support a rule, however few are labelled.
LEAST_URLS = 5


@dataclass(frozen=True)
class PathRule:
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[PathRule]) -> Column:
    """The longest rule that fits (``text``, ``verdict``), or NULL."""
    chosen = F.lit(None).cast("struct<text:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct marked pieces of a url: labels of the host, segments of the path with digits folded."""
    marked = lambda pieces, mark: F.transform(F.filter(pieces, lambda p: p != ""), lambda p: F.concat(F.lit(mark), p))
    folded = F.transform(F.split(path, "/"), lambda p: F.regexp_replace(p, "[0-9]+", "0"))
    return F.array_distinct(F.concat(marked(F.split(host, r"\."), "host:"), marked(folded, "path:")))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules ``tokens -> verdict`` with their ``confidence`` and ``support`` from (``tokens``, ``verdict``) rows.

    A rule is left out if one with fewer of its tokens is as confident for the same verdict.
    """
    labelled, seen = materialize_counted(labelled, "labelled-urls", tokens=F.sum(F.size("tokens")))
    min_support = min(1.0, max(min_support, LEAST_URLS / max(1, seen["rows"])))
    # At most the tokens of an average url, divided by the support.
    frequent = (labelled.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
                .where(F.col("urls") >= min_support * seen["rows"]).orderBy(F.desc("urls"), "token").select("token").collect())
    common = F.array(*[F.lit(row["token"]) for row in frequent]).cast("array<string>")
    mined = F.slice(F.array_intersect(common, "tokens"), 1, MINED_TOKENS)
    baskets = labelled.select(F.array_append(mined, F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = materialize(
        model.associationRules.where(F.col("consequent")[0].startswith("verdict:"))
        .where(~F.exists("antecedent", lambda t: t.startswith("verdict:")))
        .select(F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 9, 99).alias("verdict"),
                "confidence", "support"), "url-rules")
    shorter = rules.select(F.col("tokens").alias("fewer"), F.col("verdict").alias("same"), F.col("confidence").alias("as_sure"))
    # Compare a rule only with those indexed under one of its own tokens.
    indexed = shorter.withColumn("token", F.col("fewer")[0])
    implied = (rules.withColumn("token", F.explode("tokens")).join(indexed, "token")
               .where((F.col("verdict") == F.col("same")) & (F.size("fewer") < F.size("tokens"))
                      & (F.col("as_sure") >= F.col("confidence")) & (F.size(F.array_except("fewer", "tokens")) == 0))
               .select("tokens", "verdict").distinct())
    return rules.join(implied, ["tokens", "verdict"], "left_anti")


def judge_urls(pages: DataFrame, rules: list[PathRule], min_support: float = 0.01,
               min_confidence: float = 0.8, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the given rule that fits, or NULL) and ``verdict``.

    Urls that no given rule fits take the verdict of the most confident mined rule, then
    the better supported; without one they take ``default``. NULL urls have empty host
    and path. Columns of these names, in any case, are replaced; repeated rows are judged alike.
    An empty table gives an empty result.
    """
    fit = fitting_rule(F.col("host"), F.col("path"), rules)
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    urls = (pages.select(F.struct(*[pages[c] for c in kept]).alias("_page"), url_host(pages["url"]).alias("host"), url_path(pages["url"]).alias("path"))
            .withColumn("_fit", fit).withColumn("_tokens", F.array_sort(url_tokens(F.col("host"), F.col("path")))))
    labelled = urls.where("_fit IS NOT NULL").select(F.col("_tokens").alias("tokens"), F.col("_fit.verdict").alias("verdict"))
    mined = mine_rules(labelled, min_support, min_confidence)
    # Many urls share their tokens: each distinct set is matched once.
    sets = materialize(urls.where("_fit IS NULL").groupBy("_tokens").agg(F.count(F.lit(1)).alias("urls")), "url-tokens")
    index = mined.select(F.col("tokens")[F.size("tokens") - 1].alias("token"), "tokens", "verdict", "confidence", "support")
    strength = F.struct("confidence", "support", "verdict")
    decided = (join_small(sets.select("_tokens", F.explode("_tokens").alias("token")), index, "token")
               .where(F.size(F.array_except("tokens", "_tokens")) == 0)
               .groupBy("_tokens").agg(F.max(strength)["verdict"].alias("_mined")))
    return join_small(urls, decided, "_tokens", "left").select(
        "_page.*", "host", "path", F.col("_fit.text").alias("rule"), F.coalesce("_fit.verdict", "_mined", F.lit(default)).alias("verdict"))
