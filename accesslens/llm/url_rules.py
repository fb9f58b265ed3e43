"""Judge web addresses by a rule list, and the rest by mined token rules.

The rule list decides wherever a rule fits. Those decisions are also the
labels from which FP-growth learns which combinations of URL tokens go with
a verdict, so that addresses outside the list are judged by what they share
with listed ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.staging import stage

ALLOW, BLOCK = "allow", "block"
#: Token of every address; its rule is the verdict that most listed addresses get.
ANY = "any"


@dataclass(frozen=True)
class SiteRule:
    """``verdict`` for a host with all its subdomains and paths starting with ``path``."""

    verdict: str
    host: str
    path: str


DEFAULT_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the path; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: tuple[SiteRule, ...]) -> Column:
    """The longest fitting rule as ``length, rule, verdict``; NULL if none fits."""
    fits = [
        F.when(
            ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path)),
            F.struct(
                F.lit(len(rule.host + rule.path)).alias("length"),
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in rules
    ]
    return F.array_max(F.array(*fits))


def _outer(parts: Column, own: int) -> Column:
    """The first ``own`` parts, and all further ones joined as one."""
    rest = F.array_join(F.slice(parts, own + 1, F.greatest(F.size(parts) - own, F.lit(0))), "/")
    return F.array_append(F.slice(parts, 1, own), rest)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of an address, at most eleven; none without a host.

    ``host:<label>`` stands for each of the last three labels and
    ``path:<segment>`` for each of the first five segments, digit runs shown
    as their first digit and ``#``. What lies beyond is one token of its own
    kind, so that long paths cannot multiply the combinations to mine.
    ``any`` belongs to every address and carries the overall verdict.
    """
    labels = F.transform(_outer(F.reverse(F.split(host, r"\.")), 3), lambda x: F.concat(F.lit("host:"), x))
    segments = F.filter(F.split(path, "/"), lambda x: x != "")
    segments = F.transform(_outer(segments, 5), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"([0-9])[0-9]*", "$1#")))
    tokens = F.filter(F.array_distinct(F.concat(labels, segments)), lambda x: ~x.isin("host:", "path:"))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.array_append(tokens, F.lit(ANY)))


def mine_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.5) -> DataFrame:
    """``tokens, verdict, confidence, support`` of the token sets that predict a verdict.

    ``labelled`` has ``tokens`` and ``verdict``. Sets seen with the verdict in
    less than ``min_support`` of its rows, or followed by it in less than
    ``min_confidence`` of their rows, are pruned. So are sets that a set with
    one token less predicts at least as surely.
    """
    verdicts = F.concat(F.lit("verdict:"), "verdict")
    baskets = labelled.select(F.array_append(F.filter("tokens", lambda x: x != ANY), verdicts).alias("items"))
    # The overall verdict needs no mining: every basket would hold its token.
    rows = labelled.groupBy("verdict").agg(F.count("*").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(0)))
    overall = rows.select(F.array(F.lit(ANY)).alias("tokens"), "verdict", share.alias("confidence"), share.alias("support"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    verdict = F.col("consequent")[0]
    mined = model.associationRules.where(F.startswith(verdict, F.lit("verdict:"))).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring(verdict, len("verdict:") + 1, 100).alias("verdict"),
        "confidence",
        "support",
    )
    found = stage(mined.union(overall.where(F.col("confidence") >= min_confidence)), "mined-url-rules")
    shorter = F.transform("tokens", lambda x: F.array_remove("tokens", x))
    shorter = F.when(F.size("tokens") == 1, F.array(F.array(F.lit(ANY)))).otherwise(shorter)
    general = found.groupBy(F.col("tokens").alias("fewer")).agg(F.max("confidence").alias("surest"))
    longer = found.where(F.col("tokens") != F.array(F.lit(ANY))).select("tokens", "confidence", F.explode(shorter).alias("fewer"))
    beaten = longer.join(general, "fewer").where("surest >= confidence").select("tokens", "confidence").distinct()
    return found.join(beaten, ["tokens", "confidence"], "left_anti").select("tokens", "verdict", "confidence", "support")


def _best_mined(token_sets: DataFrame, mined: DataFrame) -> DataFrame:
    """For each distinct ``known`` token set, the surest mined rule all of whose tokens it holds."""
    numbered = mined.select(F.xxhash64("tokens", "verdict").alias("rule_id"), F.size("tokens").alias("needed"), "*")
    index = numbered.withColumn("token", F.explode("tokens"))
    hits = token_sets.select("known", F.explode("known").alias("token")).join(index, "token")
    order = F.struct("confidence", "support", "verdict", "tokens")
    whole = hits.groupBy("known", "rule_id").agg(F.count("*").alias("held"), F.first("needed").alias("needed"), F.first(order).alias("mined"))
    return whole.where("held = needed").groupBy("known").agg(F.max("mined").alias("mined"))


def judge_urls(
    pages: DataFrame,
    rules: tuple[SiteRule, ...] = DEFAULT_RULES,
    url_col: str = "url",
    id_col: str = "page_id",
    min_support: float = 0.01,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return ``id, host, path, rule, verdict, mined_tokens, confidence`` for every row.

    Where no listed rule fits, ``rule`` is NULL and the surest mined rule
    decides; ``mined_tokens`` is its evidence. Every address with a host holds
    at least the token of the overall verdict, so with ``min_confidence`` at
    0.5 and two verdicts each gets a mined one. NULL addresses and ones
    without ``://`` have an empty host and path and are allowed, as is
    everything where no address is listed.

    Tokens rarer than ``min_support`` can be in no mined rule, so the
    vocabulary kept for matching holds at most (tokens per address) /
    ``min_support`` entries whatever the number of pages.
    """
    parts = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = parts.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    tokens = url_tokens(F.col("host"), F.col("path"))
    listed = judged.where("listed is not null")
    mined = stage(mine_rules(listed.select(tokens.alias("tokens"), F.col("listed.verdict").alias("verdict")), min_support, min_confidence), "url-rules")
    vocabulary = [r[0] for r in mined.select(F.explode("tokens")).distinct().collect()]
    known = F.array_sort(F.array_intersect(tokens, F.lit(vocabulary) if vocabulary else F.array().cast("array<string>")))
    others = judged.where("listed is null").withColumn("known", known)
    # Stored first, so that the join may split token sets that very many addresses share.
    best = stage(_best_mined(others.select("known").distinct(), mined), "url-verdicts")
    others = others.join(best, "known", "left").select("id", "host", "path", "listed", "mined")
    listed = listed.select("id", "host", "path", "listed", F.lit(None).cast(best.schema["mined"].dataType).alias("mined"))
    return listed.union(others).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
        F.col("mined.tokens").alias("mined_tokens"),
        F.col("mined.confidence").alias("confidence"),
    )
