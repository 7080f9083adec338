"""URL filters: listed rules first, then combinations of URL tokens mined from all URLs.

Frequent combinations are found with Spark's FP-growth. Association rules that end in the label
``block`` and pass the support and confidence bounds are kept, and are matched through an
inverted index: each rule is filed under its rarest token, so a URL meets only rules whose
rarest token it holds. Everything runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.llm.shared import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCKED, ALLOWED = "label=block", "label=allow"
#: (verdict, host, path): a rule covers its host, all subdomains, and paths that start with its own.
LISTED_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case.

    Empty for a null URL or one without ``://``.
    """
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is empty by rule."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _longest_rule(host: Column, path: Column, rules, value) -> Column:
    """``value(rule)`` of the longest listed rule that covers the URL; null where none does."""
    ordered = sorted(rules, key=lambda r: len(r[1]) + len(r[2]), reverse=True)
    fits = [((host == r[1]) | host.endswith("." + r[1])) & path.startswith(r[2]) for r in ordered]
    return F.coalesce(*(F.when(fit, F.lit(value(r))) for fit, r in zip(fits, ordered)), F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: labels of the host and path segments; segments with digits are page ids and left out."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), x))
    kept = F.filter(F.concat(labels, segments), lambda x: ~x.rlike(r":$|^path:.*[0-9]"))
    return F.array_sort(F.array_distinct(kept))


def mine_rules(urls: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """Blocking rules ``(tokens, index_token, confidence, support)`` from ``(tokens, blocked)`` rows.

    A rule is kept if at least ``min_support`` of the URLs hold its tokens and are blocked, and at
    least ``min_confidence`` of the URLs with its tokens are. No rows give no rules.
    """
    baskets = urls.select(
        F.concat("tokens", F.array(F.when(F.col("blocked"), BLOCKED).otherwise(ALLOWED))).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(
        (F.element_at("consequent", 1) == BLOCKED) & ~F.array_contains("antecedent", ALLOWED)
    ).select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")
    token_counts = model.freqItemsets.where(F.size("items") == 1).select(
        F.element_at("items", 1).alias("token"), "freq"
    )
    rarest = (
        rules.select("tokens", "confidence", "support", F.explode("tokens").alias("token"))
        .join(token_counts, "token")
        .groupBy("tokens", "confidence", "support")
        .agg(F.min_by("token", F.struct("freq", "token")).alias("index_token"))
    )
    return rarest.select("tokens", "index_token", "confidence", "support")


def judge_urls(pages: DataFrame, rules=LISTED_RULES, min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """One row per row of ``pages (page_id, url)`` with its verdict, ``allow`` or ``block``.

    The longest listed rule decides. URLs that none covers are blocked where a mined rule matches,
    else allowed. Rules are mined from all URLs, and only those that a listed rule blocks count as
    blocked: tokens that are as usual elsewhere, like a language, make no rule. ``rule`` is the listed rule
    as host and path (null: none), ``mined_tokens`` and ``mined_confidence`` the most confident
    mined match of any URL, the shortest among equals. Other columns of ``pages`` are ignored.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    judged = parts.select(
        "page_id", "host", "path",
        _longest_rule(host, path, rules, lambda r: r[1] + r[2]).alias("rule"),
        _longest_rule(host, path, rules, lambda r: r[0]).alias("listed"),
        url_tokens(host, path).alias("tokens"),
    )
    labelled = judged.select("tokens", F.col("listed").eqNullSafe("block").alias("blocked"))
    mined = stored(mine_rules(labelled, min_support, min_confidence), "url-rules").select(
        F.col("tokens").alias("mined_tokens"), "index_token", F.col("confidence").alias("mined_confidence")
    )
    # URLs share few token sets, so each set is matched once and joined back.
    matched = (
        judged.select("tokens").distinct()
        .select("tokens", F.explode("tokens").alias("index_token"))
        .join(mined, "index_token")
        .where(F.size(F.array_except("mined_tokens", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max(F.struct("mined_confidence", (-F.size("mined_tokens")).alias("n"), "mined_tokens")).alias("best"))
    )
    return judged.join(matched, "tokens", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("listed", F.when(F.col("best").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        F.array_join("best.mined_tokens", " ").alias("mined_tokens"),
        F.col("best.mined_confidence").alias("mined_confidence"),
    )
