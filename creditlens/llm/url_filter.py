"""URL filter: rules for known sites, and character language models for the rest.

Two variable-order Markov models, of accepted and of rejected URLs, predict each
character from up to three before it. Longer contexts are smoothed with the
shorter ones. A URL is blocked if, a character, the model of rejected URLs
explains it better than that of accepted ones by more than a threshold. The
threshold lies midway between the means of accepted and rejected URLs that trial
models have not seen. All of it is DataFrame operations on the distinct
character runs of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.storage import stored
from creditlens.sources.tables import read_table

#: Site and path start, and the verdict for URLs there; the longest rule that fits wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words between dots and hyphens of a host that mark a URL as an example of rejected ones.
REJECTED_WORDS = ["ads", "adult", "bets", "casino", "pills", "poker", "porn", "spam", "track", "viagra", "xxx"]
CONTEXT = 3
SMOOTHING = 2.0  # weight of the shorter context, in observations
ALPHABET = 128
HELD_OUT = 4  # one address in so many is kept from the trial models and sets the threshold


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path of a URL; both empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    upper = "".join(map(chr, range(65, 91)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` for the host or a parent of it whose path the given path starts with, or null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, slash, start = rule.partition("/")
        on_site = (host == site) | host.endswith("." + site)
        fits = F.when(on_site & path.startswith(slash + start), F.lit(rule)).otherwise(fits)
    return fits


def _runs(urls: DataFrame, *keep: str) -> DataFrame:
    """Each character of ``address`` with the CONTEXT before it."""
    padded = F.concat(F.lit("\x02" * CONTEXT), F.col("address"))
    places = F.sequence(F.lit(1), F.length("address"))
    return urls.where("address <> ''").select(*keep, F.explode(F.transform(places, lambda i: F.substring(padded, i, F.lit(CONTEXT + 1)))).alias("run"))


def log_ratios(counts: DataFrame) -> DataFrame:
    """``run, ratio`` from ``run, accepted, rejected``: how much likelier the last character is for rejected URLs.

    The logarithm of the ratio of its probabilities after the characters before it.
    """
    kinds = ["accepted", "rejected"]
    ends = [F.struct(F.lit(k).alias("k"), F.lit(True).alias("whole"), F.substring("run", CONTEXT + 1 - k, k + 1).alias("part")) for k in range(CONTEXT + 1)]
    before = [F.struct(F.lit(k).alias("k"), F.lit(False).alias("whole"), F.substring("run", CONTEXT + 1 - k, k).alias("part")) for k in range(CONTEXT + 1)]
    parts = counts.select("run", *kinds, F.explode(F.array(*ends, *before)).alias("p")).select("run", *kinds, "p.*")
    sums = parts.groupBy("k", "whole", "part").agg(*[F.sum(c).alias(f"n_{c}") for c in kinds])
    named = parts.join(sums, ["k", "whole", "part"])
    wide = named.groupBy("run").agg(
        *[
            F.max(F.when((F.col("k") == k) & (F.col("whole") == whole), F.col(f"n_{c}"))).alias(f"{c}_{k}_{whole}")
            for c in kinds
            for k in range(CONTEXT + 1)
            for whole in (True, False)
        ]
    )
    chance = {}
    for c in kinds:
        chance[c] = F.lit(1.0 / ALPHABET)
        for k in range(CONTEXT + 1):
            chance[c] = (F.col(f"{c}_{k}_True") + SMOOTHING * chance[c]) / (F.col(f"{c}_{k}_False") + SMOOTHING)
    return wide.select("run", (F.log(chance["rejected"]) - F.log(chance["accepted"])).alias("ratio"))


def _scored(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """``address, rejected, score``: the mean ratio of an address's characters."""
    return _runs(urls, "address", "rejected").join(ratios, "run").groupBy("address", "rejected").agg(F.avg("ratio").alias("score"))


def _middle(scores: DataFrame) -> float | None:
    """Midway between the mean scores of accepted and rejected URLs, or None without both."""
    means = dict(scores.where("rejected IS NOT NULL").groupBy("rejected").agg(F.avg("score")).collect())
    return (means[True] + means[False]) / 2 if len(means) == 2 else None


def judged_urls(pages: DataFrame, rules: dict[str, str] = RULES, examples: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for each row of ``pages`` (page_id, url).

    The models learn from ``examples`` (url, rejected). Without them, the pages' own URLs
    are examples, rejected where the host has one of ``REJECTED_WORDS``.

    ``verdict`` is that of the rule, if one fits, else `block` or `allow` by
    ``score``: the log-likelihood difference a character, less the threshold.
    An address without characters scores 0 and is allowed, as is everything unless
    there are examples of both kinds. Where the held-out ones lack one kind, all
    examples set the threshold. Repeated rows and null ids are judged like others;
    other columns are ignored.
    """
    def placed(df: DataFrame, *keep: str | Column) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        return df.select(*keep, host.alias("host"), path.alias("path")).withColumn("address", F.concat("host", "path"))

    pages = placed(pages, "page_id")
    marked = F.col("host").rlike(rf"(^|[.-])({'|'.join(REJECTED_WORDS)})([.-]|$)")
    label = marked if examples is None else F.lit(None).cast("boolean")
    urls = pages.select("address", label.alias("rejected")).distinct()
    if examples is not None:
        urls = urls.union(placed(examples, "rejected").select("address", "rejected").distinct())
    urls = urls.withColumn("held", F.pmod(F.xxhash64("address"), F.lit(HELD_OUT)) == 0)
    kinds = {"accepted": ~F.col("rejected"), "rejected": F.col("rejected")}
    counts = _runs(urls, "rejected", "held").groupBy("run").agg(
        *[F.count_if(c).alias(f"all_{name}") for name, c in kinds.items()],
        *[F.count_if(c & ~F.col("held")).alias(f"trial_{name}") for name, c in kinds.items()],
    )
    counts = stored(counts, "url-runs")
    trial, whole = (log_ratios(counts.select("run", *[F.col(f"{part}_{name}").alias(name) for name in kinds])) for part in ("trial", "all"))
    scores = stored(_scored(urls, whole), "url-scores")
    threshold = _middle(_scored(urls.where("held"), trial))
    if threshold is None:
        threshold = _middle(scores)
    if threshold is None:
        threshold = float("inf")
    scores = scores.groupBy("address").agg((F.first("score") - threshold).alias("score"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = pages.join(scores, "address", "left").select("page_id", "host", "path", rule.alias("rule"), F.coalesce("score", F.lit(0.0)).alias("score"))
    verdict = F.when(F.col("score") > 0, "block").otherwise("allow")
    for name, of_rule in rules.items():
        verdict = F.when(F.col("rule") == name, of_rule).otherwise(verdict)
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of the pages table."""
    return judged_urls(read_table(spark, data_dir, "pages"))
