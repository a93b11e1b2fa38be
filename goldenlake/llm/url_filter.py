"""URL filter: rules first, then the ratio of two character language models.

URLs that a rule allows or blocks teach a model of accepted and one of rejected URLs. Both are
Markov models of variable order: the chance of a character after the five before it is blended
with the chances after four and fewer, down to none, each by how much was seen of its context. The
score of a URL is the difference of the two log-likelihoods divided by its length. Every fourth URL
under a rule is kept out of the models and sets the score from which others are allowed.

The models have a row for each sequence of six characters that occurs in the URLs, in any script,
so they learn more from more URLs. Everything is built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldenlake.session import stored
from goldenlake.sources.tables import read_table

# The longest sequences of characters in the models, and what stands before the first character.
LONGEST, BLANK = 6, "\0"
# Scores are told apart to a hundredth, and those beyond ten are counted at ten.
STEP, FURTHEST = 100, 1000


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (ASCII capitals lowered) and path of a URL; both empty without ``://`` or if null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.coalesce(F.regexp_extract(url, pattern, 2), F.lit("")))


def longest_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path`` as (rule, verdict), else null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}"))
                & F.col("path").startswith(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _runs(url: str) -> Column:
    """Every character of a URL, in small letters, behind the five before it."""
    return F.regexp_extract_all(F.concat(F.lit(BLANK * (LONGEST - 1)), F.lower(url)),
                                F.lit(f"(?s)(?=(.{{{LONGEST}}}))."), F.lit(1))


def language_models(urls: DataFrame) -> DataFrame:
    """(run, ratio) for every run of characters in ``urls``: how much likelier its last character
    is among accepted than among rejected URLs, as a difference of logarithms. ``urls`` has
    ``url`` and the boolean ``accept``, null for those that are no examples. Without examples all
    ratios are 0."""
    seen = stored(urls.select("accept", F.explode(_runs("url")).alias("run")).groupBy("run").agg(
        F.count_if("accept").alias("good"), F.count_if(~F.col("accept")).alias("bad")), "url-runs")
    # Shorter runs count once per character before them. What one frequent string shows would
    # otherwise weigh again at every length.
    levels = [seen]
    for length in range(LONGEST - 1, 0, -1):
        levels.append(levels[-1].groupBy(F.substring("run", 2, length).alias("run")).agg(
            F.sum(F.signum("good")).alias("good"), F.sum(F.signum("bad")).alias("bad")))
    chances = None
    for length, counts in enumerate(reversed(levels), 1):
        # For each context: how often it was seen, and how many different characters followed.
        context = Window.partitionBy(F.substring("run", 1, length - 1))
        counts = counts.select("run", *[c for side in ("good", "bad") for c in (
            side, F.sum(side).over(context).alias(f"{side}_all"),
            (F.sum(F.signum(side)).over(context) + 1).alias(f"{side}_weight"))])
        if chances is None:
            counts = counts.withColumns({"good_chance": F.lit(0.01), "bad_chance": F.lit(0.01)})
        else:
            counts = counts.withColumn("shorter", F.substring("run", 2, length - 1)).join(
                chances.withColumnRenamed("run", "shorter").hint("merge"), "shorter")
        chances = counts.select("run", *[
            ((F.col(side) + F.col(f"{side}_weight") * F.col(f"{side}_chance"))
             / (F.col(f"{side}_all") + F.col(f"{side}_weight"))).alias(f"{side}_chance")
            for side in ("good", "bad")])
    return chances.select("run", (F.log("good_chance") - F.log("bad_chance")).alias("ratio"))


def _scores(urls: DataFrame, models: DataFrame) -> DataFrame:
    """(number, score) of ``urls`` (number, url): the mean ratio over the URL's characters.

    A merge join: the size of a table is estimated from its compressed files, before URLs become
    a row per character, so what looks small enough to broadcast may be gigabytes."""
    return (urls.select("number", F.explode(_runs("url")).alias("run"))
            .join(models.hint("merge"), "run").groupBy("number").agg(F.avg("ratio").alias("score")))


def _calibrated(scores: DataFrame) -> DataFrame:
    """One row with ``cut``: the score that best parts accepted from rejected URLs, when errors
    on both sides weigh alike; of several, the one nearest to 0. ``scores``: accept, score."""
    place = F.greatest(F.lit(-FURTHEST), F.least(F.lit(FURTHEST), F.floor(F.col("score") * STEP)))
    bins = scores.groupBy(place.alias("bin")).agg(
        F.count_if("accept").alias("good"), F.count_if(~F.col("accept")).alias("bad"))
    whole, below = Window.partitionBy(), Window.orderBy("bin").rowsBetween(
        Window.unboundedPreceding, -1)
    right = (F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.greatest(
        F.sum("bad").over(whole), F.lit(1)) + 1 - F.coalesce(F.sum("good").over(below), F.lit(0))
        / F.greatest(F.sum("good").over(whole), F.lit(1)))
    # 0 if it lies between the scores of both sides: strings that no example has pull new URLs
    # towards it, so a cut further off would put them all on one side. Else halfway to the scores
    # below, so that neither side has all the room between them.
    lower = F.coalesce(F.lag("bin").over(Window.orderBy("bin")) + 1, "bin")
    between = F.when((lower <= 0) & (F.col("bin") >= 0), F.lit(0.0)).otherwise(
        (F.col("bin") + lower) / 2)
    return bins.select(between.alias("cut"), right.alias("right")).agg(
        (F.max_by("cut", F.struct("right", -F.abs("cut"))) / STEP).alias("cut"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per row of ``pages``: its id, host, path, the rule that decided (or null), verdict
    (``allow`` or ``block``) and score (null for a URL without characters).

    Null URLs and those without ``://`` have an empty host and path, which no rule fits; the
    models judge them like any other text, and a URL without characters is allowed. Repeated
    rows are each judged, alike; an empty table gives an empty result."""
    pages = pages.select(F.col(id_col).alias("id"),
                         F.coalesce(F.col(url_col), F.lit("")).alias("url"))
    host, path = url_parts("url")
    urls = stored(pages.select("url").distinct().withColumns({"host": host, "path": path})
                  .withColumns({"found": longest_rule(rules),
                                "number": F.monotonically_increasing_id()}), "urls")
    kept_out = F.pmod(F.xxhash64("url"), F.lit(4)) == 0
    examples = urls.select("url", F.when(
        ~kept_out, F.col("found.verdict") == "allow").alias("accept"))
    models = stored(language_models(examples), "url-models")
    scored = stored(urls.join(_scores(urls, models), "number", "left"), "url-scores")
    cut = _calibrated(scored.where(F.col("found").isNotNull() & kept_out & F.col(
        "score").isNotNull()).select((F.col("found.verdict") == "allow").alias("accept"), "score"))
    allowed = F.coalesce(F.col("score"), F.lit(float("inf"))) >= F.coalesce(
        cut.scalar(), F.lit(0.0))
    verdict = F.coalesce("found.verdict", F.when(allowed, "allow").otherwise("block"))
    judged = scored.select("url", "host", "path", F.col("found.rule").alias("rule"),
                           verdict.alias("verdict"), "score")
    return pages.join(judged.hint("merge"), "url").select(
        F.col("id").alias(id_col), "host", "path", "rule", "verdict", "score")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every URL of ``pages``: page_id, host, path, rule, verdict, score."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
