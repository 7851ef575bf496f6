"""Filter URLs by rules and, where no rule fits, by character language models.

URLs that a rule settles are the examples: one smoothed variable-order Markov model
is fitted to the allowed ones and one to the blocked ones.  Any other URL is judged
by the difference of its log-likelihoods per character, against a threshold
calibrated on the examples.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Longest context in characters; each order backs off to the next shorter one.
ORDER = 3
#: How many observations the shorter context's estimate is worth.
PRIOR = 4.0
#: Stands before the first character.
START = "\u0002"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://`` or for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits the host or a parent domain of it and begins the path; else null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        of_domain = (host == domain) | host.endswith("." + domain)
        fits = F.when(of_domain & path.startswith("/" + start), F.lit(rule)).otherwise(fits)
    return fits


def _contexts(urls: DataFrame) -> DataFrame:
    """A row for each character of each URL: ``gram``, the character after its ``ORDER`` predecessors."""
    padded = F.concat(F.lit(START * ORDER), F.col("url"))
    places = F.explode(F.sequence(F.lit(1), F.length("url")))
    return (urls.filter(F.length("url") > 0).withColumn("padded", padded).withColumn("place", places)
            .withColumn("gram", F.expr(f"substring(padded, place, {ORDER + 1})")).drop("padded", "place"))


def _log_ratios(grams: DataFrame) -> DataFrame:
    """``gram, ratio``: log of P(last character | context) when allowed over when blocked.

    ``grams`` has the total ``allow`` and ``block`` counts of each gram.  The estimate
    of order k is (count + PRIOR * estimate of order k-1) / (count of context + PRIOR),
    the shortest one being uniform.  Each order is a small table of distinct grams.
    """
    table = grams
    for order in range(ORDER + 1):  # order characters of context
        part = F.expr(f"right(gram, {order + 1})")
        whole = Window.partitionBy(F.expr(f"substring(part{order}, 1, {order})"))
        counts = (grams.groupBy(part.alias(f"part{order}")).agg(*[F.sum(c).alias(f"{c}_n") for c in ("allow", "block")])
                  .select(f"part{order}", *[F.struct(F.col(f"{c}_n").alias("n"), F.sum(f"{c}_n").over(whole).alias("of")).alias(f"{c}{order}")
                                            for c in ("allow", "block")]))
        table = table.withColumn(f"part{order}", part).join(counts, f"part{order}")

    def estimate(label: str) -> Column:
        step = lambda below, k: (F.col(f"{label}{k}.n") + PRIOR * below) / (F.col(f"{label}{k}.of") + PRIOR)
        return reduce(step, range(ORDER + 1), F.lit(1 / 256))

    return table.select("gram", (F.log(estimate("allow")) - F.log(estimate("block"))).alias("ratio"))


def _threshold(scored: DataFrame) -> DataFrame:
    """One row, ``threshold``: the score that best parts allowed from
    blocked examples, both sides counting alike; 0 where either side has none."""
    side = lambda label: F.coalesce(F.sum(F.when(F.col("label") == label, F.col("n"))), F.lit(0))
    steps = (scored.filter("label is not null").groupBy(F.round("score", 2).alias("step"))
             .agg(side("allow").alias("allow"), side("block").alias("block")))
    below, everything = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = lambda c, over: F.coalesce(F.sum(c).over(over), F.lit(0)) / F.greatest(F.sum(c).over(everything), F.lit(1))
    gain = share("block", below) - share("allow", below)
    both = (F.sum("allow").over(everything) > 0) & (F.sum("block").over(everything) > 0)
    cut = (F.col("step") + F.lag("step", 1, 0.0).over(Window.orderBy("step"))) / 2  # halfway to the next lower score
    return (steps.select("step", cut.alias("cut"), F.when(both, gain).alias("gain")).filter("gain is not null")
            .agg(F.coalesce(F.max_by("cut", F.struct("gain", "step")), F.lit(0.0)).alias("threshold")))


def judge_urls(pages: DataFrame, rules: dict[str, str], id: str = "page_id", url: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict, score``, one row per input row.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  A URL without a rule is
    allowed if its score reaches the threshold; null and empty URLs score 0.  Equal
    URLs are scored once, so a URL that fills a third of the table costs one.
    """
    address = F.coalesce(F.col(url), F.lit(""))
    host, path = url_host(address), url_path(address)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    rule = matching_rule(host, path, rules)
    urls = (pages.groupBy(address.alias("url")).agg(F.count("*").alias("n"))
            .withColumn("label", verdicts[matching_rule(url_host(F.col("url")), url_path(F.col("url")), rules)]))
    characters = _contexts(urls)
    count = lambda label: F.coalesce(F.sum(F.when(F.col("label") == label, F.col("n"))), F.lit(0)).alias(label)
    ratios = _log_ratios(characters.groupBy("gram").agg(count("allow"), count("block")))
    scores = (characters.join(ratios, "gram").groupBy("url").agg(F.avg("ratio").alias("score"), F.first("label").alias("label"),
                                                                 F.first("n").alias("n")))
    judged = scores.select(F.col("url").alias("scored"), "score",
                           F.when(F.col("score") >= _threshold(scores).scalar(), "allow").otherwise("block").alias("by_model"))
    rows = pages.select(F.col(id), address.alias("address"), host.alias("host"), path.alias("path"), rule.alias("rule"))
    return rows.join(judged, F.col("address") == F.col("scored"), "left").select(
        id, "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], "by_model", F.lit("allow")).alias("verdict"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
