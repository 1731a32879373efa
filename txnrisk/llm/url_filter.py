"""Judge URLs by rules, and where no rule fits, by two character language models.

One model learns the URLs that rules accept, the other those that rules reject.  Both are Markov models
of variable order: the probability of a letter after the last five letters is mixed with that after the
last four, and so on down (Witten-Bell smoothing), so long contexts count only where they were seen
often.  A URL's score is the difference of its two log-likelihoods, divided by its length.  The cut-off
is calibrated on a fifth of the judged URLs that the models have not seen.

The n-gram counts are tables and grow with the URLs; nothing but the calibration histogram is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.tables import settled

ORDER = 5
START, END = "\u0002", "\u0003"
#: Letters that unseen text may hold, for the lowest order.
ALPHABET = 256
Rule = tuple[str, str, str]  # host, path, verdict


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path; both are empty for null and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.coalesce(lower_ascii(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))
    return host, path


def after_host(url: Column) -> Column:
    """Everything behind the host, with query and fragment; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits the host or a parent domain and begins the path, or null."""
    out = None
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        told = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, told) if out is None else out.when(fits, told)
    return out if out is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def _grams(texts: DataFrame, *keep: str) -> DataFrame:
    """One row per letter of ``text``, with the letters before it."""
    padded = F.concat(F.lit(START * ORDER), F.col("text"), F.lit(END))
    return texts.select(*keep, padded.alias("s")).select(
        *keep, F.explode(F.transform(F.sequence(F.lit(1), F.length("s") - ORDER), lambda i: F.col("s").substr(i, F.lit(ORDER + 1)))).alias("gram"))


def log_ratios(texts: DataFrame) -> DataFrame:
    """``gram, ratio``: how much likelier its last letter is among accepted than rejected URLs.

    ``texts`` has ``text`` and ``learn``: ``allow``, ``block``, or null for URLs that are only scored.
    """
    counts = settled(_grams(texts, "learn").groupBy("gram").agg(
        F.count_if(F.col("learn") == "allow").alias("a"), F.count_if(F.col("learn") == "block").alias("b")))
    lower = None
    for order in range(ORDER + 1):
        level = counts.groupBy(F.right("gram", F.lit(order + 1)).alias("gram")).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        context = Window.partitionBy(F.left("gram", F.lit(order)))
        for c in "ab":
            level = level.withColumn(f"n{c}", F.sum(c).over(context)).withColumn(f"t{c}", F.count_if(F.col(c) > 0).over(context))
        if lower is None:
            mixed = [((F.col(c) + 0.5) / (F.col(f"n{c}") + 0.5 * ALPHABET)).alias(f"p{c}") for c in "ab"]
            lower = level.select("gram", *mixed)
        else:
            below = lower.select(F.col("gram").alias("tail"), F.col("pa").alias("la"), F.col("pb").alias("lb"))
            seen = level.withColumn("tail", F.right("gram", F.lit(order))).join(below, "tail")
            mixed = [F.when(F.col(f"n{c}") > 0, (F.col(c) + F.col(f"t{c}") * F.col(f"l{c}")) / (F.col(f"n{c}") + F.col(f"t{c}")))
                     .otherwise(F.col(f"l{c}")).alias(f"p{c}") for c in "ab"]
            lower = seen.select("gram", *mixed)
    return lower.select("gram", F.log(F.col("pa") / F.col("pb")).alias("ratio"))


def calibrate(judged: DataFrame, step: float = 0.01) -> float:
    """The cut-off with the fewest errors on ``judged(score, verdict)``, both verdicts weighing alike."""
    bins = judged.groupBy(F.floor(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "score")) / step).alias("bin")).agg(
        F.count_if(F.col("verdict") == "allow").alias("a"), F.count_if(F.col("verdict") == "block").alias("b"))
    rows = sorted(bins.collect(), key=lambda r: r["bin"])
    a, b = sum(r["a"] for r in rows), sum(r["b"] for r in rows)
    if not a or not b:
        return 0.0
    wrong = best = 1.0  # everything is allowed: all rejected URLs are wrong
    first = last = rows[0]["bin"]
    for r, after in zip(rows, [*rows[1:], None]):
        wrong += r["a"] / a - r["b"] / b
        if after and wrong < best - 1e-12:
            best, first, last = wrong, r["bin"] + 1, after["bin"]
    return (first + last) / 2 * step


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of every row of ``pages(page_id, url)``.

    The models read host, path, query and fragment.  A null URL or one without ``://`` has an empty host and path, and the models judge it as such.  If
    the rules accept or reject nothing, the models know nothing and allow the rest.  Repeated rows and
    null ids are kept; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), after_host(F.col("url")).alias("rest"))
    pages = pages.withColumn("by_rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("text", F.concat("host", "rest"))
    texts = settled(pages.select("text", F.col("by_rule.verdict").alias("verdict")).distinct())
    kinds = {r[0] for r in texts.select("verdict").distinct().collect()}
    if not {"allow", "block"} <= kinds:
        return pages.select("page_id", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", F.lit("allow")).alias("verdict"), F.lit(0.0).alias("score"))
    unseen = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    ratios = log_ratios(texts.withColumn("learn", F.when(~unseen, F.col("verdict"))))
    scores = settled(_grams(texts, "text", "verdict").join(ratios, "gram").groupBy("text", "verdict").agg(F.avg("ratio").alias("score")))
    cut = calibrate(scores.where("verdict is not null").where(unseen))
    by_model = F.when(F.col("score") >= cut, "allow").otherwise("block")
    return pages.join(scores.select("text", "score"), "text").select(
        "page_id", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", by_model).alias("verdict"), "score")
