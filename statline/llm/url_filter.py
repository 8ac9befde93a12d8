"""Judge URLs by rules, and those without a rule by how their characters read.

Two Markov models learn the characters of URLs that rules accept and of those they reject. Each weighs
contexts of up to four characters against shorter ones. A URL's score is the difference of its logarithmic
likelihoods per character; the limit is where scores of other URLs with a rule part best. All of it is
column functions, and only pieces of five characters with their counts are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.llm.words import saved

#: Characters of the longest context.
CONTEXT = 4
#: How much a shorter context counts: as this many characters seen.
SMOOTHING = 4.0
#: Characters that could follow when nothing is known.
ALPHABET = 256.0
START = "\x02" * CONTEXT


def host(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark, hash or the end, with A-Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, or null. A rule is a host, which stands for its subdomains too, and the start of a path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _pieces(text: Column) -> Column:
    """For every character the four before it and itself."""
    marked = F.concat(F.lit(START), text)
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(marked, i, F.lit(CONTEXT + 1)))).otherwise(F.array().cast("array<string>"))


def _ratios(wanted: DataFrame, counts: DataFrame) -> DataFrame:
    """For each piece, the logarithm of how much likelier the model of accepted URLs finds its last character, in millionths."""
    scored = wanted.select("piece", F.lit(1 / ALPHABET).alias("yes"), F.lit(1 / ALPHABET).alias("no"))
    for n in range(CONTEXT + 1):
        context = F.substring("piece", CONTEXT + 1 - n, n)
        after = counts.groupBy(F.substring("piece", CONTEXT + 1 - n, n + 1).alias("end")).agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r"))
        all_after = counts.groupBy(context.alias("context")).agg(F.sum("accepted").alias("all_a"), F.sum("rejected").alias("all_r"))
        scored = scored.withColumn("end", F.substring("piece", CONTEXT + 1 - n, n + 1)).withColumn("context", context).join(after, "end", "left").join(all_after, "context", "left")
        scored = scored.select("piece", *[((F.coalesce(F.col(seen), F.lit(0)) + SMOOTHING * F.col(p)) / (F.coalesce(F.col(every), F.lit(0)) + SMOOTHING)).alias(p)
                                         for p, seen, every in (("yes", "a", "all_a"), ("no", "r", "all_r"))])
    return scored.select("piece", F.round(1e6 * F.ln(F.col("yes") / F.col("no"))).cast("long").alias("ratio"))


def _limit(scores: DataFrame) -> float:
    """The score, in hundredths, below which URLs are rejected: where the two shares of errors sum to the least."""
    bins = scores.groupBy(F.round(100 * F.greatest(F.lit(-20.0), F.least(F.lit(20.0), F.col("score")))).alias("bin")).agg(F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r"))
    below, every = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = F.coalesce(F.sum("a").over(below) / F.sum("a").over(every), F.lit(0.0)) - F.coalesce(F.sum("r").over(below) / F.sum("r").over(every), F.lit(0.0))
    best = bins.where("bin is not null").withColumn("errors", F.round(share, 9)).orderBy("errors", F.abs("bin"), "bin").first()
    return best["bin"] / 100 if best and best["errors"] < 0 else 0.0


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """For every page ``host``, ``path``, the ``rule`` that fits its URL or null, ``verdict`` (allow or block) and ``score``.

    The models learn from four fifths of the distinct URLs with a rule and set the limit on the rest. Each
    row of the input gives one row. A URL that is null or without :// has an empty host and path, no score,
    and is allowed. If no rule accepts or none rejects a URL, those without a rule are allowed.
    """
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url")).select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rule = match_rule(F.col("host"), F.col("path"), [*allow, *block])
    text = F.concat("host", "path")
    urls = rows.select("host", "path").distinct().select(text.alias("url"), rule.isin(*allow).alias("accepted")).groupBy("url").agg(F.max("accepted").alias("accepted"))
    urls = saved(urls.where("url <> ''"))
    pieces = urls.select("url", "accepted", (F.pmod(F.crc32(F.col("url").cast("binary")), F.lit(5)) == 0).alias("held"), F.explode(_pieces(F.col("url"))).alias("piece"))
    counts = saved(pieces.groupBy("piece").agg(F.count_if(F.col("accepted") & ~F.col("held")).alias("accepted"), F.count_if(~F.col("accepted") & ~F.col("held")).alias("rejected")))
    ratios = saved(_ratios(counts.select("piece"), counts))
    scores = pieces.join(ratios, "piece").groupBy("url").agg((F.sum("ratio") / F.count("*") / 1e6).alias("score"), F.first("accepted").alias("accepted"), F.first("held").alias("held"))
    scores = saved(scores)
    sides = urls.agg(F.count_if("accepted"), F.count_if(~F.col("accepted"))).first()
    limit = _limit(scores.where("held and accepted is not null")) if all(sides) else float("-inf")
    judged = rows.withColumn("url", text).join(scores.select("url", "score"), "url", "left")
    known = F.when(rule.isin(*allow), "allow").when(rule.isNotNull(), "block")
    learned = F.when(F.col("score") < limit, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(known, learned).alias("verdict"), "score")
