"""URL filtering by listed rules and by association rules mined from the URLs they judge.

A listed rule is a host with an optional path: it judges the host and its subdomains where the path
starts with the rule's, and the longest rule wins. The URLs so labelled are baskets of tokens, in which
FP-growth finds combinations that nearly always go with one verdict. Those judge all other URLs.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import with_scalars
from tillwise.llm.textarrays import documents, keep_table

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
SUPPORT, CONFIDENCE = 0.01, 0.9
DEFAULT = "allow"
_VERDICT = "verdict="


def url_host(url: Column) -> Column:
    """From the first ``://`` up to a slash, question mark, hash sign or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host's end up to a question mark, a hash sign or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null where none does."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, _, below = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + below),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct labels of the host, by place from its end, and the words of the path."""
    labels = F.transform(F.reverse(F.split(host, r"\.")), lambda label, i: F.concat(F.lit("host"), i.cast("string"), F.lit("="), label))
    words = F.transform(F.filter(F.split(F.lower(path), "[^a-z]+"), lambda w: w != ""), lambda w: F.concat(F.lit("path="), w))
    return F.array_distinct(F.concat(labels, words))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Token combinations (``tokens``) that go with a ``verdict`` in at least the share ``confidence`` of the rows that
    have them, and occur with it in at least the share ``support`` of all rows. ``labelled`` has ``tokens`` and ``verdict``."""
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit(_VERDICT), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    consequent = F.col("consequent")[0]
    return model.associationRules.where(consequent.startswith(_VERDICT)).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(consequent, len(_VERDICT) + 1, 100).alias("verdict"), "confidence", "support")


def filter_urls(df: DataFrame, url: str = "url", rules: tuple[tuple[str, str], ...] = RULES,
                support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row; they replace columns of the same name.

    Where no listed rule fits, the mined rule of the highest confidence decides, then the longest and the best
    supported; without any, the URL is allowed. Only rules with tokens of the share ``support`` are kept, of which a
    URL holds few, so their index is small whatever the table's size.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    own = [F.col(f"`{c}`") for c in df.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = df.select(F.struct(*own).alias("row"), host.alias("host"), path.alias("path"))
    judged = parsed.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "tokens", url_tokens(F.col("host"), F.col("path")))
    labelled = judged.where("listed is not null").select("tokens", "listed.verdict")
    mined = keep_table(mine_rules(labelled, support, confidence), "url-rules")
    # each rule stands under one of its tokens, the rarest among the rules
    spread = mined.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("uses"))
    keyed = mined.select("*", F.explode("tokens").alias("token")).join(spread, "token").groupBy(
        "tokens", "verdict", "confidence", "support").agg(F.min(F.struct("uses", "token"))["token"].alias("token"))
    entry = F.struct("confidence", F.size("tokens").alias("length"), "support", "verdict", "tokens")
    index = keyed.groupBy("token").agg(F.collect_list(entry).alias("rules")).agg(
        F.map_from_entries(F.collect_list(F.struct("token", "rules"))).alias("index"))
    found = F.flatten(F.filter(F.transform("tokens", lambda t: F.col("index")[t]), lambda r: r.isNotNull()))
    fitting = F.filter(found, lambda r: F.size(F.array_except(r["tokens"], F.col("tokens"))) == 0)
    verdict = F.coalesce(F.col("listed.verdict"), F.array_max(fitting)["verdict"], F.lit(DEFAULT))
    return with_scalars(judged, index).select("row.*", "host", "path", F.col("listed.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page, by its URL."""
    return filter_urls(documents(spark, folder, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
