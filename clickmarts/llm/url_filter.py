"""Blocking and allowing URLs by host rules, and by a model of host and path words.

Host names run words together.  A unigram model of the words that the pages use
splits them again: of all splits, the one whose words are likeliest (Viterbi).
A multinomial naive Bayes model over host and path words, learned from the URLs
that the rules decide, judges the URLs that no rule fits.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from clickmarts.session import materialize

#: No label of a host name is longer; longer runs of letters are not split.
LABEL_LETTERS = 63

#: Verdict, host and path prefix.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits columns host and path, as (verdict, rule), or NULL.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, host, path in sorted(rules, key=lambda rule: (len(rule[1] + rule[2]), rule[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(host + path).alias("rule"))).otherwise(found)
    return found


def word_counts(pages: DataFrame, html: str = "html") -> DataFrame:
    """Rows (word, n): how often the text of all pages has each a-z word."""
    text = F.lower(F.regexp_replace(html, r"<[^>]*>", " "))
    words = pages.select(F.explode(F.split(text, r"[^a-z]+")).alias("word")).where("word <> ''")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def split_name(name: str, costs: dict[str, float], highest: float | None = None) -> list[str]:
    """The likeliest words that ``name`` joins.  Letters outside all words stay
    together as one unknown word, each at a cost above that of any known one.
    ``highest`` is the highest cost of all words, if ``costs`` has only some."""
    unknown = (max(costs.values(), default=0.0) if highest is None else highest) + 5.0
    longest = max(map(len, costs), default=0)
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1][0] + unknown, end - 1)]
        for start in range(max(0, end - longest), end):
            cost = costs.get(name[start:end])
            if cost is not None:
                options.append((best[start][0] + cost, start))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        if words and words[-1] not in costs and name[start:end] not in costs:
            words[-1] = name[start:end] + words[-1]
        else:
            words.append(name[start:end])
        end = start
    return words[::-1]


@F.pandas_udf(ArrayType(StringType()))
def _pieces(hosts: pd.Series, paths: pd.Series) -> pd.Series:
    """Host labels and path words, marked as such; numbers count as 0."""
    def pieces(text: str, kind: str) -> list[str]:
        return [f"{kind}:{'0' if piece.isdigit() else piece.lower()}" for piece in re.findall(r"[^\W\d_]+|\d+", text)]
    return pd.Series([pieces(host, "host") + pieces(path, "path") for host, path in zip(hosts, paths)], dtype=object)


@F.pandas_udf(ArrayType(StringType()))
def _possible_words(labels: pd.Series) -> pd.Series:
    return pd.Series([list({run[start:end] for run in re.findall("[a-z]+", label) if len(run) <= LABEL_LETTERS for start in range(len(run))
                            for end in range(start + 1, len(run) + 1)}) for label in labels], dtype=object)


def rule_pieces(rules: list[tuple[str, str, str]]) -> list[str]:
    """The host labels and path words that the rules name, marked as such."""
    return sorted({f"{kind}:{part}" for _, host, path in rules for kind, text in (("host", host), ("path", path)) for part in re.findall(r"[^\W\d_]+", text)})


def split_labels(labels: DataFrame, counts: DataFrame) -> DataFrame:
    """Rows (label, words) for distinct ``label``s, split by the word ``counts``.

    Each label meets only the counts of words that it contains, so the counts
    can be of any size.
    """
    size = counts.agg(F.sum("n").alias("total"), F.min("n").alias("least")).first()
    total, highest = size["total"] or 1, math.log((size["total"] or 1) / (size["least"] or 1))
    known = (labels.select("label", F.explode(_possible_words("label")).alias("word")).join(counts, "word")
             .groupBy("label").agg(F.collect_list("word").alias("known"), F.collect_list("n").alias("n")))

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, known: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([split_name(name, {} if words is None else {word: math.log(total / n) for word, n in zip(words, ns)}, highest)
                          for name, words, ns in zip(names, known, counts)], dtype=object)

    return labels.join(known, "label", "left").select("label", split("label", "known", "n").alias("words"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Rows (page_id, host, path, rule, verdict, block_score), one per row of ``pages``.

    Reads columns page_id, url and html; others are ignored.  rule is NULL where
    none fits; then the model decides, and block_score is its log odds.  The rules' own
    words are no evidence, as they would only repeat the rules.  NULL
    urls, and urls without ``://``, have an empty host and path.  Where the rules
    decide no URL at all, there is nothing to learn from and URLs are allowed.
    """
    urls = materialize(pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
                       .withColumn("found", fitting_rule(rules)).withColumn("pieces", _pieces("host", "path"))
                       .withColumn("row", F.monotonically_increasing_id()), "urls")
    blocked = F.count_if(F.col("found.verdict") == "block").alias("b")
    allowed = F.count_if(F.col("found.verdict") == "allow").alias("a")
    prior = urls.agg(blocked, allowed).first()

    # Pieces are counted before they are split into tokens, so a common one is split once.
    placed = urls.select("row", "found", F.explode("pieces").alias("piece")).where(~F.col("piece").isin(rule_pieces(rules)))
    pieces = materialize(placed.groupBy("piece").agg(blocked, allowed), "url_pieces")
    labels = pieces.where(F.col("piece").startswith("host:")).select(F.expr("substring(piece, 6)").alias("label"))
    split = split_labels(labels, materialize(word_counts(pages), "word_counts")).select(
        F.concat(F.lit("host:"), "label").alias("piece"), F.explode("words").alias("word"))
    tokens = materialize(pieces.join(split, "piece", "left").select(
        "piece", "b", "a", F.coalesce(F.concat(F.lit("host:"), "word"), "piece").alias("token")), "url_tokens")

    seen = materialize(tokens.groupBy("token").agg(F.sum("b").alias("b"), F.sum("a").alias("a")).where("a + b > 0"), "seen_tokens")
    sums = seen.agg(F.count(F.lit(1)).alias("n"), F.sum("b").alias("b"), F.sum("a").alias("a")).first()
    in_blocked, in_allowed = ((sums[k] or 0) + sums["n"] + 1 for k in "ba")
    start = math.log((prior["b"] + 1) / (prior["a"] + 1)) if sums["n"] else -1.0
    # Sums of decimals do not depend on the order of rows.
    odds = (F.log((F.col("b") + 1) / in_blocked) - F.log((F.col("a") + 1) / in_allowed)).cast("decimal(18,12)")
    weights = tokens.select("piece", "token").join(seen.select("token", odds.alias("odds")), "token").groupBy("piece").agg(F.sum("odds").alias("odds"))
    scores = placed.select("row", "piece").join(weights, "piece").groupBy("row").agg(F.sum("odds").cast("double").alias("odds"))

    judged = urls.join(scores, "row", "left").withColumn("block_score", F.lit(start) + F.coalesce("odds", F.lit(0.0)))
    verdict = F.coalesce("found.verdict", F.when(F.col("block_score") > 0, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "block_score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
