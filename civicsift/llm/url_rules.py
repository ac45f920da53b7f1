"""URL filtering by given rules and by token combinations mined from labels.

Frequent-pattern mining over the tokens of labelled URLs finds combinations that go
with bad content.  Combinations with enough support and confidence are indexed by one
of their tokens, and a URL is blocked when it holds all tokens of one of them.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift.llm.common import heavy_keys, lookup_join, written

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_BAD = "\u0000bad"  # marks labelled rows in a transaction; no URL token holds this character


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/ ? #``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), string.ascii_uppercase, string.ascii_lowercase),
                      F.lit(""))


def path_of(url: Column) -> Column:
    """Text from the host's end up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def tokens_of(host: Column, path: Column) -> Column:
    """Sorted distinct tokens: host labels, words within them, path words.  Digits
    become ``#``, so numbered pages of a site share their tokens."""
    labels = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t))
    words = F.transform(F.split(F.concat_ws("/", host, F.lower(path)), r"[^\p{L}\p{N}]+"),
                        lambda t: F.regexp_replace(t, r"[0-9]+", "#"))
    return F.array_sort(F.array_distinct(F.filter(
        F.concat(labels, words), lambda t: ~t.isin("", "#", "host:", "www"))))


def given_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest fitting rule, or nulls.

    A rule is (``host/path``, verdict); it fits its host and all subdomains when the
    path starts with the rule's."""
    rule = verdict = F.lit(None).cast("string")
    for text, outcome in sorted(rules, key=lambda r: len(r[0])):  # later branches, longer rules, come first
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(outcome)).otherwise(verdict)
    return rule, verdict


def mine_rules(labelled: DataFrame, folder: str, min_rows: int = 20, min_confidence: float = 0.8) -> DataFrame:
    """Token combinations that go with bad URLs: antecedent, confidence, support.

    ``labelled`` holds tokens (array) and bad (boolean).  A combination needs ``min_rows`` bad
    URLs, whatever the size of the table.  It is dropped when a part of it is a rule of at
    least the same confidence.  Tokens of fewer bad URLs cannot be in a rule and are left out
    before the search, which keeps it small."""
    rows = written(labelled.where("tokens is not null and size(tokens) > 0 and bad is not null").select(
        F.monotonically_increasing_id().alias("row"), "tokens", "bad"), f"{folder}/labelled")
    total = max(rows.count(), 1)
    tokens = rows.select("row", "bad", F.explode("tokens").alias("token"))
    known = written(tokens.groupBy("token").agg(F.count("*").alias("n"), F.count_if("bad").alias("bad_rows"))
                    .where(F.col("bad_rows") >= min_rows), f"{folder}/tokens")
    found = lookup_join(tokens, known, "token", heavy_keys(known, "token", "n")).where("n is not null")
    items = found.groupBy("row", "bad").agg(F.collect_list("token").alias("items")).select(
        F.when(F.col("bad"), F.array_append("items", F.lit(_BAD))).otherwise(F.col("items")).alias("items"))
    # Support is a share of the rows that are searched; those without a known token count for no rule.
    items = written(items, f"{folder}/items")
    searched = max(items.count(), 1)
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (min_rows - 0.5) / searched), minConfidence=min_confidence).fit(items)
    rules = written(model.associationRules.where(F.array_contains("consequent", _BAD)).select(
        F.array_sort("antecedent").alias("antecedent"), "confidence",
        (F.col("support") * (searched / total)).alias("support")), f"{folder}/rules")
    part = rules.select(F.col("antecedent").alias("part"), F.col("confidence").alias("part_confidence"),
                        F.col("antecedent")[0].alias("anchor"))
    holder = rules.select("antecedent", "confidence", F.explode("antecedent").alias("anchor"))
    wider = holder.join(part, "anchor").where(
        (F.size("part") < F.size("antecedent")) & (F.size(F.array_except("part", "antecedent")) == 0)
        & (F.col("part_confidence") >= F.col("confidence"))).select("antecedent").distinct()
    return rules.join(wider, "antecedent", "left_anti")


def judge(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]], folder: str,
          min_rows: int = 20, min_confidence: float = 0.8) -> DataFrame:
    """Verdict on every row of ``page_id, url``: page_id, host, path, rule, verdict, mined.

    ``labels`` holds an id and a boolean that is true for bad pages.  A given rule
    decides first; else the URL is blocked if a mined combination fits, and allowed
    otherwise.  ``mined`` is the strongest fitting combination.  Null URLs and those
    without ``://`` have an empty host and path and no tokens, and are allowed.
    Labels without a page, null labels and null ids teach nothing.  URLs of equal
    tokens are judged once; tables are written under ``folder``."""
    named = pages.select(F.col("page_id"), F.col("url").cast("string").alias("url"))
    named = named.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    shape = F.concat_ws(" ", tokens_of(F.col("host"), F.col("path")))
    named = written(named.withColumn("shape", shape), f"{folder}/shapes")
    tokens = F.filter(F.split("shape", " "), lambda t: t != "")

    marks = labels.select(F.col(labels.columns[0]).alias("page_id"), F.col(labels.columns[1]).alias("bad"))
    mined = written(mine_rules(named.join(marks, "page_id").select(tokens.alias("tokens"), "bad"),
                               f"{folder}/mining", min_rows, min_confidence), f"{folder}/mined")
    index = mined.select(F.col("antecedent")[0].alias("token"), "antecedent", "confidence")

    counts = written(named.groupBy("shape").agg(F.count("*").alias("n")), f"{folder}/counts")
    fits = (counts.select("shape", tokens.alias("tokens")).withColumn("token", F.explode("tokens")).join(index, "token")
            .where(F.size(F.array_except("antecedent", "tokens")) == 0)
            .groupBy("shape").agg(F.max_by(F.concat_ws(" ", "antecedent"), F.struct(
                "confidence", F.concat_ws(" ", "antecedent"))).alias("mined")))
    fits = written(fits, f"{folder}/fits")
    judged = lookup_join(named, fits, "shape", heavy_keys(counts, "shape", "n"))
    rule, verdict = given_rule(F.col("host"), F.col("path"), rules)
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(
        verdict, F.when(F.col("mined").isNotNull(), "block").otherwise("allow")).alias("verdict"), "mined")
