"""URL filter: explicit rules first, then what a page's host and path words say.

Names in hosts are often several words written together. A unigram model of the words in page titles splits
them (the split with the highest product of word frequencies), and a multinomial naive Bayes model over host
and path words, learned from the urls that the rules decide, judges all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of a url; both empty where it is null or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A rule fits its host and all subdomains where the path
    starts with the rule's path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in sorted(rules.items(), key=lambda x: (len(x[0]), x[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def split_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """``name`` and its ``words``: the likeliest split under the word frequencies ``words`` (``word``, ``n``).

    Letters outside known words stand alone. ``names`` must hold distinct names. Only the words found in a
    name travel to it, so neither side has to fit one machine. Words of every length that occurs are looked for.
    """
    total, sizes = words.agg(F.coalesce(F.sum("n"), F.lit(1)), F.collect_set(F.length("word"))).first()
    begins = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("begin")
    sizes = F.array(*map(F.lit, sorted(sizes))).cast("array<int>")
    lengths = F.explode(F.filter(sizes, lambda size: size <= F.length("name") - F.col("begin") + 1))
    pieces = (names.where("name <> ''").select("name", begins).select("name", "begin", lengths.alias("size"))
              .withColumn("word", F.substring("name", F.col("begin"), F.col("size"))))
    found = pieces.join(words, "word").groupBy("name").agg(F.collect_list(F.struct("begin", "size", "n")).alias("found"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unknown = -math.log(total) - 5  # a letter outside known words is rarer than the rarest word
        for batch in batches:
            out = []
            for name, known in zip(batch["name"], batch["found"]):
                best = [(0.0, 0)] + [(-math.inf, 0)] * len(name)
                ends: dict[int, list] = {}
                for x in known if known is not None else ():
                    ends.setdefault(x["begin"] - 1 + x["size"], []).append((x["begin"] - 1, math.log(x["n"] / total)))
                for end in range(1, len(name) + 1):
                    best[end] = max((best[b][0] + score, b) for b, score in [*ends.get(end, ()), (end - 1, unknown)])
                cuts, end = [], len(name)
                while end:
                    cuts.append(name[best[end][1] : end])
                    end = best[end][1]
                out.append(cuts[::-1])
            yield pd.DataFrame({"name": batch["name"], "words": out})

    return names.where("name <> ''").join(found, "name", "left").mapInPandas(split, "name string, words array<string>")


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decides or null, and the ``verdict`` (``allow`` or ``block``) of every page.

    ``pages`` holds ``page_id``, ``url`` and ``html``; other columns are ignored. A url that is null or has no ``://`` has an
    empty host and path. Where no rule decides, naive Bayes does, on the words of host and path, with numbers as one word.
    It learns from the pages that the rules decide; words that none of them has don't count, and a tie gives ``allow``.
    Repeated rows are judged each.
    """
    host, path = host_and_path(F.col("url"))
    ruled = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    # Pages with the same host and the same path but for its numbers are judged once.
    ruled = ruled.withColumns({"rule": rule, "ruled": verdict, "shape": F.concat_ws("/", "host", F.regexp_replace(F.lower("path"), r"\p{N}+", "0"))})
    shapes = ruled.groupBy("shape", "host").agg(F.count_if(F.col("ruled") == "block").alias("bad"), F.count_if(F.col("ruled") == "allow").alias("good"))

    title = F.lower(F.regexp_extract(F.coalesce(F.col("html"), F.lit("")), r"(?is)<title[^>]*>(.*?)</title>", 1))
    words = pages.select(F.explode(F.regexp_extract_all(title, F.lit(r"(\p{L}+)"), 1)).alias("word")).groupBy("word").agg(F.count("*").alias("n")).checkpoint()
    names = shapes.select("shape", F.explode(F.regexp_extract_all("host", F.lit(r"([^._-]+)"), 1)).alias("name"))
    in_host = names.join(split_names(names.select("name").distinct(), words), "name").groupBy("shape").agg(F.flatten(F.collect_list("words")).alias("host_words"))
    in_path = F.regexp_extract_all(F.expr("substring(shape, length(host) + 1)"), F.lit(r"([\p{L}\p{N}]+)"), 1)
    read = (shapes.join(in_host, "shape", "left")
            .select("shape", "bad", "good", F.concat(F.coalesce("host_words", F.array().cast("array<string>")), in_path).alias("words")).checkpoint())

    tokens = read.select("shape", "bad", "good", F.explode("words").alias("word"))
    counts = tokens.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where("bad + good > 0")
    sums = lambda rows: rows.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("bad", "good")), F.count("*")).first()
    (bad, good, size), (bad_pages, good_pages, _) = sums(counts), sums(read)
    weight = F.log((F.col("bad") + 1) / (bad + size)) - F.log((F.col("good") + 1) / (good + size))
    scores = tokens.select("shape", "word").join(counts.select("word", weight.alias("weight")), "word").groupBy("shape").agg(F.sum("weight").alias("score"))
    guess = F.when(F.coalesce("score", F.lit(0.0)) + math.log((bad_pages + 1) / (good_pages + 1)) > 0, "block").otherwise("allow")
    return ruled.join(scores, "shape", "left").select("page_id", "host", "path", "rule", F.coalesce("ruled", guess).alias("verdict"))
