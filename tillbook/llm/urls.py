"""URL filtering with allow/block rules and a fallback classifier.

Hosts and paths are segmented into words and scored with multinomial naive Bayes. Word counts and
weights are joined as DataFrames, so the vocabulary is never truncated or collected to the driver.
"""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
    regexp_extract,
    regexp_replace,
    sha1,
    translate,
    unhex,
    when,
)

from tillbook.llm import tables
from tillbook.llm.segmentation import extract_letter_sequences, segment, count_words
from tillbook.llm.tasks import make_unique_column_name
from tillbook.operators.skew import join_per_key
from tillbook.sources.scratch import materialize

# Words that mark a host as a gambling, adult, drug, spam or advertising site.
SEED_WORDS = (
    *("casino", "poker", "bets", "betting", "jackpot", "roulette", "lottery"),
    *("adult", "porn", "xxx", "escort", "erotic"),
    *("pills", "viagra", "cialis", "steroids"),
    *("spam", "scam", "phishing", "warez", "keygen", "payday", "replica"),
    *("ads", "adserver", "clickbait", "popunder"),
)

# Additive smoothing pseudocount per word, split between the classes in proportion to their sizes.
_SMOOTHING = 1.0

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TAG = "<[^<>]*+>"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, text: str) -> "Rule":
        """Read a rule such as ``block:example.com/de/``. Without a path it fits every path."""
        verdict, _, address = text.partition(":")
        host, slash, path = address.partition("/")
        if verdict not in ("allow", "block") or not host:
            raise ValueError(f"{text!r} is not allow:HOST[/PATH] or block:HOST[/PATH]")
        return cls(verdict, host.lower(), slash + path)


SITE_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def classify_urls(
    pages: DataFrame,
    unigrams: DataFrame,
    rules: Sequence[Rule] = (),
    labelled: DataFrame | None = None,
    seed_words: Sequence[str] = SEED_WORDS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_odds`` and ``verdict`` to rows with a ``url``.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a
    page is blocked when the classifier's log odds ``block_odds`` are positive. The classifier is
    trained on all ``labelled`` rows (``url``, ``blocked``). If ``labelled`` is None, it is trained
    on all pages, labelling those with a seed word in their host as blocked. ``unigrams`` provides
    the word counts for segmentation.

    A null URL, or one without ``://``, gets an empty host and path, no rule and the prior odds.
    Out-of-vocabulary words are ignored, and without blocked training examples only rules can block
    a page. All rows are preserved, including duplicates. Input columns that share a name with an
    output column are overwritten.
    """
    urls = pages.select("url")
    if labelled is not None:
        urls = urls.union(labelled.select("url"))
    words = materialize(
        _tokenize_url_parts(urls, _add_seed_words(unigrams, seed_words))
    )
    if labelled is None:
        labelled = _label_by_seed_words(urls, words, seed_words)
    prior, weights = _fit_naive_bayes(labelled, words)
    weighted_words = join_per_key(words, weights, ["word"])
    part_weights = materialize(weighted_words.groupBy("part").agg(F.sum("weight")))

    key_col = make_unique_column_name(pages, "part")
    weight_col = make_unique_column_name(pages, "weight")
    scored = pages.withColumns(
        {"host": _extract_host(), "path": _extract_path(), "block_odds": lit(prior)}
    )
    for column in ("host", "path"):
        keyed = scored.withColumn(key_col, _make_join_key(column))
        scored = (
            join_per_key(
                keyed, part_weights.toDF(key_col, weight_col), [key_col], "left"
            )
            .withColumn(
                "block_odds", col("block_odds") + coalesce(weight_col, lit(0.0))
            )
            .drop(key_col, weight_col)
        )
    rule = _match_longest_rule(rules)
    log_odds = F.round("block_odds", 6)
    prediction = when(log_odds > 0, "block").otherwise("allow")
    return scored.withColumns(
        {
            "block_odds": log_odds,
            "rule": rule[0],
            "verdict": coalesce(rule[1], prediction),
        }
    )


def count_page_words(pages: DataFrame) -> DataFrame:
    """Count the unigrams in ``html`` after stripping tags."""
    return count_words(pages, regexp_replace("html", _TAG, " "))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page's URL, using word counts from the page text for segmentation."""
    pages = tables.read(spark, data_dir, tables.PAGES)
    classified = classify_urls(
        pages.select("page_id", "url"), count_page_words(pages), SITE_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "block_odds")


def _extract_host() -> Column:
    raw_host = coalesce(regexp_extract("url", _HOST_AND_PATH, 1), lit(""))
    return translate(raw_host, ascii_uppercase, ascii_lowercase)


def _extract_path() -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH, 2), lit(""))


def _make_join_key(url_part: Column | str) -> Column:
    """Hash a host or path of any length into a fixed-size join key."""
    return unhex(sha1(url_part))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule as a ``[name, verdict]`` array, or null if none matches."""
    host = concat(lit("."), "host")
    path = col("path")
    matches = [
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("array<string>"))


def _add_seed_words(unigrams: DataFrame, seed_words: Sequence[str]) -> DataFrame:
    seeds = unigrams.sparkSession.range(1).select(
        explode(lit(list(seed_words)).cast("array<string>")), lit(1)
    )
    combined = unigrams.select("word", "count").union(seeds)
    return materialize(combined.groupBy("word").agg(F.sum("count").alias("count")))


def _tokenize_url_parts(urls: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Return one row per ``word`` of each distinct host or path, keyed by ``part``."""
    parts = urls.select(
        explode(array(_extract_host(), _extract_path())).alias("text")
    ).distinct()
    names = parts.select(
        _make_join_key("text").alias("part"),
        explode(extract_letter_sequences("text")).alias("name"),
    )
    names = materialize(names)
    segmented = join_per_key(names, segment(names, unigrams), ["name"])
    return segmented.select("part", explode("words").alias("word"))


def _label_by_seed_words(
    urls: DataFrame, words: DataFrame, seed_words: Sequence[str]
) -> DataFrame:
    seed_matches = words.filter(col("word").isin(*seed_words)).groupBy("part").count()
    hosts = join_per_key(
        urls.withColumn("part", _make_join_key(_extract_host())),
        seed_matches,
        ["part"],
        "left",
    )
    return hosts.select("url", col("count").isNotNull().alias("blocked"))


def _fit_naive_bayes(labelled: DataFrame, words: DataFrame) -> tuple[float, DataFrame]:
    """Return the prior log odds of blocking and each word's log-likelihood ratio as ``weight``."""
    class_sums = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("blocked", "allowed")
    ]
    blocked = col("blocked").cast("long")
    examples = labelled.select(
        explode(
            array(_make_join_key(_extract_host()), _make_join_key(_extract_path()))
        ).alias("part"),
        blocked.alias("blocked"),
        (1 - blocked).alias("allowed"),
    )
    part_counts = materialize(examples.groupBy("part").agg(*class_sums))
    word_counts = materialize(
        words.join(part_counts, "part").groupBy("word").agg(*class_sums)
    )
    part_totals = part_counts.agg(*class_sums).first()
    word_totals = word_counts.agg(*class_sums).first()

    def log_likelihood(label: str) -> Column:
        class_total = word_totals[label] + 1
        grand_total = sum(word_totals) + 2
        return log(col(label) / class_total + _SMOOTHING / grand_total)

    prior = math.log((part_totals.blocked + 1) / (part_totals.allowed + 1))
    return prior, word_counts.select(
        "word", (log_likelihood("blocked") - log_likelihood("allowed")).alias("weight")
    )
