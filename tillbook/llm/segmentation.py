"""Word segmentation of names such as ``cheapflights`` using a unigram language model."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    zip_with,
)

from tillbook.operators.skew import join_per_key

# Maximum length of a DNS label. Longer letter sequences are split into multiple names.
MAX_NAME_CHARS = 63

# Each letter of an out-of-vocabulary word divides its probability by this factor.
_UNKNOWN_LETTER_PENALTY = 10


def extract_letter_sequences(text: Column | str) -> Column:
    """Extract the lowercased letter sequences from ``text``."""
    return regexp_extract_all(lower(text), lit(rf"\p{{L}}{{1,{MAX_NAME_CHARS}}}"), 0)


def count_words(df: DataFrame, text: Column | str) -> DataFrame:
    """Return each ``word`` with its ``count`` across all texts."""
    return (
        df.select(explode(extract_letter_sequences(text)).alias("word"))
        .groupBy("word")
        .count()
    )


def segment(names: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Split each distinct ``name`` into its most likely ``words`` with the Viterbi algorithm.

    ``unigrams`` has one row per ``word`` with its ``count``. It can be any size because it is
    joined to the substrings of the names. Names are at most ``MAX_NAME_CHARS`` long, which bounds
    the number of substrings aggregated per name.
    """
    log_total = math.log(unigrams.agg(F.sum("count")).first()[0] or 1)
    distinct_names = names.filter(F.length("name") > 0).select("name").distinct()
    substrings = (
        distinct_names.withColumn("end", explode(sequence(lit(1), F.length("name"))))
        .withColumn("start", explode(sequence(lit(0), col("end") - 1)))
        .withColumn("word", expr("substring(name, start + 1, end - start)"))
    )
    oov_log_count = -(F.length("word") + 1) * math.log(_UNKNOWN_LETTER_PENALTY)
    log_p = (coalesce(log("count"), oov_log_count) - log_total).alias("log_p")
    lattices = (
        join_per_key(substrings, unigrams, ["word"], "left")
        .groupBy("name")
        .agg(
            sort_array(collect_list(struct("end", "start", "word", log_p))).alias(
                "edges"
            )
        )
    )
    return lattices.select(
        "name", _find_best_path(col("edges"), F.length("name")).alias("words")
    )


def _find_best_path(edges: Column, length: Column) -> Column:
    """Return the words on the most likely path through the lattice.

    ``edges`` must hold all substrings sorted by end and start, so that exactly ``end`` edges
    terminate at position ``end``.
    """

    def make_path(log_p: Column, words: Column) -> Column:
        return struct(log_p.alias("log_p"), words.alias("words"))

    def extend_path(path: Column, edge: Column) -> Column:
        return make_path(
            path["log_p"] + edge["log_p"], array_append(path["words"], edge["word"])
        )

    def viterbi_step(best_paths: Column, end: Column) -> Column:
        incoming = F.slice(edges, (end * (end - 1) / 2).cast("int") + 1, end)
        return array_append(
            best_paths, array_max(zip_with(best_paths, incoming, extend_path))
        )

    initial = array(make_path(lit(0.0), array().cast("array<string>")))
    return element_at(aggregate(sequence(lit(1), length), initial, viterbi_step), -1)[
        "words"
    ]
