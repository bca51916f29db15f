"""Exact co-occurrence counts for frequent pairs of names in baskets.

Only pairs that can reach the minimum support are generated. A pair that shares ``n`` baskets must
co-occur in a basket outside the ``n - 1`` largest of either name (prefix filtering; Bayardo, Ma and
Srikant, 2007). Infrequent names are never paired, and a name's largest baskets are only used to
verify candidates found elsewhere. A single oversized basket therefore generates no pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    size,
    struct,
)

from tillbook.operators.skew import join_per_key, generate_tiled_pairs
from tillbook.sources.scratch import materialize, add_row_ids


def find_frequent_pairs(
    lines: DataFrame, min_support: int, size_threshold: int = 32
) -> DataFrame:
    """Find the pairs of ``name`` values that share a ``basket`` at least ``min_support`` times.

    Returns the number of shared ``baskets`` and the structs ``a`` < ``b``, each with a ``name``
    and its own number of ``baskets``. ``size_threshold`` is the basket size above which a lookup is
    cheaper than generating pairs; it does not affect the result.
    """
    frequent_names = lines.groupBy("name").count().filter(col("count") >= min_support)
    codes = add_row_ids(frequent_names.select("name"), "code")
    encoded = (
        join_per_key(lines, codes, ["name"])
        .select("basket", "code")
        .dropna()
        .distinct()
    )
    basket_sizes = encoded.groupBy("basket").agg(count("*").alias("size"))
    with_sizes = materialize(join_per_key(encoded, basket_sizes, ["basket"]))
    support = codes.join(
        with_sizes.groupBy("code").agg(count("*").alias("baskets")), "code"
    )
    pairs = _count_pairs(with_sizes, min_support, size_threshold)
    for side in "ab":
        labels = support.select(
            col("code").alias(side), struct("name", "baskets").alias("label")
        )
        pairs = join_per_key(pairs, labels, [side]).withColumnRenamed(
            "label", f"{side}_label"
        )
    label_cols = ("a_label", "b_label")
    return pairs.select(
        least(*label_cols).alias("a"), greatest(*label_cols).alias("b"), "baskets"
    )


def _count_pairs(lines: DataFrame, min_support: int, size_threshold: int) -> DataFrame:
    large_baskets = lines.filter(col("size") > size_threshold)
    rank = row_number().over(Window.partitionBy("code").orderBy(desc("size"), "basket"))
    deferred = materialize(
        large_baskets.withColumn("rank", rank).filter(col("rank") < min_support)
    )
    small_baskets = lines.filter(col("size").between(2, size_threshold))
    prefix_lines = small_baskets.unionByName(
        large_baskets.join(deferred, ["basket", "code"], "left_anti")
    )
    pair_counts = (
        generate_tiled_pairs(prefix_lines, ["basket"], col("code"), "size")
        .groupBy("a", "b")
        .count()
    )

    # Each list holds fewer than ``min_support`` baskets.
    deferred_lists = deferred.groupBy("code").agg(collect_list("basket"))
    for side in "ab":
        pair_counts = join_per_key(
            pair_counts, deferred_lists.toDF(side, f"{side}_deferred"), [side], "left"
        )
    baskets_to_verify = array_union(
        *[coalesce(f"{side}_deferred", array()) for side in "ab"]
    )
    candidates = materialize(
        pair_counts.select(
            "a", "b", "count", baskets_to_verify.alias("deferred")
        ).filter(col("count") + size("deferred") >= min_support)
    )

    matches = candidates.select("a", "b", explode("deferred").alias("basket"))
    for side in "ab":
        members = large_baskets.select("basket", col("code").alias(side))
        matches = matches.join(members, ["basket", side], "left_semi")
    return (
        candidates.select("a", "b", "count")
        .union(matches.select("a", "b", lit(1)))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )
