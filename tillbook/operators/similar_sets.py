"""An exact Jaccard similarity join that only compares sets sharing rare tokens.

Tokens are sorted by ascending frequency. Two similar sets overlap enough that their first shared
token falls within a short prefix of both, their second within a prefix one token longer, and so on
(adaptive prefix filtering; Wang, Li and Feng, 2012). Candidates are blocked on their possible first
shared tokens, and oversized blocks are refined using the first two or three.

Duplicates are collapsed up front, so they are never compared pairwise. Identical sets become one
set. Sets of the same size that differ only in tokens no other set has form an equivalence class,
or *kind*: all of its members have the same similarity to any other set.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.money import integer_divide
from tillbook.functions.text import fingerprint
from tillbook.operators.skew import join_per_key, generate_tiled_pairs
from tillbook.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarSets:
    """Similarity join result whose size stays linear in the number of duplicates of a set.

    ``owners`` maps each ``owner`` to the ``set_id`` shared by all owners of an identical set, with
    their count in ``copies``. ``kinds`` maps each candidate ``set_id`` to its ``kind``.
    ``matches`` holds the pairs of kinds ``a`` and ``b``, possibly equal, whose sets are similar.
    """

    owners: DataFrame
    kinds: DataFrame
    matches: DataFrame

    def links(self) -> DataFrame:
        """Return a sparse edge list ``a``, ``b`` connecting all owners of equal or similar sets."""
        kind_edges = materialize(self.matches.select("a", "b"))
        matched_kinds = kind_edges.select(
            explode(array("a", "b")).alias("kind")
        ).distinct()
        member_edges = join_per_key(self.kinds, matched_kinds, ["kind"]).select(
            "kind", "set_id"
        )
        return kind_edges.union(member_edges).union(
            self.owners.select("set_id", "owner")
        )

    def pairs(self, tile_size: int = 1024) -> DataFrame:
        """Return all matching owner pairs ``a`` < ``b`` with their ``scope`` and ``similarity``."""
        duplicates = self.owners.filter("copies > 1")
        exact_pairs = generate_tiled_pairs(
            duplicates, ["scope", "set_id"], col("owner"), "copies", tile_size
        )
        members = join_per_key(self.owners, self.kinds, ["set_id"])
        expanded = self.matches
        for side in "ab":
            aliases = (side, f"{side}_set", f"{side}_owner")
            expanded = expanded.join(
                members.select("kind", "set_id", "owner").toDF(*aliases), side
            )
        owner_columns = ("a_owner", "b_owner")
        similar_pairs = expanded.filter("a != b OR a_set < b_set").select(
            least(*owner_columns), greatest(*owner_columns), "scope", "similarity"
        )
        return exact_pairs.select(
            "a", "b", "scope", lit(1.0).alias("similarity")
        ).union(similar_pairs)


def find_similar_sets(
    df: DataFrame, threshold: Fraction, min_size: int, max_block_size: int = 32
) -> SimilarSets:
    """Match owners in the same scope whose token sets reach the Jaccard ``threshold``.

    ``df`` has an ``owner``, a ``scope`` and a nullable 64-bit ``token``; each owner is assigned the
    minimum scope of its rows. Sets with fewer than ``min_size`` tokens are ignored. Blocks of more
    than ``max_block_size`` sets are refined where possible; this does not affect the result.
    """
    tokens = materialize(
        df.groupBy("owner", "token").agg(F.min("scope").alias("scope"))
    )
    owners = _deduplicate_sets(tokens, min_size)
    kinds = _with_kind(_sort_tokens_by_frequency(tokens, owners, threshold))
    representatives = kinds.filter("set_id = kind")
    signatures = _generate_signatures(
        representatives, math.ceil(threshold * min_size), max_block_size
    )
    candidates = generate_tiled_pairs(signatures, ["signature"], col("set_id"), "sets")
    self_pairs = representatives.filter("sets_of_kind > 1").select("kind", "kind")
    pairs = candidates.select("a", "b").distinct().union(self_pairs)
    for side in "ab":
        set_struct = struct("scope", "size", "tokens").alias(f"{side}_set")
        side_sets = representatives.select(col("set_id").alias(side), set_struct)
        pairs = join_per_key(pairs, side_sets, [side])
    overlap = F.size(array_intersect("a_set.tokens", "b_set.tokens"))
    union_size = col("a_set.size") + col("b_set.size") - overlap
    matches = pairs.filter(
        (col("a_set.scope") == col("b_set.scope"))
        & (overlap >= _ceil_fraction(union_size, threshold))
    ).select("a", "b", "a_set.scope", (overlap / union_size).alias("similarity"))
    return SimilarSets(owners, kinds.select("set_id", "kind"), matches)


def _ceil_fraction(size: Column, ratio: Fraction) -> Column:
    """Compute ``ceil(size * ratio)`` in integer arithmetic to avoid floating-point error."""
    return integer_divide(
        size * ratio.numerator + ratio.denominator - 1, lit(ratio.denominator)
    )


def _deduplicate_sets(tokens: DataFrame, min_size: int) -> DataFrame:
    """Assign one ``set_id`` to identical sets, using size and an order-independent 128-bit hash."""
    token = col("token")
    dedup_keys = ["scope", "size", "low_bits", "high_bits"]
    owners = (
        tokens.groupBy("owner")
        .agg(
            F.min("scope").alias("scope"),
            count(token).alias("size"),
            bit_xor(token).alias("low_bits"),
            bit_xor(when(token.isNotNull(), xxhash64(token))).alias("high_bits"),
        )
        .filter(col("size") >= min_size)
    )
    sets = owners.groupBy(*dedup_keys).agg(
        F.min("owner").alias("set_id"), count("*").alias("copies")
    )
    owner_sets = join_per_key(owners, sets, dedup_keys)
    return materialize(owner_sets.select("owner", "scope", "size", "set_id", "copies"))


def _sort_tokens_by_frequency(
    tokens: DataFrame, owners: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each candidate set with the tokens it shares with other candidates, rarest first.

    ``slack`` is the number of these tokens a match may lack. Sets with no other set of comparable
    size are pruned before their tokens are collected, which keeps outliers out of ``collect_list``.
    """
    distinct_sets = _filter_by_size_band(owners.filter("owner = set_id"), threshold)
    set_tokens = join_per_key(tokens.dropna().drop("scope"), distinct_sets, ["owner"])
    frequencies = (
        set_tokens.groupBy("scope", "token")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    sets = (
        join_per_key(set_tokens, frequencies, ["scope", "token"])
        .groupBy("set_id", "scope", "size")
        .agg(
            sort_array(collect_list(struct("holders", "token")))["token"].alias(
                "tokens"
            )
        )
        .withColumn(
            "slack",
            (F.size("tokens") - _ceil_fraction(col("size"), threshold)).cast("int"),
        )
    )
    return materialize(sets.filter("slack >= 0"))


def _with_kind(sets: DataFrame) -> DataFrame:
    fingerprinted = sets.withColumn("shape", fingerprint("scope", "size", "tokens"))
    kinds = fingerprinted.groupBy("shape").agg(
        F.min("set_id").alias("kind"), count("*").alias("sets_of_kind")
    )
    return materialize(join_per_key(fingerprinted, kinds, ["shape"]).drop("shape"))


def _filter_by_size_band(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep sets that have another set of their scope in the same or an adjacent size band.

    Bands are wide enough that two matching sets are never more than one band apart.
    """
    banded = sets.withColumn("band", floor(log(float(2 / threshold), "size")))
    neighbor_bands = explode(sequence(col("band") - 1, col("band") + 1)).alias("band")
    band_counts = (
        banded.select("scope", neighbor_bands).groupBy("scope", "band").count()
    )
    return join_per_key(
        banded, band_counts.filter("count > 1"), ["scope", "band"], "left_semi"
    )


def _generate_signatures(
    sets: DataFrame, max_tokens: int, max_block_size: int
) -> DataFrame:
    """Generate ``set_id``, ``signature`` rows such that every matching pair shares a signature."""
    to_extend = sets.withColumns({"signature": xxhash64("scope"), "used": lit(0)})
    final_blocks = []
    for depth in range(1, max_tokens + 1):
        offset = col("used")
        next_tokens = posexplode(
            F.slice("tokens", offset + 1, col("slack") + depth - offset)
        )
        extended = to_extend.select("set_id", "signature", offset, next_tokens).select(
            "set_id",
            xxhash64("signature", "col").alias("signature"),
            (offset + col("pos") + 1).alias("used"),
        )
        counts = (
            extended.groupBy("signature")
            .agg(count("*").alias("sets"))
            .filter("sets > 1")
        )
        blocks = materialize(join_per_key(extended, counts, ["signature"]))
        oversized_blocks = blocks.filter(col("sets") > max_block_size)
        if depth == max_tokens or oversized_blocks.isEmpty():
            break
        final_blocks.append(blocks.filter(col("sets") <= max_block_size))
        to_extend = oversized_blocks.join(sets, "set_id")
    return reduce(DataFrame.unionByName, final_blocks, blocks)
