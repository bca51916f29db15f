"""Merkle tree fingerprints for text, built with native Spark SQL functions only.

Each leaf is a paragraph (one line of text). A section ends at a blank paragraph or at one whose
digest is below a threshold, about one in eight. With this content-defined chunking, inserting a
paragraph changes only its own section and not the later ones. Every node is a struct with a SHA-256
``digest``. Equal roots imply equal texts, so a diff only needs to visit the branches that differ.

Each leaf also stores a short hash per sentence, so edits can be located within a paragraph and a
single-paragraph text still scores as similar to its edited version.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillbook.operators.skew import join_per_key
from tillbook.sources.scratch import materialize

# Matches digests starting with 0 or 1: two of the sixteen hex digits.
_SECTION_BOUNDARY_THRESHOLD = "2"

# A sentence includes its terminators and trailing spaces, so every character is covered.
_SENTENCE_TERMINATORS = ".!?。"
_SENTENCE = f"(?!\\z)[^{_SENTENCE_TERMINATORS}]*[{_SENTENCE_TERMINATORS}]* *"

# These low bits of a sentence hash are replaced with the sentence length.
_LENGTH_MASK = 2**31 - 1


def build_merkle_tree(text: Column | str) -> Column:
    """Build a Merkle tree of ``sections`` and ``paragraphs``. Null is treated as empty text.

    Each paragraph holds its zero-based index (``number``), its length (``n_chars``) and its
    sentence hashes (``sentences``).
    """

    def hash_sentence(sentence: Column) -> Column:
        return xxhash64(sentence).bitwiseAND(~_LENGTH_MASK).bitwiseOR(length(sentence))

    def build_leaf(paragraph: Column, index: Column) -> Column:
        sentences = regexp_extract_all(paragraph, lit(_SENTENCE), 0)
        return struct(
            _digest("paragraph", paragraph),
            index.alias("number"),
            length(paragraph).alias("n_chars"),
            transform(sentences, hash_sentence).alias("sentences"),
        )

    leaves = transform(split(coalesce(text, lit("")), "\n"), build_leaf)
    return _build_node("sections", _let(leaves, _split_sections))


def with_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the full text's Merkle ``tree`` and root digest (``fingerprint``), without a shuffle.

    Null and empty texts have the same fingerprint. Cost is linear in text length. All rows are
    preserved, including duplicates, and existing columns with either name are overwritten.
    """
    trees = docs.withColumn("tree", build_merkle_tree(text))
    return trees.withColumn("fingerprint", col("tree")["digest"])


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the fraction of two texts' characters in shared sentences, ignoring repeats.

    The result is 1 only for equal roots, because a root mismatch counts as one differing character.
    """

    def dice_coefficient(hash_sets: Column) -> Column:
        shared_chars = _sum_sentence_lengths(
            array_intersect(hash_sets[0], hash_sets[1])
        )
        return 2 * shared_chars / (_sum_sentence_lengths(flatten(hash_sets)) + 1)

    hash_sets = array(_distinct_sentence_hashes(tree), _distinct_sentence_hashes(other))
    return when(tree["digest"] == other["digest"], 1.0).otherwise(
        _let(hash_sets, dice_coefficient)
    )


def first_changed_paragraph(tree: Column, other: Column) -> Column:
    """Return the index of the first paragraph that differs, or null if the texts are equal."""

    def find_first_mismatch(nodes: Column, child_field: str) -> Column:
        left, right = (coalesce(nodes[side][child_field], array()) for side in (0, 1))
        pairs = zip_with(left, right, lambda x, y: array(x, y))
        return get(
            F.filter(
                pairs, lambda pair: ~pair[0]["digest"].eqNullSafe(pair[1]["digest"])
            ),
            0,
        )

    sections = _let(
        array(tree, other), lambda roots: find_first_mismatch(roots, "sections")
    )
    leaves = _let(sections, lambda nodes: find_first_mismatch(nodes, "paragraphs"))
    return array_min(leaves["number"])


def find_new_paragraphs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff the paragraphs of two snapshots, each with ``doc_id`` and ``tree`` columns.

    Returns ``doc_id``, ``number`` and ``n_chars`` for each paragraph a document has in ``new`` but
    not in ``old``. Swap the arguments to find deletions. Only documents with a changed root are
    exploded, and within them only the changed sections. Null ids never match.
    """
    paragraphs, _ = _diff_paragraphs(old, new)
    return paragraphs.drop("digest", "sentences")


def find_new_sentences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Find sentences from :func:`find_new_paragraphs` whose hash is not in the ``old`` document.

    Returns ``doc_id``, the ``paragraph`` index, the sentence ``number`` within it, and ``n_chars``.
    """

    def explode_sentences(paragraphs: DataFrame) -> DataFrame:
        sentence_hashes = posexplode("sentences").alias("number", "digest")
        return paragraphs.select(
            "doc_id", col("number").alias("paragraph"), sentence_hashes
        )

    added = _filter_changed_nodes(*map(explode_sentences, _diff_paragraphs(old, new)))
    return added.withColumn("n_chars", col("digest").bitwiseAND(_LENGTH_MASK)).drop(
        "digest"
    )


def _filter_changed_nodes(new_nodes: DataFrame, old_nodes: DataFrame) -> DataFrame:
    old_digests = old_nodes.select("doc_id", "digest").distinct()
    return join_per_key(new_nodes, old_digests, ["doc_id", "digest"], "left_anti")


def _diff_paragraphs(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the added paragraphs and all old paragraphs of the changed documents."""
    key = struct("doc_id").alias("key")
    old_nodes, new_nodes = (df.select(key, "doc_id", "tree.*") for df in (old, new))
    # Materialize so Spark sees how few keys changed before deciding whether to shuffle all trees.
    changed_keys = materialize(
        _filter_changed_nodes(new_nodes, old_nodes).select("key").distinct()
    )
    old_nodes, new_nodes = (
        join_per_key(df, changed_keys, ["key"], "left_semi")
        for df in (old_nodes, new_nodes)
    )
    for child_field in ("sections", "paragraphs"):
        new_nodes = _filter_changed_nodes(new_nodes, old_nodes).select(
            "doc_id", inline(child_field)
        )
        old_nodes = old_nodes.select("doc_id", inline(child_field))
    return _filter_changed_nodes(new_nodes, old_nodes), old_nodes


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if nested lambdas reuse it."""
    return transform(array(value), body)[0]


def _digest(kind: str, content: Column) -> Column:
    return sha2(concat_ws(":", lit(kind), content), 256).alias("digest")


def _build_node(kind: str, children: Column) -> Column:
    return _let(
        children,
        lambda nodes: struct(_digest(kind, nodes["digest"]), nodes.alias(kind)),
    )


def _split_sections(leaves: Column) -> Column:
    def is_section_end(leaf: Column) -> Column:
        is_boundary = (leaf["n_chars"] == 0) | (
            leaf["digest"] < _SECTION_BOUNDARY_THRESHOLD
        )
        return is_boundary | (leaf["number"] == size(leaves) - 1)

    def build_sections(ends: Column) -> Column:
        def build_section(end: Column, section_idx: Column) -> Column:
            leaf_indices = sequence(
                coalesce(get(ends, section_idx - 1) + 1, lit(0)), end
            )
            return _build_node(
                "paragraphs", transform(leaf_indices, lambda i: leaves[i])
            )

        return transform(ends, build_section)

    return _let(F.filter(leaves, is_section_end)["number"], build_sections)


def _distinct_sentence_hashes(tree: Column) -> Column:
    return array_distinct(flatten(flatten(tree["sections"]["paragraphs"])["sentences"]))


def _sum_sentence_lengths(sentence_hashes: Column) -> Column:
    def add_length(acc: Column, sentence_hash: Column) -> Column:
        return acc + sentence_hash.bitwiseAND(_LENGTH_MASK)

    return aggregate(sentence_hashes, lit(0).cast("long"), add_length)
