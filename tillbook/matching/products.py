"""Match free-text item names to a product catalog and use it to compare prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.functions.spelling import normalize_nfc, product_words, single_edit_keys
from tillbook.functions.text import weighted_mode, fingerprint
from tillbook.operators.bills import has_known_issuer
from tillbook.operators.components import with_component
from tillbook.operators.loads import LOAD_ORDER, get_current_items, has_product_name
from tillbook.operators.quantiles import compute_exact_quantiles
from tillbook.operators.skew import join_per_key
from tillbook.schemas import BILLS_ITEMS
from tillbook.sources.scratch import materialize, add_row_ids
from tillbook.sources.tables import read_table

# Weight and volume units found in item names, mapped to (conversion factor, base unit).
_UNITS = {
    **dict.fromkeys(["kg", "กิโลกรัม", "กก"], (1000, "g")),
    **dict.fromkeys(["g", "กรัม"], (1, "g")),
    **dict.fromkeys(["mg", "มก"], (0.001, "g")),
    **dict.fromkeys(["l", "ลิตร"], (1000, "ml")),
    **dict.fromkeys(["ml", "cc", "มิลลิลิตร", "มล"], (1, "ml")),
    **dict.fromkeys(["oz", "ออนซ์"], (1, "oz")),
}
_NUMBER = r"\d++(?:\.\d++)?"
_MEASURE = rf"({_NUMBER}) ?({'|'.join(_UNITS)})(?![a-wyz])"
_COUNT = r"x ?\d++"

# Terms that distinguish product variants: any containing a digit, and sizes such as XL or AAA.
_SIZE = r"^(?:x*[sl]|m|a{2,4})$"
_PACK = rf"^{_MEASURE}$|^x\d|{_SIZE}"
_VARIANT = rf"\d|{_SIZE}"


def build_product_catalog(
    items: DataFrame, min_frequency_ratio: int = 3, min_fuzzy_length: int = 6
) -> DataFrame:
    """Return one row per item name, with the product it maps to.

    Names with the same normalized *form* are one product: they differ only in case, whitespace,
    Unicode form, digit script, symbols, lot number or pack unit. A form is then merged into one
    that is at least ``min_frequency_ratio`` times as frequent and is either one edit away or the
    same form without its last word. The ratio keeps distinct products with similar names apart,
    and forms that specify different packs, numbers or sizes are never merged. ``matched_by``
    records how the name was matched, and ``pack_size`` is in grams or milliliters.
    """
    counts = (
        items.filter(has_product_name())
        .groupBy("name")
        .agg(count("*").alias("item_rows"))
    )
    names = materialize(_with_normalized_form(counts))
    attribute_cols = ["spelling", "pack", "variant", "written_variant", "stem"]
    forms = add_row_ids(
        names.groupBy("form").agg(
            F.sum("item_rows").alias("item_rows"),
            *[
                weighted_mode(col_name, "item_rows").alias(col_name)
                for col_name in attribute_cols
            ],
        ),
        "node",
    )
    edges = materialize(
        _find_dominant_neighbours(forms, min_frequency_ratio, min_fuzzy_length)
    )
    products = with_component(forms, edges).join(edges, col("node") == col("b"), "left")
    matched = materialize(
        join_per_key(
            names, products.select("form", "component", "matched_by"), ["form"]
        )
    )
    canonical_sort_key = struct(
        isnotnull("matched_by"), -col("item_rows"), "name", "form", "pack"
    )
    canonical_names = matched.groupBy("component").agg(
        F.min(canonical_sort_key).alias("standard")
    )
    is_canonical = col("name") == col("standard.name")
    return join_per_key(matched, canonical_names, ["component"]).select(
        "name",
        "item_rows",
        md5("standard.form").alias("product_id"),
        col("standard.name").alias("product_name"),
        nullif("standard.pack", lit("")).alias("pack_size"),
        when(is_canonical, "standard")
        .otherwise(coalesce("matched_by", lit("form")))
        .alias("matched_by"),
    )


def _with_normalized_form(names: DataFrame) -> DataFrame:
    words = col("words")
    raw_terms = col("written")
    terms = col("terms")
    stem_terms = _convert_to_base_units(
        _split_terms(F.slice(words, 1, greatest(size(words) - 1, lit(0))))
    )
    # The last word may be a free-text note if it specifies no variant and at least two words remain.
    has_optional_suffix = (size(words) > 2) & (
        _concat_matching_terms(stem_terms, _VARIANT)
        == _concat_matching_terms(terms, _VARIANT)
    )
    return (
        names.withColumn("words", product_words(normalize_nfc("name")))
        .withColumn("written", _split_terms(words))
        .withColumn("terms", _convert_to_base_units(raw_terms))
        .select(
            *names.columns,
            coalesce(nullif(array_join(terms, ""), lit("")), "name").alias("form"),
            array_join(words, "").alias("spelling"),
            _concat_matching_terms(terms, _PACK).alias("pack"),
            _concat_matching_terms(terms, _VARIANT).alias("variant"),
            regexp_replace(
                _concat_matching_terms(raw_terms, _VARIANT), _MEASURE, "$1"
            ).alias("written_variant"),
            when(has_optional_suffix, array_join(stem_terms, "")).alias("stem"),
        )
    )


def _split_terms(words: Column) -> Column:
    """Tokenize the words so that each measure, count and number is a separate term."""
    pattern = rf"{_MEASURE}|{_COUNT}|{_NUMBER}|[^ \d]++"
    terms = regexp_extract_all(array_join(words, " "), lit(pattern), 0)
    return transform(terms, lambda term: replace(term, lit(" ")))


def _convert_to_base_units(terms: Column) -> Column:
    factors, base_units = (
        create_map(
            *[
                lit(value)
                for unit, conversion in _UNITS.items()
                for value in (unit, conversion[index])
            ]
        )
        for index in (0, 1)
    )

    def convert_term(term: Column) -> Column:
        number, unit = (
            regexp_extract(term, f"^{_MEASURE}$", group) for group in (1, 2)
        )
        quantity = F.round(number.try_cast("double") * factors[unit], 6).cast("string")
        return coalesce(
            concat(regexp_replace(quantity, r"\.0$", ""), base_units[unit]), term
        )

    return transform(terms, convert_term)


def _concat_matching_terms(terms: Column, pattern: str) -> Column:
    return array_join(F.filter(terms, lambda term: term.rlike(pattern)), " ")


def _find_dominant_neighbours(
    forms: DataFrame, min_frequency_ratio: int, min_fuzzy_length: int
) -> DataFrame:
    """Link each form ``b`` to its most frequent match ``a`` meeting the frequency ratio, if any."""
    form = col("form")
    variant_cols = ["pack", "variant", "written_variant"]

    def select_with_key(df: DataFrame, key: Column) -> DataFrame:
        return df.select(
            "node", "item_rows", *variant_cols, "tie_breaker", key.alias("key")
        )

    def is_compatible(col_name: str) -> Column:
        return coalesce(col(col_name) == col(f"best.{col_name}"), lit(True))

    # Each form explodes into two keys per character, so hash its strings to keep the shuffle small.
    hashes = {
        col_name: when(col(col_name) != "", xxhash64(col_name))
        for col_name in variant_cols
    }
    forms = forms.withColumns({"tie_breaker": xxhash64(form), **hashes})
    texts = forms.withColumn("text", explode(array_distinct(array(form, "spelling"))))
    eligible_texts = texts.filter(length("text") >= min_fuzzy_length)
    # Materialize so that the digests are computed once for both sides of the join.
    edit_keys = materialize(
        select_with_key(eligible_texts, explode(single_edit_keys(col("text"))))
    )
    exact_keys = select_with_key(forms, fingerprint(form))
    stem_keys = select_with_key(
        forms.dropna(subset="stem"), fingerprint(col("stem").alias("form"))
    )
    best_candidate = F.max(
        struct("item_rows", "tie_breaker", "node", *variant_cols)
    ).alias("best")
    candidates = (
        edit_keys.union(exact_keys)
        .filter(col("item_rows") >= min_frequency_ratio)
        .groupBy("key")
        .agg(best_candidate)
    )
    lookup_keys = edit_keys.withColumn("matched_by", lit("slip")).union(
        stem_keys.withColumn("matched_by", lit("remark"))
    )
    # A typo in a unit, as in "5k", leaves the raw numbers unchanged, so compare those too.
    same_variant = is_compatible("pack") & (
        is_compatible("variant") | is_compatible("written_variant")
    )
    return (
        join_per_key(lookup_keys, candidates, ["key"])
        .filter(
            (col("best.item_rows") >= col("item_rows") * min_frequency_ratio)
            & same_variant
        )
        .groupBy(col("node").alias("b"))
        .agg(F.max(struct("best", "matched_by")).alias("choice"))
        .select(col("choice.best.node").alias("a"), "b", "choice.matched_by")
    )


def compare_supplier_prices(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each supplier's price to the market price for products with multiple suppliers.

    Both prices are medians over the bills' latest loads, so they are robust to misread prices.
    """
    required_cols = ["bill_id", "issuer", "name", "unit", "price", *LOAD_ORDER]
    valid_items = get_current_items(items.select(*required_cols)).filter(
        has_known_issuer() & (col("price") > 0)
    )
    product_key = ["product_id", "product_name", "unit"]
    offer_key = [*product_key, "issuer"]
    purchases = materialize(
        join_per_key(valid_items, catalog, ["name"]).select(*offer_key, "price")
    )
    counts = purchases.groupBy(*offer_key).agg(count("*").alias("item_rows"))
    supplier_prices = counts.join(
        compute_exact_quantiles(purchases, offer_key, "price", {"own": 0.5}), offer_key
    )
    shared_products = (
        counts.groupBy(*product_key)
        .agg(count("*").alias("issuers"))
        .filter("issuers > 1")
    )
    market_prices = compute_exact_quantiles(
        purchases, product_key, "price", {"market_price": 0.5}
    )
    return join_per_key(
        supplier_prices, shared_products.join(market_prices, product_key), product_key
    ).select(
        *offer_key,
        "issuers",
        "item_rows",
        col("own").alias("price"),
        "market_price",
        (col("own") / col("market_price")).alias("price_ratio"),
    )


def product_catalog_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the loaded item names to catalog products, allowing for typos and lot numbers."""
    return build_product_catalog(read_table(spark, data_dir, BILLS_ITEMS))


def product_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare suppliers' unit prices per catalog product, across all spellings of its name."""
    items = read_table(spark, data_dir, BILLS_ITEMS)
    return compare_supplier_prices(items, build_product_catalog(items))
