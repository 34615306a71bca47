"""Fuzzy-match raw brand names to chains so that brand reports can aggregate by chain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    desc,
    explode,
    flatten,
    least,
    left,
    levenshtein,
    lit,
    min_by,
    overlay,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from forecourt.functions.text import plain_words
from forecourt.operators.brands import count_stations_per_brand
from forecourt.operators.groups import top_n_per_group
from forecourt.scratch import materialize

# Stop words: legal forms and generic terms for a filling station, which do not identify a brand.
GENERIC_WORDS = (
    "SA",
    "SAU",
    "SL",
    "SLU",
    "COOP",
    "ES",
    "EESS",
    "ESTACION",
    "DE",
    "SERVICIO",
    "GASOLINERA",
    "AREA",
    "24H",
)

MIN_NAME_LENGTH = 5
LONG_NAME_LENGTH = 12
VARIANT_RATIO = 3
MAX_EDIT_DISTANCE = 2
# At MIN_SEGMENTED_LENGTH or longer, the allowed edits leave at least one leading segment intact.
SEGMENT_LENGTH = 8
MIN_SEGMENTED_LENGTH = SEGMENT_LENGTH * (MAX_EDIT_DISTANCE + 1)


def _match_rules() -> dict[str, Column]:
    """Return the rules for matching a brand to a chain, in descending order of confidence."""
    name = col("name")
    chain_name = col("chain_name")
    is_long_enough = least(F.length(name), F.length(chain_name)) >= MIN_NAME_LENGTH
    edit_distance = levenshtein(
        "spelling", "chain_spelling", threshold=MAX_EDIT_DISTANCE
    )
    is_anagram = sort_array(split(name, "")) == sort_array(split(chain_name, ""))
    allows_two_edits = (F.length(chain_name) >= LONG_NAME_LENGTH) | is_anagram
    return {
        "spelling": col("spelling") == col("chain_spelling"),
        "generic_words": name == chain_name,
        "misspelt": is_long_enough
        & ((edit_distance == 1) | ((edit_distance == 2) & allows_two_edits)),
        "suffixed": F.slice("words", 1, size("chain_words")) == col("chain_words"),
        "shortened": is_long_enough & chain_name.startswith(name),
    }


def _blocking_keys(
    key_type: str, values: Column, condition: Column | None = None
) -> Column:
    keys = transform(values, lambda value: xxhash64(lit(key_type), value))
    return keys if condition is None else when(condition, keys).otherwise(array())


def _with_deletion_variants(strings: Column) -> Column:
    """Return the input strings plus all of their single-character deletions."""

    def generate_deletions(string: Column) -> Column:
        positions = sequence(lit(1), F.length(string) + 1)
        return transform(positions, lambda pos: overlay(string, lit(""), pos, lit(1)))

    return array_distinct(flatten(transform(strings, generate_deletions)))


def _fuzzy_blocking_keys(tolerance: int) -> Column:
    """Build blocking keys for edit-distance matching.

    A chain (``tolerance=0``) shares at least one key with every brand within ``MAX_EDIT_DISTANCE``.
    Short spellings match on a deletion variant, and long ones on an unedited segment.
    """
    length = F.length("spelling")
    variants = array("spelling")
    for _ in range(MAX_EDIT_DISTANCE):
        variants = _with_deletion_variants(variants)
    keys = [
        _blocking_keys("variant", variants, length < MIN_SEGMENTED_LENGTH + tolerance)
    ]
    for start in range(0, MIN_SEGMENTED_LENGTH, SEGMENT_LENGTH):
        offsets = range(max(start - tolerance, 0), start + tolerance + 1)
        segments = array(
            *(substring("spelling", offset + 1, SEGMENT_LENGTH) for offset in offsets)
        )
        keys.append(
            _blocking_keys(
                f"piece {start}", segments, length >= MIN_SEGMENTED_LENGTH - tolerance
            )
        )
    return concat(*keys)


def _text_blocking_keys() -> Column:
    word_counts = sequence(lit(0), size("words"))
    word_prefixes = transform(word_counts, lambda count: F.slice("words", 1, count))
    name_keys = _blocking_keys("name", array("name"))
    return concat(
        _fuzzy_blocking_keys(MAX_EDIT_DISTANCE),
        name_keys,
        _blocking_keys("words", word_prefixes),
    )


def _chain_blocking_keys() -> Column:
    lengths = sequence(least(lit(MIN_NAME_LENGTH), F.length("name")), F.length("name"))
    name_prefixes = transform(lengths, lambda length: left("name", length))
    return concat(
        _fuzzy_blocking_keys(0),
        _blocking_keys("name", name_prefixes),
        _blocking_keys("words", array("words")),
    )


def _find_candidate_matches(brands: DataFrame, chains: DataFrame) -> DataFrame:
    """Return all brand-chain pairs that satisfy a match rule.

    Every rule implies a shared blocking key, so an equi-join finds all matches.
    """
    brand_keys = brands.select("brand", explode(_text_blocking_keys()).alias("key"))
    chain_keys = chains.select("brand", explode(_chain_blocking_keys())).toDF(
        "chain_brand", "key"
    )
    pairs = brand_keys.join(chain_keys, "key").drop("key").distinct()
    rules = _match_rules()
    matched_rule = coalesce(
        *(when(condition, name) for name, condition in rules.items())
    )
    return (
        pairs.join(brands, "brand")
        .join(chains.toDF(*(f"chain_{name}" for name in chains.columns)), "chain_brand")
        .withColumn("matched_by", matched_rule)
        .filter(col("matched_by").isNotNull())
        .withColumn("rule_no", array_position(lit(list(rules)), col("matched_by")))
    )


def _infer_chains(brands: DataFrame, min_stations: int) -> DataFrame:
    """Return the frequent spellings that are not variants of a much more frequent one."""
    canonical = min_by(
        struct("brand", "words", "name"), struct(-col("n_stations"), "brand")
    )
    frequent_spellings = materialize(
        brands.filter(col("name") != "")
        .groupBy("spelling")
        .agg(F.sum("n_stations").alias("n_stations"), canonical.alias("usual"))
        .filter(col("n_stations") >= min_stations)
        .select("spelling", "n_stations", "usual.*")
    )
    brand_size = col("n_stations")
    chain_size = col("chain_n_stations")
    is_chain_larger = struct(chain_size, "chain_spelling") > struct(
        brand_size, "spelling"
    )
    is_variant = (chain_size >= VARIANT_RATIO * brand_size) | (
        is_chain_larger & (col("matched_by") == "generic_words")
    )
    variants = (
        _find_candidate_matches(frequent_spellings, frequent_spellings)
        .filter(is_variant)
        .select("spelling")
    )
    return frequent_spellings.join(variants, "spelling", "left_anti")


def match_chains(records: DataFrame, min_stations: int = 5) -> DataFrame:
    """Return one row per raw brand name with its ``chain`` and the rule it was ``matched_by``.

    Chains are inferred from the feed: a spelling needs at least ``min_stations`` stations,
    regardless of the feed's size. Unmatched brands are independent and have a null chain.
    Independents are never merged with each other, even if their names are similar.
    """
    brands = materialize(
        count_stations_per_brand(records)
        .withColumn("all_words", plain_words("brand"))
        .withColumn("spelling", array_join("all_words", ""))
        .withColumn(
            "words", F.filter("all_words", lambda word: ~word.isin(*GENERIC_WORDS))
        )
        .withColumn("name", array_join("words", ""))
        .drop("all_words")
    )
    candidates = _find_candidate_matches(
        brands.filter("name != ''"), _infer_chains(brands, min_stations)
    )
    priority_order = ["rule_no", desc("chain_n_stations"), "chain_brand"]
    best_matches = top_n_per_group(candidates, ["brand"], priority_order, 1)
    matched = best_matches.select(
        "brand", col("chain_brand").alias("chain"), "matched_by"
    )
    return (
        brands.select("brand", "n_stations")
        .join(matched, "brand", "left")
        .fillna({"matched_by": "independent"})
    )
