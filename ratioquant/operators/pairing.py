"""Pair heavy and light fragment hits and compute their ratios.

Hits are joined on run and ion using null-safe equality. They are not deduplicated, so an ion with
2 heavy and 2 light hits produces 4 pairs.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.config import HitRules
from ratioquant.functions.numeric import finite_or_null, is_true
from ratioquant.operators.groups import LargeGroups, collect_large_groups
from ratioquant.operators.joins import null_safe_join
from ratioquant.operators.quality import HEAVY, LIGHT, clean_fragments
from ratioquant.schema import ION_KEYS, RUN_KEYS
from ratioquant.session import materialize, get_max_group_rows

_TILE_KEYS = ("_heavy_slice", "_light_slice")


def light_heavy_ratio() -> Column:
    """Return the light/heavy intensity ratio, or null if it is undefined or infinite."""
    return finite_or_null(F.try_divide("intensity_light", "intensity_heavy"))


def match_compatibility_class(match_type: str, rules: HitRules = HitRules()) -> Column:
    """Normalize equivalent match types to a single canonical value."""
    match_type_col = F.col(match_type)
    if not rules.equivalent_match_types:
        return match_type_col
    return F.when(
        match_type_col.isin(*rules.equivalent_match_types),
        rules.equivalent_match_types[0],
    ).otherwise(match_type_col)


def match_ok(rules: HitRules = HitRules()) -> Column:
    """Return whether a pair's heavy and light match types are compatible; false if either is null."""
    return is_true(
        match_compatibility_class("match_type_heavy", rules)
        == match_compatibility_class("match_type_light", rules)
    )


def select_channel(
    hits: DataFrame, channel: str, keys: tuple[str, ...] = ION_KEYS
) -> DataFrame:
    """Filter hits to one channel and suffix every non-key column with the channel name."""
    renames = {
        column: f"{column}_{channel.lower()}"
        for column in hits.columns
        if column not in keys
    }
    return hits.filter(F.col("channel") == channel).withColumnsRenamed(renames)


def pair_channels(
    hits: DataFrame, how: str = "inner", keys: tuple[str, ...] = ION_KEYS
) -> DataFrame:
    """Join heavy hits to light hits. With ``how="full"``, unpaired hits are kept as well.

    Skewed ions are salted into a grid of tiles, each joining one slice of the heavy hits to one
    slice of the light hits. Every pair falls in exactly one tile, and each tile fits in one task.
    """
    return _join_channels(hits, _find_skewed_ions(hits, keys), how, keys)


def _hash_join_keys(hits: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Add a hash of the join keys as ``_ion``. Null flags are included because ``xxhash64`` skips nulls."""
    return hits.withColumn("_ion", F.xxhash64(*keys, *map(F.isnull, keys)))


def _find_skewed_ions(hits: DataFrame, keys: tuple[str, ...]) -> LargeGroups | None:
    """Find ions with too many hits or pairs for one task, along with their hit counts per channel.

    An ion cannot have more hits than its peptide has in the same run, and there are far fewer peptides
    than ions, so peptides are checked first. Both counts group by a 64-bit hash to reduce shuffle size.
    """
    max_rows = get_max_group_rows(hits.sparkSession)
    peptide_counts = (
        _hash_join_keys(
            hits, tuple(key for key in keys if key in (*RUN_KEYS, "peptide_seq"))
        )
        .groupBy("_ion")
        .count()
    )
    if peptide_counts.filter(
        F.col("count") > min(max_rows, 2 * math.isqrt(max_rows))
    ).isEmpty():
        return None
    ion_counts = (
        _hash_join_keys(hits, keys)
        .groupBy("_ion")
        .agg(
            F.count("*").alias("_rows"),
            F.count_if(F.col("channel") == HEAVY).alias("_heavy"),
        )
        .withColumn("_light", F.col("_rows") - F.col("_heavy"))
    )
    join_size = F.greatest(
        F.col("_heavy").cast("double") * F.col("_light"), F.col("_rows")
    )
    return collect_large_groups(ion_counts.filter(join_size > max_rows), ["_ion"])


def _join_channels(
    hits: DataFrame, skewed_ions: LargeGroups | None, how: str, keys: tuple[str, ...]
) -> DataFrame:
    if skewed_ions is not None:
        hits = _replicate_into_tiles(hits, skewed_ions, keys)
        keys = (*keys, *_TILE_KEYS)
    return null_safe_join(
        select_channel(hits, HEAVY, keys), select_channel(hits, LIGHT, keys), keys, how
    ).drop(*_TILE_KEYS)


def _replicate_into_tiles(
    hits: DataFrame, skewed_ions: LargeGroups, keys: tuple[str, ...]
) -> DataFrame:
    """Salt each hit into one slice of its own channel and replicate it across all slices of the other."""
    hits_per_slice = math.isqrt(get_max_group_rows(hits.sparkSession))

    def explode_slice_ids(channel: str, count_col: str) -> Column:
        num_slices = F.greatest(F.ceil(F.col(count_col) / hits_per_slice), F.lit(1))
        salt = F.array(F.pmod(F.xxhash64("source_row"), num_slices))
        return F.explode(
            F.when(F.col("channel") == channel, salt).otherwise(
                F.sequence(F.lit(0), num_slices - 1)
            )
        )

    return (
        skewed_ions.join_listed(_hash_join_keys(hits, keys), skewed_ions.sizes, "left")
        .withColumn("_heavy_slice", explode_slice_ids(HEAVY, "_heavy"))
        .withColumn("_light_slice", explode_slice_ids(LIGHT, "_light"))
        .select(*hits.columns, *_TILE_KEYS)
    )


def compute_fragment_ratios(hits: DataFrame, rules: HitRules = HitRules()) -> DataFrame:
    """Clean and pair fragment hits, keeping unpaired hits and incompatible pairs in the result."""
    pairs = pair_channels(clean_fragments(hits, rules), "full")
    return pairs.withColumns(
        {"pair_ratio": light_heavy_ratio(), "match_ok": match_ok(rules)}
    )


def pair_compatible_hits(
    clean_hits: DataFrame, rules: HitRules = HitRules()
) -> DataFrame:
    """Pair labelled hits with the compatibility class in the join key, so incompatible pairs are never built."""
    classified_hits = clean_hits.filter(F.col("match_type").isNotNull()).withColumn(
        "_class", match_compatibility_class("match_type", rules)
    )
    pairs = pair_channels(classified_hits, keys=(*ION_KEYS, "_class")).drop("_class")
    return pairs.withColumns(
        {"pair_ratio": light_heavy_ratio(), "match_ok": F.lit(True)}
    )


def compatible_pairs(hits: DataFrame, rules: HitRules = HitRules()) -> DataFrame:
    """Clean and pair fragment hits, keeping the pairs whose ratios are used for quantification."""
    return pair_compatible_hits(clean_fragments(hits, rules), rules)


def compute_weighted_ratios(
    hits: DataFrame, rules: HitRules = HitRules()
) -> tuple[DataFrame, str | None]:
    """Compute the ratios of all pairs, compatible or not, with ``copies`` as a frequency weight.

    Use this when only the distribution of ratios is needed. Duplicate hits of skewed ions are
    pre-aggregated to limit join fan-out. Returns the ratios and the name of the weight column,
    which is None if every row represents one pair and cheaper unweighted methods can be used.
    """
    dedup_keys = (*ION_KEYS, "channel", "match_type", "intensity")
    weighted_hits = clean_fragments(hits, rules).select(
        *dedup_keys, "source_row", F.lit(1).cast("long").alias("copies")
    )
    skewed_ions = _find_skewed_ions(weighted_hits, ION_KEYS)
    weight_col = None
    if skewed_ions is not None:
        non_skewed_hits, skewed_hits = skewed_ions.split(
            _hash_join_keys(weighted_hits, ION_KEYS)
        )
        deduplicated_hits = materialize(
            skewed_hits.groupBy(*dedup_keys).agg(
                F.min("source_row").alias("source_row"), F.count("*").alias("copies")
            )
        )
        weighted_hits = non_skewed_hits.drop("_ion").unionByName(deduplicated_hits)
        skewed_ions = _find_skewed_ions(deduplicated_hits, ION_KEYS)
        weight_col = "copies"
    ratios = _join_channels(weighted_hits, skewed_ions, "inner", ION_KEYS).select(
        *ION_KEYS,
        "match_type_heavy",
        "match_type_light",
        light_heavy_ratio().alias("pair_ratio"),
        (F.col("copies_heavy") * F.col("copies_light")).alias("copies"),
    )
    return ratios, weight_col
