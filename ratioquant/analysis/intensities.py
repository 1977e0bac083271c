"""Cross-checks of fragment ratios against their underlying intensities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratioquant.config import HitRules
from ratioquant.functions.numeric import is_positive, sum_or_zero
from ratioquant.operators.groups import group_by
from ratioquant.operators.measures import Quantile, median, running_count
from ratioquant.operators.ordered import add_running_global, top_n_per_group
from ratioquant.operators.quality import HEAVY, LIGHT, clean_fragments
from ratioquant.schema import PROTEIN_GROUP_KEYS, RUN_KEYS
from ratioquant.session import materialize


def _filter_usable_pairs(pairs: DataFrame) -> DataFrame:
    both_positive = is_positive("intensity_heavy") & is_positive("intensity_light")
    return pairs.filter(F.col("protein_entry").isNotNull() & both_positive)


def compute_weighted_ratios(pairs: DataFrame) -> DataFrame:
    """Compute intensity-weighted protein ratios: ratio of sums, top-three ratio and regression slope."""
    light = F.col("intensity_light")
    heavy = F.col("intensity_heavy")
    valid_pairs = _filter_usable_pairs(pairs)
    sum_ratio = F.sum(light) / F.sum(heavy)
    overall = valid_pairs.groupBy(*PROTEIN_GROUP_KEYS).agg(
        F.count("*").alias("pairs"),
        sum_ratio.alias("sum_ratio"),
        F.try_divide(F.sum(light * heavy), F.sum(heavy * heavy)).alias("slope"),
    )
    top_pairs = top_n_per_group(
        valid_pairs, PROTEIN_GROUP_KEYS, [(light + heavy).desc(), "source_row"], 3
    )
    top_ratios = top_pairs.groupBy(*PROTEIN_GROUP_KEYS).agg(
        sum_ratio.alias("top3_ratio")
    )
    return overall.join(top_ratios, list(PROTEIN_GROUP_KEYS)).select(
        *PROTEIN_GROUP_KEYS, "pairs", "sum_ratio", "top3_ratio", "slope"
    )


def compute_spectrum_similarity(
    hits: DataFrame, rules: HitRules = HitRules()
) -> DataFrame:
    """Compute the cosine similarity of the light and heavy fragment spectra of each peptide in each run.

    Labelling does not affect fragmentation, so a low similarity indicates interference or a
    false identification.
    """
    peptide_keys = (*RUN_KEYS, "protein_entry", "peptide_seq")
    light, heavy = F.col("light"), F.col("heavy")
    ions = (
        clean_fragments(hits, rules)
        .dropna(subset=["protein_entry", "peptide_seq", "fragment_str"])
        .filter(is_positive("intensity"))
        .groupBy(*peptide_keys, "fragment_str")
        .agg(
            *(
                sum_or_zero("intensity", where=F.col("channel") == channel).alias(
                    channel.lower()
                )
                for channel in (HEAVY, LIGHT)
            )
        )
    )
    norm_product = F.sqrt(F.sum(light * light)) * F.sqrt(F.sum(heavy * heavy))
    spectra = ions.groupBy(*peptide_keys).agg(
        F.count("*").alias("ions"),
        F.count_if((light > 0) & (heavy > 0)).alias("shared_ions"),
        F.try_divide(F.sum(light * heavy), norm_product).alias("cosine"),
    )
    return spectra.filter(F.col("cosine").isNotNull())


def spread_by_intensity(pairs: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Summarize absolute deviations from the protein's median log ratio by decile of the lower channel intensity."""
    valid_pairs = _filter_usable_pairs(pairs).filter(is_positive("pair_ratio"))
    log_ratios = valid_pairs.select(
        *PROTEIN_GROUP_KEYS,
        "source_row",
        F.log2("pair_ratio").alias("log_ratio"),
        F.least("intensity_heavy", "intensity_light").alias("weaker"),
    )
    deviations = materialize(
        group_by(log_ratios, *PROTEIN_GROUP_KEYS)
        .attach(log_ratios, center=median("log_ratio"), pairs=F.count("*"))
        .filter(F.col("pairs") >= min_pairs)
        .select(
            "source_row",
            "weaker",
            F.abs(F.col("log_ratio") - F.col("center")).alias("deviation"),
        )
    )
    row_count = deviations.count()
    ranked = add_running_global(
        deviations, ["weaker", "source_row"], position=running_count()
    )
    decile = F.expr(f"cast(10 * (position - 1) div {max(row_count, 1)} + 1 as int)")
    deciles = materialize(ranked.select(decile.alias("decile"), "weaker", "deviation"))
    summary = group_by(deciles, "decile", at_most=row_count // 10 + 1).aggregate(
        deciles,
        pairs=F.count("*"),
        min_intensity=F.min("weaker"),
        max_intensity=F.max("weaker"),
        spread=Quantile("deviation", (0.5, 0.9)),
    )
    spread = F.col("spread")
    return summary.withColumns(
        {"median_deviation": spread[0], "p90_deviation": spread[1]}
    ).drop("spread")
