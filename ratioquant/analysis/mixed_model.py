"""Estimate treatment effects with a nested random-effects model of each protein's ratios.

For each protein in a study, a log2 ratio is modelled as

    arm + sample + replicate (in sample) + peptide (in replicate) + error,

where arm is a fixed effect and the other terms are random. This avoids treating fragments of the
same peptide as independent measurements. The model is fitted bottom-up: at each level, the
between-unit variance is estimated by the method of moments (DerSimonian and Laird, 1986), and the
units are aggregated into their parent, weighted by the inverse of their total variance. Every step
is a sum, so a protein's ratios never need to be collected in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratioquant.analysis.studies import (
    CONTROL,
    STUDY_PROTEIN_KEYS,
    TREATED,
    normalized_arm,
    adjust_p_values,
    swap_corrected_log2,
    with_study_design,
)
from ratioquant.functions.distributions import student_t_two_sided
from ratioquant.operators.groups import Groups, group_by
from ratioquant.operators.measures import median
from ratioquant.session import materialize

# Variance floor: log2 ratios are precise to 0.01 at best, even if a few observations agree by chance.
_MIN_ERROR_VARIANCE = 1e-4

_ARM_KEYS = (*STUDY_PROTEIN_KEYS, "arm")
_VARIANCE_COMPONENTS = (
    "sample_variance",
    "replicate_variance",
    "peptide_variance",
    "error_variance",
)


def estimate_fold_changes(
    observations: DataFrame, sample_sheet: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Estimate the fold change per study and protein seen in both arms, from pooled observations with a replicate.

    ``effect`` is the log2 fold change of treated over control, corrected for label swaps and each
    sample's mixing error. The t-test has ``n_treated + n_control - 2`` degrees of freedom, so at least
    three samples are required. The four variance components break down the protein's variance by level.
    ``weight_col`` optionally names a frequency weight column: the number of identical observations per row.
    """
    design = sample_sheet.filter(
        F.col("study").isNotNull() & normalized_arm().isin(TREATED, CONTROL)
    )
    log_ratio = swap_corrected_log2("ratio")
    weight = F.col(weight_col) if weight_col else F.lit(1)
    mean = F.sum(weight * log_ratio) / F.sum(weight)
    variance = F.sum(weight * log_ratio * log_ratio) / F.sum(weight) - mean * mean
    peptides = materialize(
        with_study_design(
            observations.filter(F.col("ratio") > 0),
            design.withColumn("arm", normalized_arm()),
            "inner",
        )
        .groupBy(*_ARM_KEYS, "sample", "replicate", "peptide_seq")
        .agg(
            F.sum(weight).alias("num_obs"),
            mean.alias("level"),
            variance.alias("scatter"),
        )
    )
    by_protein = group_by(peptides, *STUDY_PROTEIN_KEYS)
    num_obs = F.col("num_obs")
    units = (
        by_protein.attach(
            peptides,
            squares=F.sum(num_obs * F.col("scatter")),
            freedom=F.sum(num_obs - 1),
        )
        .withColumn(
            "error_variance",
            F.greatest(F.try_divide("squares", "freedom"), F.lit(_MIN_ERROR_VARIANCE)),
        )
        .withColumn("variance", F.col("error_variance") / num_obs)
    )
    replicates = _aggregate_level(
        materialize(units),
        by_protein,
        (*_ARM_KEYS, "sample", "replicate"),
        "peptide_variance",
    )
    samples = _aggregate_level(
        replicates, by_protein, (*_ARM_KEYS, "sample"), "replicate_variance"
    )
    centered = (
        group_by(samples, "sample")
        .attach(samples, mixing_error=median("level"))
        .withColumn("level", F.col("level") - F.col("mixing_error"))
    )
    arms = _aggregate_level(
        materialize(centered), by_protein, _ARM_KEYS, "sample_variance"
    )
    return adjust_p_values(_compute_contrasts(arms))


def _aggregate_level(
    units: DataFrame, by_protein: Groups, parent_keys: Sequence[str], component_col: str
) -> DataFrame:
    """Estimate the between-unit variance within parents, then aggregate the units to one row per parent."""
    mean = F.col("level")
    weight = 1 / F.col("variance")
    cochran_q = F.sum(weight * mean * mean) - F.sum(weight * mean) ** 2 / F.sum(weight)
    parents = units.groupBy(*parent_keys).agg(
        (cochran_q - (F.count("*") - 1)).alias("excess"),
        (F.sum(weight) - F.sum(weight * weight) / F.sum(weight)).alias("leverage"),
        F.count("*").alias("units"),
    )
    between_variance = F.greatest(
        F.try_divide(F.sum("excess"), F.sum("leverage")), F.lit(0.0)
    )
    estimates = (
        parents.filter(F.col("units") > 1)
        .groupBy(*STUDY_PROTEIN_KEYS)
        .agg(between_variance.alias(component_col))
    )

    units = by_protein.lookup(units, estimates).fillna({component_col: 0.0})
    weight = 1 / (F.col("variance") + F.col(component_col))
    return materialize(
        units.groupBy(*parent_keys).agg(
            (F.sum(weight * mean) / F.sum(weight)).alias("level"),
            (1 / F.sum(weight)).alias("variance"),
            F.count("*").alias("units"),
            F.sum("num_obs").alias("num_obs"),
            *(
                F.max(name).alias(name)
                for name in _VARIANCE_COMPONENTS
                if name in units.columns
            ),
        )
    )


def _compute_contrasts(arms: DataFrame) -> DataFrame:
    is_treated = F.col("arm") == TREATED
    contrasts = arms.groupBy(*STUDY_PROTEIN_KEYS).agg(
        F.sum(F.when(is_treated, F.col("units"))).alias("n_treated"),
        F.sum(F.when(~is_treated, F.col("units"))).alias("n_control"),
        F.sum("num_obs").alias("num_obs"),
        *(F.max(name).alias(name) for name in _VARIANCE_COMPONENTS),
        F.sum(F.when(is_treated, F.col("level")).otherwise(-F.col("level"))).alias(
            "effect"
        ),
        F.sqrt(F.sum("variance")).alias("std_error"),
    )
    return (
        contrasts.withColumn("degrees", F.col("n_treated") + F.col("n_control") - 2)
        .filter(F.col("degrees") > 0)
        .withColumn("t_value", F.col("effect") / F.col("std_error"))
        .withColumn("p_value", student_t_two_sided(F.col("t_value"), F.col("degrees")))
    )
