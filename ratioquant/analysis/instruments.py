"""Instrument quality control based on mass errors and runs of the standard sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratioquant.config import HitRules
from ratioquant.functions.numeric import indicator, is_true, is_finite
from ratioquant.operators.groups import group_by, join_dimension
from ratioquant.operators.measures import median
from ratioquant.operators.quality import clean_peptides, drop_decoys, within_tolerance
from ratioquant.operators.timelines import join_as_of, add_trailing_aggregates
from ratioquant.schema import RUN_KEYS
from ratioquant.session import materialize

_MICROSECONDS_PER_HOUR = 3_600_000_000


def deduplicate_runs(injections: DataFrame) -> DataFrame:
    """Return distinct runs with their instrument and start time; the injection log contains duplicate rows."""
    return injections.select(*RUN_KEYS, "instrument", "started_at").distinct()


def mass_errors_by_run(
    peptide_hits: DataFrame, rules: HitRules = HitRules()
) -> DataFrame:
    """Summarize each run's finite, non-decoy mass errors: ``hits``, median and fraction out of tolerance."""
    errors = drop_decoys(peptide_hits).filter(is_finite("precursor_ppm"))
    out_of_tolerance = indicator(
        ~within_tolerance(F.col("precursor_ppm"), rules.precursor_ppm_limit)
    )
    return group_by(errors, *RUN_KEYS).aggregate(
        errors,
        hits=F.count("*"),
        median_ppm=median("precursor_ppm"),
        outside_share=F.avg(out_of_tolerance),
    )


def recalibrate(
    peptide_hits: DataFrame, fragment_hits: DataFrame, rules: HitRules = HitRules()
) -> DataFrame:
    """Subtract the run's median mass error from each fragment hit and report whether it crosses the tolerance."""
    offsets = materialize(
        mass_errors_by_run(peptide_hits).select(
            *RUN_KEYS, F.col("median_ppm").alias("offset_ppm")
        )
    )
    valid_before = within_tolerance(F.col("precursor_ppm"), rules.precursor_ppm_limit)
    # Round to six decimals so floating-point error does not change the outcome for values exactly at the limit.
    valid_after = within_tolerance(
        F.round("corrected_ppm", 6), rules.precursor_ppm_limit
    )
    outcome = (
        F.when(valid_before & valid_after, "kept")
        .when(valid_after, "gained")
        .when(valid_before, "lost")
        .otherwise("outside")
    )
    return (
        join_dimension(
            fragment_hits.filter(is_finite("precursor_ppm")), offsets, RUN_KEYS
        )
        .fillna({"offset_ppm": 0.0})
        .withColumn("corrected_ppm", F.col("precursor_ppm") - F.col("offset_ppm"))
        .withColumn("outcome", outcome)
    )


def errors_since_calibration(
    peptide_hits: DataFrame,
    injections: DataFrame,
    calibrations: DataFrame,
    rules: HitRules = HitRules(),
) -> DataFrame:
    """Return each logged run's mass error and the hours from its instrument's last calibration to its start."""
    events = calibrations.select("instrument", "calibrated_at", "calibration_id")
    runs = join_as_of(
        deduplicate_runs(injections),
        events,
        "instrument",
        "started_at",
        "calibrated_at",
        RUN_KEYS,
    )
    age_hours = (
        F.unix_micros("started_at") - F.unix_micros("calibrated_at")
    ) / _MICROSECONDS_PER_HOUR
    runs_with_age = runs.select(
        *RUN_KEYS, "instrument", "calibration_id", age_hours.alias("age_hours")
    )
    return runs_with_age.join(
        mass_errors_by_run(peptide_hits, rules), list(RUN_KEYS), "left"
    ).fillna({"hits": 0})


def build_control_chart(
    peptide_hits: DataFrame,
    injections: DataFrame,
    standard: str,
    rules: HitRules = HitRules(),
    baseline_runs: int = 10,
    min_baseline_runs: int = 5,
    num_stddevs: float = 3.0,
) -> DataFrame:
    """Compare the median log2 ratio of each ``standard`` sample run with its instrument's rolling baseline."""
    ratios = clean_peptides(peptide_hits, rules).filter(
        (F.col("sample") == standard) & (F.col("ratio") > 0)
    )
    run_medians = group_by(ratios, "replicate").aggregate(
        ratios, log_ratio=median(F.log2("ratio"))
    )
    points = materialize(
        deduplicate_runs(injections.filter(F.col("sample") == standard)).join(
            run_medians, "replicate"
        )
    )
    chart = add_trailing_aggregates(
        points,
        "instrument",
        ["started_at", "replicate"],
        baseline_runs,
        baseline_runs=F.count("*"),
        baseline_mean=F.avg("log_ratio"),
        baseline_std=F.stddev_samp("log_ratio"),
    )
    exceeds_limit = F.abs(
        F.col("log_ratio") - F.col("baseline_mean")
    ) > num_stddevs * F.col("baseline_std")
    is_out_of_control = is_true(
        (F.col("baseline_runs") >= min_baseline_runs) & exceeds_limit
    )
    return chart.withColumn("out_of_control", is_out_of_control).drop(
        "sample", "started_at"
    )
