"""Build a spectral library of each peptide's consensus fragment spectrum across all runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratioquant.config import HitRules
from ratioquant.functions.numeric import finite_or_null, is_positive
from ratioquant.operators.groups import Groups, group_by
from ratioquant.operators.measures import median
from ratioquant.operators.peaks import POSITION_COLUMNS
from ratioquant.operators.quality import clean_fragments
from ratioquant.schema import RUN_KEYS
from ratioquant.session import materialize

PEPTIDOFORM_KEYS = ("peptide_seq", "modification")


def build_consensus_spectra(
    hits: DataFrame,
    positions: DataFrame,
    rules: HitRules = HitRules(),
    min_ions: int = 3,
    min_spectra: int = 2,
) -> DataFrame:
    """Return the median relative intensity, m/z, retention time and drift per peptidoform and consensus ion.

    A spectrum is a peptidoform's clean hits in one run, deduplicated to the most intense hit per ion,
    and needs at least ``min_ions`` distinct ions. A consensus ion appears in at least ``min_spectra``
    spectra and in at least half of the peptidoform's spectra.
    """
    valid_hits = (
        clean_fragments(hits, rules)
        .filter(is_positive("intensity"))
        .dropna(subset=[*PEPTIDOFORM_KEYS, "fragment_str"])
    )
    most_intense_row = F.min(F.struct(-F.col("intensity"), "source_row"))[
        "source_row"
    ].alias("source_row")

    def build_spectra(rows: DataFrame, by_spectrum: Groups) -> DataFrame:
        by_ion = by_spectrum.colocate(rows).groupBy(*by_spectrum.keys, "fragment_str")
        ions = by_ion.agg(F.max("intensity").alias("intensity"), most_intense_row)
        return by_spectrum.attach(
            ions,
            ions=F.count("*"),
            base=F.max("intensity"),
            first_ion=F.min("fragment_str"),
        )

    spectra = (
        group_by(valid_hits, *RUN_KEYS)
        .refine(valid_hits, *PEPTIDOFORM_KEYS)
        .apply(valid_hits, build_spectra)
        .filter(F.col("ions") >= min_ions)
    )
    peaks = materialize(spectra.join(positions, "source_row", "left"))
    ions = group_by(peaks, *PEPTIDOFORM_KEYS, "fragment_str").aggregate(
        peaks,
        seen=F.count("*"),
        first_in=F.count_if(F.col("fragment_str") == F.col("first_ion")),
        height=median(F.col("intensity") / F.col("base")),
        **{
            name: median(finite_or_null(F.col(name).cast("double")))
            for name in POSITION_COLUMNS
        },
    )
    # Each window partition is small: at most one row per ion of the peptide.
    peptidoform_window = Window.partitionBy(*PEPTIDOFORM_KEYS)
    return (
        ions.withColumn("spectra", F.sum("first_in").over(peptidoform_window))
        .filter(
            (F.col("seen") >= min_spectra) & (2 * F.col("seen") >= F.col("spectra"))
        )
        .withColumn(
            "relative_intensity",
            F.try_divide("height", F.max("height").over(peptidoform_window)),
        )
        .select(
            *PEPTIDOFORM_KEYS,
            "fragment_str",
            "spectra",
            "seen",
            "relative_intensity",
            *POSITION_COLUMNS,
        )
    )
