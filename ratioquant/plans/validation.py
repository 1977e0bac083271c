"""Completeness and referential integrity checks for loaded fragment hits."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratioquant.functions.numeric import is_true, is_finite, is_positive
from ratioquant.operators.groups import group_by, join_dimension
from ratioquant.operators.quality import is_decoy
from ratioquant.schema import ION_KEYS, RUN_KEYS
from ratioquant.sources.store import Store
from ratioquant.sources.tables import write_table


def find_validation_errors(
    fragment_hits: DataFrame,
    peptide_hits: DataFrame,
    sample_sheet: DataFrame,
    injections: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Return one row per fragment hit and failed check, with the check name in ``problem``."""

    def build_key_lookup(table: DataFrame, flag_col: str, *keys: str) -> DataFrame:
        return table.select(*keys).distinct().withColumn(flag_col, F.lit(True))

    hits = fragment_hits
    for table, flag_col, keys in (
        (sample_sheet, "_sample", ["sample"]),
        (injections, "_run", RUN_KEYS),
        (catalog, "_protein", ["protein_entry"]),
    ):
        hits = join_dimension(
            hits, build_key_lookup(table, flag_col, *keys), keys, counted=fragment_hits
        )

    is_null, is_not_null = F.isnull, F.isnotnull
    error_conditions = {
        "missing_key": reduce(
            operator.or_, (is_null(key) for key in ION_KEYS if key not in RUN_KEYS)
        ),
        "missing_label": is_null("modification"),
        "bad_intensity": ~is_true(is_positive("intensity")),
        "missing_error": ~is_true(
            is_finite("product_ppm") & is_finite("precursor_ppm")
        ),
        "unknown_sample": is_null("_sample"),
        "unknown_run": is_null("_run"),
        "unknown_protein": is_null("_protein")
        & is_not_null("protein_entry")
        & ~is_decoy(),
    }
    # Run the only large join last, after projecting the hits down to their keys and error flags.
    peptide_keys = (*RUN_KEYS, "peptide_seq")
    flagged = hits.withColumns(error_conditions).select(
        "source_row", *peptide_keys, *error_conditions
    )
    flagged = group_by(fragment_hits, *peptide_keys).lookup(
        flagged, build_key_lookup(peptide_hits, "_peptide", *peptide_keys)
    )
    flagged = flagged.withColumn(
        "unknown_peptide", is_null("_peptide") & is_not_null("peptide_seq")
    )
    problem_col = F.explode(
        F.array(
            *(
                F.when(F.col(name), name)
                for name in (*error_conditions, "unknown_peptide")
            )
        )
    )
    return flagged.select("source_row", problem_col.alias("problem"), *RUN_KEYS).filter(
        is_not_null("problem")
    )


def write_problems(problems: DataFrame, output_dir: str) -> DataFrame:
    """Write the validation errors and their counts per problem, and return the stored errors."""
    with Store(problems.sparkSession, output_dir).commit() as version_dir:
        stored = write_table(problems, f"{version_dir}/hit_problems")
        stored.groupBy("problem").agg(F.count("*").alias("hits")).write.parquet(
            f"{version_dir}/problem_counts"
        )
    return stored
