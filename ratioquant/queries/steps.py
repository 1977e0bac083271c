"""Queries that run individual workflow steps on whole tables, for tracing how a result was derived."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratioquant.config import FenceRule
from ratioquant.operators import fences, observations, pairing, proteins, quality
from ratioquant.operators.groups import group_by
from ratioquant.operators.quality import HIT_ID_COLUMNS
from ratioquant.plans import preprocess
from ratioquant.plans.ingest import ExportFolder
from ratioquant.plans.reports import OBSERVATION_REPORTS, PROTEIN_REPORTS, Reports
from ratioquant.queries import inputs, quantification
from ratioquant.queries import exports as export_queries
from ratioquant.queries.inputs import (
    EXPORT_NAMING,
    read_merged_observations,
    read_merged_tables,
    read_pooled_observations,
)
from ratioquant.schema import (
    ANNOTATION_COLUMNS,
    FRAGMENT,
    ION_KEYS,
    PEPTIDE,
    PROTEIN_GROUP_KEYS,
    RUN_KEYS,
    STATISTIC_COLUMNS,
    SUMMARY_COLUMNS,
)
from ratioquant.session import materialize, get_output_dir
from ratioquant.sources import exports
from ratioquant.sources.merged import read_merged
from ratioquant.sources.sample_files import read_by_sample
from ratioquant.sources.store import Store
from ratioquant.sources.tables import read_table

_OBSERVATION = ("obs_type", "source_row", *PROTEIN_GROUP_KEYS, "ratio")
_PAIR = ("source_row_heavy", "source_row_light")
_OBSERVATION_SQL = ", ".join(_OBSERVATION)
_PAIR_SQL = ", ".join(_PAIR)


# Files


def sample_from_name(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the sample from each file name; the sample is null for files that are not exports."""
    return exports.parse_file_names(
        read_table(spark, folder, "export_files"), EXPORT_NAMING
    ).select("file_path", "sample")


SAMPLE_FROM_NAME_SQL = f"""
SELECT file_path, sample FROM export_files LEFT JOIN ({export_queries.DISCOVER_EXPORTS_SQL}) USING (file_path)"""


def distinct_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct samples that have at least one export file."""
    return sample_from_name(spark, folder).select("sample").dropna().distinct()


DISTINCT_SAMPLES_SQL = (
    f"SELECT DISTINCT sample FROM ({export_queries.DISCOVER_EXPORTS_SQL})"
)


def assign_replicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each export file a replicate number within its sample and kind."""
    return export_queries.discover_exports(spark, folder).select(
        "sample", "kind", "replicate", "file_path"
    )


ASSIGN_REPLICATES_SQL = f"SELECT sample, kind, replicate, file_path FROM ({export_queries.DISCOVER_EXPORTS_SQL})"


def _read_valid_records(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    export_folder = ExportFolder(
        read_table(spark, folder, "export_files"), EXPORT_NAMING, (kind,)
    )
    return export_folder.sound_records(kind).select(
        *RUN_KEYS, "record_no", *exports.KNOWN_COLUMNS[kind]
    )


def read_peptides(spark: SparkSession, folder: str) -> DataFrame:
    """Read each run's typed peptide records, without extra columns or a report of skipped records."""
    return _read_valid_records(spark, folder, PEPTIDE)


READ_PEPTIDES_SQL = f"SELECT * EXCLUDE (file_path, extra_fields) FROM ({export_queries.READ_PEPTIDE_EXPORTS_SQL})"


def read_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Read each run's typed fragment records, without a report of skipped records."""
    return _read_valid_records(spark, folder, FRAGMENT)


READ_FRAGMENTS_SQL = (
    f"SELECT * EXCLUDE (file_path) FROM ({export_queries.READ_FRAGMENT_EXPORTS_SQL})"
)


def write_peptides(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean peptide hits to merged CSV files and read them back."""
    store = Store(spark, get_output_dir(spark))
    preprocess.merge_peptides(read_table(spark, folder, "peptide_hits"), store.root)
    return read_merged(spark, store.latest(), PEPTIDE).drop("kind")


WRITE_PEPTIDES_SQL = f"""
SELECT row_number() OVER (PARTITION BY sample ORDER BY replicate, source_row) - 1 AS row_index, *
FROM ({inputs.CLEAN_PEPTIDES_SQL})"""


def write_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the compatible fragment pairs to merged CSV files and read them back."""
    store = Store(spark, get_output_dir(spark))
    preprocess.merge_pairs(read_table(spark, folder, "fragment_hits"), store.root)
    return read_merged(spark, store.latest(), FRAGMENT).drop("kind")


WRITE_PAIRS_SQL = f"""
SELECT row_number() OVER (PARTITION BY sample ORDER BY replicate, {_PAIR_SQL}) - 1 AS row_index, *,
    'Heavy' AS channel_heavy, 'Light' AS channel_light
FROM ({inputs.PAIRS_SQL}) WHERE match_ok"""


def read_preprocessed(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocess the exports and read the output files back as observations for the filtering step."""
    store = Store(spark, get_output_dir(spark))
    preprocess.preprocess_exports(
        read_table(spark, folder, "export_files"), store.root, EXPORT_NAMING
    )
    observations_df = observations.combine(
        *(read_merged(spark, store.latest(), kind) for kind in (PEPTIDE, FRAGMENT))
    )
    return observations_df.select(
        "sample", "obs_type", "row_index", "protein_entry", "ratio"
    )


READ_PREPROCESSED_SQL = f"""
SELECT sample, obs_type, protein_entry, ratio,
    row_number() OVER (PARTITION BY sample, obs_type ORDER BY replicate, record_no, record_no_light) - 1 AS row_index
FROM ({export_queries.PREPROCESS_EXPORT_FOLDER_SQL})"""


def _write_and_read_merged(
    spark: SparkSession, folder: str, names: tuple[str, str]
) -> DataFrame:
    with Store(spark, get_output_dir(spark)).commit() as output_dir:
        Reports(*read_merged_tables(spark, folder)).write(output_dir, names)
    first_df, second_df = (
        read_by_sample(spark, f"{output_dir}/{name}").withColumn("report", F.lit(name))
        for name in names
    )
    return first_df.unionByName(second_df)


def write_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Write the scored and passing observations to their CSV reports and read them back."""
    return _write_and_read_merged(spark, folder, OBSERVATION_REPORTS).select(
        "report", "sample", "obs_id", "ratio", "passed"
    )


WRITE_OBSERVATIONS_SQL = f"""
SELECT unnest(if(passed = 1, ['scored', 'survivors'], ['scored'])) AS report, s.sample, obs_id, s.ratio, passed
FROM ({inputs.SCORED_SQL}) s JOIN ({quantification.COMBINE_OBSERVATIONS_SQL}) USING (obs_type, source_row)"""


def write_proteins(spark: SparkSession, folder: str) -> DataFrame:
    """Write the unfiltered and filtered protein summaries to their CSV reports and read them back."""
    return _write_and_read_merged(spark, folder, PROTEIN_REPORTS).select(
        "report", *PROTEIN_GROUP_KEYS, *SUMMARY_COLUMNS
    )


WRITE_PROTEINS_SQL = f"""
SELECT report, sample, nullif(protein_entry, '') AS protein_entry, median, mean, std, cv, num_obs FROM (
    SELECT 'proteins_unfiltered' AS report, * FROM ({quantification.PROTEINS_UNFILTERED_SQL})
    UNION ALL BY NAME SELECT 'proteins_filtered' AS report, * FROM ({inputs.FILTERED_RATIOS_SQL}))"""


# Cleaning


def project_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Select the fragment hits' ID columns and the 14 columns used by the workflow."""
    return quality.project_fragments(read_table(spark, folder, "fragment_hits"))


PROJECT_FRAGMENTS_SQL = f"SELECT source_row, sample, replicate, {inputs.FRAGMENT_COLUMNS_SQL} FROM fragment_hits"


def _apply_fragment_check(spark: SparkSession, folder: str, fault: str) -> DataFrame:
    return project_fragments(spark, folder).filter(quality.fragment_checks()[fault])


def drop_b_ions(spark: SparkSession, folder: str) -> DataFrame:
    """Drop b ions from the fragment hits, since they do not carry the isotope label."""
    return _apply_fragment_check(spark, folder, "b_ion")


DROP_B_IONS_SQL = f"{PROJECT_FRAGMENTS_SQL} WHERE fragment_type IS DISTINCT FROM 'b'"


def drop_decoys(spark: SparkSession, folder: str) -> DataFrame:
    """Drop fragment hits that match decoy (reversed) sequences."""
    return _apply_fragment_check(spark, folder, "decoy")


DROP_DECOYS_SQL = f"{PROJECT_FRAGMENTS_SQL} WHERE {inputs.NOT_DECOY_SQL}"


def keep_no_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Keep fragment hits without a neutral loss."""
    return _apply_fragment_check(spark, folder, "neutral_loss")


KEEP_NO_LOSS_SQL = f"{PROJECT_FRAGMENTS_SQL} WHERE loss_type = 'None'"


def product_ppm_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Keep fragment hits whose absolute product ion mass error is below 20 ppm."""
    return _apply_fragment_check(spark, folder, "product_error")


PRODUCT_PPM_FILTER_SQL = f"{PROJECT_FRAGMENTS_SQL} WHERE abs(product_ppm) < 20"


def precursor_ppm_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Keep fragment hits whose absolute precursor mass error is below 10 ppm."""
    return _apply_fragment_check(spark, folder, "precursor_error")


PRECURSOR_PPM_FILTER_SQL = f"{PROJECT_FRAGMENTS_SQL} WHERE abs(precursor_ppm) < 10"


def require_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Keep peptide hits with a finite ratio, including zero and negative values."""
    with_ratio_df = read_table(spark, folder, "peptide_hits").filter(
        quality.peptide_checks()["no_ratio"]
    )
    return with_ratio_df.select(*HIT_ID_COLUMNS, "protein_entry", "ratio")


REQUIRE_RATIO_SQL = "SELECT source_row, sample, replicate, protein_entry, ratio FROM peptide_hits WHERE isfinite(ratio)"


def merge_peptide_replicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each peptide hit a row index across its sample's concatenated replicates."""
    indexed_df = observations.stack_replicates(
        read_table(spark, folder, "peptide_hits")
    )
    return indexed_df.select(
        "row_index", *HIT_ID_COLUMNS, "protein_entry", "peptide_seq"
    )


MERGE_PEPTIDE_REPLICATES_SQL = """
SELECT row_number() OVER (PARTITION BY sample ORDER BY replicate, source_row) - 1 AS row_index,
    source_row, sample, replicate, protein_entry, peptide_seq
FROM peptide_hits"""


# Pairing


def label_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each fragment hit's channel from its modification."""
    return quality.label_channels(project_fragments(spark, folder)).select(
        "source_row", "modification", "channel"
    )


LABEL_CHANNEL_SQL = f"SELECT source_row, modification, {inputs.CHANNEL_SQL} AS channel FROM fragment_hits"


def split_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the two inputs to the pairing join: clean heavy hits and clean light hits."""
    clean_df = quality.clean_fragments(read_table(spark, folder, "fragment_hits"))
    heavy_df, light_df = (
        pairing.select_channel(clean_df, channel)
        for channel in (quality.HEAVY, quality.LIGHT)
    )
    return heavy_df.unionByName(light_df, allowMissingColumns=True).select(
        *_PAIR, *ION_KEYS, "intensity_heavy", "intensity_light"
    )


SPLIT_CHANNELS_SQL = " UNION ALL BY NAME ".join(
    f"""SELECT source_row AS source_row_{channel}, {inputs.ION_SQL}, intensity AS intensity_{channel}
    FROM ({inputs.CLEAN_FRAGMENTS_SQL}) WHERE lower(channel) = '{channel}'"""
    for channel in ("heavy", "light")
)


def pair_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Pair clean heavy and light hits with a full outer join, keeping unmatched hits."""
    clean_df = quality.clean_fragments(read_table(spark, folder, "fragment_hits"))
    return pairing.pair_channels(clean_df, "full").select(*_PAIR, *ION_KEYS)


PAIR_CHANNELS_SQL = (
    f"SELECT {_PAIR_SQL}, {inputs.ION_SQL} FROM ({quantification.FRAGMENT_RATIOS_SQL})"
)


def light_heavy_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each merged pair's light/heavy ratio from its intensities."""
    return read_table(spark, folder, "merged_pairs").select(
        "source_row", pairing.light_heavy_ratio().alias("ratio")
    )


LIGHT_HEAVY_RATIO_SQL = """
SELECT source_row, CASE WHEN isfinite(quotient) THEN quotient END AS ratio
FROM (SELECT *, intensity_light / nullif(intensity_heavy, 0) AS quotient FROM merged_pairs)"""


def match_type_ok(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each merged pair has compatible match types."""
    pairs_df = read_table(spark, folder, "merged_pairs")
    return pairs_df.select(
        "source_row",
        "match_type_heavy",
        "match_type_light",
        pairing.match_ok().alias("match_ok"),
    )


MATCH_TYPE_OK_SQL = """
SELECT source_row, match_type_heavy, match_type_light, coalesce(match_type_heavy = match_type_light
    OR match_type_heavy IN ('PepFrag1', 'PepFrag2') AND match_type_light IN ('PepFrag1', 'PepFrag2'), false) AS match_ok
FROM merged_pairs"""


def keep_compatible_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the pairs of loaded hits whose match types are compatible."""
    pairs_df = pairing.compatible_pairs(read_table(spark, folder, "fragment_hits"))
    return pairs_df.select(*_PAIR, "match_type_heavy", "match_type_light", "pair_ratio")


KEEP_COMPATIBLE_PAIRS_SQL = f"""
SELECT {_PAIR_SQL}, match_type_heavy, match_type_light, pair_ratio FROM ({inputs.PAIRS_SQL}) WHERE match_ok"""


def merge_pair_replicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each compatible pair a row index across its sample's concatenated replicates."""
    pairs_df = materialize(
        pairing.compatible_pairs(read_table(spark, folder, "fragment_hits")).select(
            *RUN_KEYS, *_PAIR
        )
    )
    return observations.stack_replicates(pairs_df)


MERGE_PAIR_REPLICATES_SQL = (
    f"SELECT row_index, sample, replicate, {_PAIR_SQL} FROM ({WRITE_PAIRS_SQL})"
)


# Observations


def align_pair_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the merged pair columns to match the peptide schema."""
    aligned_df = observations.align_pair_columns(
        read_table(spark, folder, "merged_pairs")
    )
    return aligned_df.select("source_row", *PROTEIN_GROUP_KEYS, "peptide_mhp", "ratio")


ALIGN_PAIR_SCHEMA_SQL = """
SELECT source_row, sample, protein_entry, fragment_str AS peptide_mhp, pair_ratio AS ratio FROM merged_pairs"""


def tag_obs_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return all merged ratios, tagged ``P`` for a peptide and ``F`` for a fragment pair."""
    return read_merged_observations(spark, folder).select(*_OBSERVATION)


TAG_OBS_TYPE_SQL = f"SELECT {_OBSERVATION_SQL} FROM ({inputs.OBSERVATIONS_SQL})"


def _number_observations(spark: SparkSession, folder: str, column: str) -> DataFrame:
    observations_df = read_merged_observations(spark, folder).select(
        "sample", "obs_type", "source_row"
    )
    return observations.number(
        observations_df, group_by(observations_df, "sample")
    ).select(*observations_df.columns, column)


def _number_observations_sql(column: str) -> str:
    return f"SELECT sample, obs_type, source_row, {column} FROM ({quantification.COMBINE_OBSERVATIONS_SQL})"


def row_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observation's zero-based index within its sample and type."""
    return _number_observations(spark, folder, "ordinal")


ROW_ORDINAL_SQL = _number_observations_sql("obs_id[3:]::BIGINT AS ordinal")


def observation_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observation's ID within its sample, such as ``F_0``."""
    return _number_observations(spark, folder, "obs_id")


OBSERVATION_ID_SQL = _number_observations_sql("obs_id")


def report_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observation's row number in its sample's report, with peptides first."""
    return _number_observations(spark, folder, "report_position")


REPORT_ORDER_SQL = _number_observations_sql("report_position")


# Statistics


def _select_statistic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return quantification.protein_statistics(spark, folder).select(
        *PROTEIN_GROUP_KEYS, name
    )


def _aggregate_statistic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return (
        read_pooled_observations(spark, folder)
        .groupBy(*PROTEIN_GROUP_KEYS)
        .agg(fences.summary_measures("ratio")[name].alias(name))
    )


def _statistic_sql(name: str) -> str:
    return f"SELECT sample, protein_entry, {name} FROM ({quantification.PROTEIN_STATISTICS_SQL})"


def ratio_median(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median ratio of each protein in each merged sample."""
    return _select_statistic(spark, folder, "median")


RATIO_MEDIAN_SQL = _statistic_sql("median")


def ratio_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean ratio of each protein in each merged sample."""
    return _aggregate_statistic(spark, folder, "mean")


RATIO_MEAN_SQL = _statistic_sql("mean")


def ratio_std(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sample standard deviation of each protein's ratios; null if there is only one ratio."""
    return _aggregate_statistic(spark, folder, "std")


RATIO_STD_SQL = _statistic_sql("std")


def ratio_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the coefficient of variation (population standard deviation / mean) of each protein's ratios."""
    return _aggregate_statistic(spark, folder, "cv")


RATIO_CV_SQL = _statistic_sql("cv")


def ratio_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the finite ratios of each protein in each merged sample."""
    return _aggregate_statistic(spark, folder, "num_obs")


RATIO_COUNT_SQL = _statistic_sql("num_obs")


def ratio_q1(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the interpolated lower quartile of each protein's ratios."""
    return _select_statistic(spark, folder, "q1")


RATIO_Q1_SQL = _statistic_sql("q1")


def ratio_q3(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the interpolated upper quartile of each protein's ratios."""
    return _select_statistic(spark, folder, "q3")


RATIO_Q3_SQL = _statistic_sql("q3")


def ratio_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the interquartile range of each protein's ratios."""
    return _select_statistic(spark, folder, "iqr")


RATIO_IQR_SQL = _statistic_sql("iqr")


def lower_fence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the inclusive lower IQR fence for each protein's ratios."""
    return _select_statistic(spark, folder, "lower")


LOWER_FENCE_SQL = _statistic_sql("lower")


def upper_fence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the inclusive upper IQR fence for each protein's ratios."""
    return _select_statistic(spark, folder, "upper")


UPPER_FENCE_SQL = _statistic_sql("upper")


# Outlier removal


def _score_merged_observations(spark: SparkSession, folder: str) -> DataFrame:
    observations_df = tag_obs_type(spark, folder)
    return group_by(observations_df, *PROTEIN_GROUP_KEYS).apply(
        observations_df, fences.score
    )


def _flag_observations(spark: SparkSession, folder: str, test: Column) -> DataFrame:
    return _score_merged_observations(spark, folder).select(
        *_OBSERVATION, test.cast("int").alias("passed")
    )


def attach_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return every observation with its protein's ten ratio statistics."""
    return _score_merged_observations(spark, folder).drop("passed")


ATTACH_STATISTICS_SQL = (
    f"SELECT {_OBSERVATION_SQL}, {inputs.STATISTICS_SQL} FROM ({inputs.SCORED_SQL})"
)


def fence_test(spark: SparkSession, folder: str) -> DataFrame:
    """Flag observations that pass because they fall within their protein's IQR fences."""
    return _flag_observations(spark, folder, fences.is_within_fences(FenceRule()))


FENCE_TEST_SQL = f"SELECT {_OBSERVATION_SQL}, if(num_obs >= 3, passed, 0) AS passed FROM ({inputs.SCORED_SQL})"


def two_obs_rescue(spark: SparkSession, folder: str) -> DataFrame:
    """Flag observations that pass because their protein has exactly two ratios with a CV within the threshold."""
    return _flag_observations(spark, folder, fences.is_concordant_pair(FenceRule()))


TWO_OBS_RESCUE_SQL = f"SELECT {_OBSERVATION_SQL}, if(num_obs = 2, passed, 0) AS passed FROM ({inputs.SCORED_SQL})"


def keep_passing(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the observations that pass the outlier filter, with the statistics used to evaluate them."""
    return (
        _score_merged_observations(spark, folder)
        .filter(fences.has_passed())
        .drop("passed")
    )


KEEP_PASSING_SQL = f"{ATTACH_STATISTICS_SQL} WHERE passed = 1"


def drop_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the statistics columns from the passing observations so they can be re-aggregated."""
    return keep_passing(spark, folder).drop(*STATISTIC_COLUMNS)


DROP_STATISTICS_SQL = f"SELECT {_OBSERVATION_SQL} FROM ({KEEP_PASSING_SQL})"


# Proteins


def first_per_protein(spark: SparkSession, folder: str) -> DataFrame:
    """Return the annotation of each protein's first peptide in each merged sample."""
    return proteins.get_first_annotations(read_table(spark, folder, "merged_peptides"))


FIRST_PER_PROTEIN_SQL = """
SELECT sample, protein_entry, protein_accession, protein_description FROM merged_peptides
WHERE protein_entry IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sample, protein_entry ORDER BY source_row) = 1"""


def min_support(spark: SparkSession, folder: str) -> DataFrame:
    """Keep proteins that meet the minimum ratio count for reporting, before outlier removal."""
    return ratio_count(spark, folder).filter(
        F.col("num_obs") >= FenceRule().min_report_obs
    )


MIN_SUPPORT_SQL = f"{RATIO_COUNT_SQL} WHERE num_obs >= 2"


def project_proteins(spark: SparkSession, folder: str) -> DataFrame:
    """Select the key and annotation columns of every reported protein."""
    reported_df = proteins.add_annotations(
        min_support(spark, folder), read_table(spark, folder, "merged_peptides")
    )
    return reported_df.select(*PROTEIN_GROUP_KEYS, *ANNOTATION_COLUMNS)


PROJECT_PROTEINS_SQL = f"""
SELECT sample, protein_entry, protein_accession, protein_description FROM ({quantification.PROTEINS_UNFILTERED_SQL})"""


def requantify(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each protein's summary statistics from the passing observations."""
    return proteins.summarize_filtered_ratios(read_pooled_observations(spark, folder))


REQUANTIFY_SQL = inputs.FILTERED_RATIOS_SQL


def annotate_proteins(spark: SparkSession, folder: str) -> DataFrame:
    """Add the accession and description to each requantified protein."""
    annotated_df = proteins.add_annotations(
        requantify(spark, folder), read_table(spark, folder, "merged_peptides")
    )
    return annotated_df.select(*proteins.PROTEIN_COLUMNS)


ANNOTATE_PROTEINS_SQL = quantification.PROTEINS_FILTERED_SQL
