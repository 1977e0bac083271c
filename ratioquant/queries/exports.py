"""Queries over raw export files and the merged sample files delivered by labs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratioquant.operators.observations import combine, is_fragment
from ratioquant.operators.proteins import PROTEIN_COLUMNS
from ratioquant.plans import ingest
from ratioquant.plans.delivery import DELIVERY_RATIO_COLUMNS, deliver_exports
from ratioquant.plans.preprocess import preprocess_exports
from ratioquant.plans.quantify import filter_merged_files, quantify_exports
from ratioquant.queries.inputs import (
    CLEAN_FRAGMENTS_SQL,
    CLEAN_PEPTIDES_SQL,
    EXPORT_NAMING,
    annotated_sql,
    paired_sql,
    scored_sql,
    filtered_summary_sql,
)
from ratioquant.schema import (
    ANNOTATION_COLUMNS,
    EXPORT_HEADERS,
    FRAGMENT,
    NUMERIC_COLUMNS,
    PEPTIDE,
    PROTEIN_GROUP_KEYS,
    REQUIRED_COLUMNS,
)
from ratioquant.session import get_output_dir
from ratioquant.sources import exports
from ratioquant.sources.tables import read_table


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files")


def discover_exports(spark: SparkSession, folder: str) -> DataFrame:
    """List a project's export files with their sample, kind and replicate number."""
    export_files = exports.assign_replicate_numbers(
        exports.find_exports(_files(spark, folder), EXPORT_NAMING)
    )
    return export_files.select(
        "file_path", "sample", "kind", "injection", "replicate", "size_bytes"
    )


NAMED_EXPORTS_SQL = r"""
SELECT *, row_number() OVER (PARTITION BY sample, kind ORDER BY file_path) AS replicate FROM (
    SELECT *, unnest(regexp_extract(file_path, '^EXP_([^/]+)_replicate([0-9]+)_IA_final_(peptide|fragment)\.csv$',
        ['sample', 'injection', 'kind']))
    FROM export_files)
WHERE sample <> ''"""

DISCOVER_EXPORTS_SQL = f"SELECT file_path, sample, kind, injection, replicate, size_bytes FROM ({NAMED_EXPORTS_SQL})"


def sample_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Count the export files per sample and check for the expected three of each kind."""
    return exports.build_export_inventory(
        exports.find_exports(_files(spark, folder), EXPORT_NAMING),
        EXPORT_NAMING.expected_replicates,
    )


SAMPLE_INVENTORY_SQL = f"""
SELECT sample, count(*) FILTER (kind = 'peptide') AS peptide_files,
    count(*) FILTER (kind = 'fragment') AS fragment_files,
    count(*) FILTER (kinds = 1) AS unmatched_files, sum(size_bytes)::BIGINT AS total_bytes,
    CASE WHEN peptide_files = 0 THEN 'no_peptide' WHEN fragment_files = 0 THEN 'no_fragment'
        WHEN peptide_files < 3 OR fragment_files < 3 THEN 'short'
        WHEN peptide_files > 3 OR fragment_files > 3 THEN 'extra' ELSE 'complete' END AS status
FROM (SELECT *, count(*) OVER (PARTITION BY sample, injection) AS kinds FROM ({NAMED_EXPORTS_SQL}))
GROUP BY sample"""


def validate_export_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Report the missing required columns and the extra columns of each export file."""
    return ingest.validate_headers(
        _files(spark, folder), get_output_dir(spark), EXPORT_NAMING
    )


def _split_csv_line_sql(line: str) -> str:
    return f"""list_transform(regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


_REQUIRED_HEADERS = {
    kind: [EXPORT_HEADERS[name] for name in names]
    for kind, names in REQUIRED_COLUMNS.items()
}

CHECKED_EXPORTS_SQL = f"""
WITH decoded AS MATERIALIZED (
    SELECT *, regexp_split_to_array(coalesce(array_to_string(list_transform(
        regexp_extract_all(hex(file_bytes), '..'), lambda h: chr(('0x' || h)::INT)), ''), ''), '\\r?\\n') AS lines
    FROM ({NAMED_EXPORTS_SQL})),
headed AS (
    SELECT *, {_split_csv_line_sql("lines[1]")} AS header,
        CASE kind WHEN 'peptide' THEN {_REQUIRED_HEADERS[PEPTIDE]} ELSE {_REQUIRED_HEADERS[FRAGMENT]} END AS required
    FROM decoded)
SELECT file_path, sample, kind, replicate, lines, header,
    list_sort(list_filter(required, lambda n: NOT list_contains(header, n))) AS missing_columns,
    list_sort(list_distinct(list_filter(header, lambda n: n <> '' AND NOT list_contains(required, n))))
        AS other_columns,
    CASE WHEN octet_length(file_bytes) = 0 THEN 'empty'
        WHEN len(missing_columns) > 0 THEN 'missing_columns' ELSE 'ok' END AS status
FROM headed"""

VALIDATE_EXPORT_HEADERS_SQL = f"""
SELECT file_path, sample, kind, status, missing_columns, other_columns FROM ({CHECKED_EXPORTS_SQL})"""


def quarantine_export_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return malformed export records with their location, rejection reason and raw text."""
    return ingest.quarantine_records(
        _files(spark, folder), get_output_dir(spark), EXPORT_NAMING
    )


def _cell_sql(column: str) -> str:
    return f"cells[list_position(header, '{EXPORT_HEADERS[column]}')]"


def _numeric_cells_sql(kind: str) -> str:
    return ", ".join(
        _cell_sql(column)
        for column in REQUIRED_COLUMNS[kind]
        if column in NUMERIC_COLUMNS
    )


EXPORT_RECORDS_SQL = f"""
WITH bodies AS (
    SELECT *, list_filter(lines[2:], lambda l: l <> '') AS body FROM ({CHECKED_EXPORTS_SQL}) WHERE status = 'ok'),
numbered AS (
    SELECT file_path, sample, kind, replicate, header, unnest(body) AS raw_text,
        generate_subscripts(body, 1) AS record_no
    FROM bodies),
split AS MATERIALIZED (
    SELECT *, list_transform({_split_csv_line_sql("raw_text")},
        lambda v: CASE WHEN v NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null') THEN v END) AS cells
    FROM numbered)
SELECT *, CASE
    WHEN len(cells) <> len(header) OR len(regexp_extract_all(raw_text, '"')) & 1 = 1 THEN 'field_count'
    WHEN len(list_filter(CASE kind WHEN 'peptide' THEN [{_numeric_cells_sql(PEPTIDE)}] ELSE [{_numeric_cells_sql(FRAGMENT)}] END,
        lambda v: NOT regexp_full_match(v, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'))) > 0
    THEN 'bad_number' END AS reason
FROM split"""

QUARANTINE_EXPORT_RECORDS_SQL = f"""
SELECT file_path, record_no, reason, raw_text FROM ({EXPORT_RECORDS_SQL}) WHERE reason IS NOT NULL"""


def read_peptide_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all peptide exports into one typed DataFrame, preserving their extra columns."""
    return exports.flatten_extras(
        ingest.load_exports(
            _files(spark, folder), get_output_dir(spark), EXPORT_NAMING, PEPTIDE
        )
    )


def _typed_cells_sql(kind: str) -> str:
    return ", ".join(
        f"TRY_CAST({_cell_sql(column)} AS {'DOUBLE' if column in NUMERIC_COLUMNS else 'VARCHAR'}) AS {column}"
        for column in exports.KNOWN_COLUMNS[kind]
    )


_KNOWN_PEPTIDE_HEADERS = tuple(
    EXPORT_HEADERS[name] for name in exports.KNOWN_COLUMNS[PEPTIDE]
)

READ_PEPTIDE_EXPORTS_SQL = f"""
SELECT file_path, record_no, sample, replicate, {_typed_cells_sql(PEPTIDE)},
    list_sort(list_distinct(list_transform(
        list_filter(header, lambda n: n NOT IN {_KNOWN_PEPTIDE_HEADERS}),
        lambda n: n || '=' || cells[list_position(header, n)]))) AS extra_fields
FROM ({EXPORT_RECORDS_SQL}) WHERE kind = 'peptide' AND reason IS NULL"""


def read_fragment_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all fragment exports into one typed DataFrame with the 14 required columns."""
    return ingest.load_exports(
        _files(spark, folder), get_output_dir(spark), EXPORT_NAMING, FRAGMENT
    )


READ_FRAGMENT_EXPORTS_SQL = f"""
SELECT file_path, record_no, sample, replicate, {_typed_cells_sql(FRAGMENT)}
FROM ({EXPORT_RECORDS_SQL}) WHERE kind = 'fragment' AND reason IS NULL"""


def preprocess_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocess export files into clean peptide ratios and fragment pair ratios, merged per sample."""
    merged = combine(
        *preprocess_exports(_files(spark, folder), get_output_dir(spark), EXPORT_NAMING)
    )
    return merged.select(
        "sample",
        "obs_type",
        "replicate",
        F.coalesce("source_row", "source_row_heavy").alias("record_no"),
        F.coalesce("source_row_light", F.lit(0)).alias("record_no_light"),
        "protein_entry",
        *ANNOTATION_COLUMNS,
        F.when(is_fragment(), F.col("fragment_str")).alias("fragment_str"),
        "ratio",
    )


COMPLETE_SAMPLES_SQL = f"""
SELECT sample FROM ({CHECKED_EXPORTS_SQL}) WHERE status = 'ok' GROUP BY sample HAVING count(DISTINCT kind) = 2"""

PREPROCESS_EXPORT_FOLDER_SQL = f"""
WITH complete AS ({COMPLETE_SAMPLES_SQL}),
peptide_hits AS (FROM ({READ_PEPTIDE_EXPORTS_SQL}) JOIN complete USING (sample)),
fragment_hits AS (SELECT *, record_no AS source_row FROM ({READ_FRAGMENT_EXPORTS_SQL}) JOIN complete USING (sample))
SELECT sample, 'P' AS obs_type, replicate, record_no, 0::BIGINT AS record_no_light, protein_entry,
    protein_accession, protein_description, NULL::VARCHAR AS fragment_str, ratio
FROM ({CLEAN_PEPTIDES_SQL})
UNION ALL
SELECT sample, 'F', replicate, source_row_heavy, source_row_light, protein_entry, NULL, NULL, fragment_str, pair_ratio
FROM ({paired_sql(CLEAN_FRAGMENTS_SQL)}) WHERE match_ok"""


def quantify_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocess export files and remove outliers, returning one ratio per sample and protein."""
    reports = quantify_exports(
        _files(spark, folder), get_output_dir(spark), EXPORT_NAMING
    )
    return reports.proteins_filtered.select(*PROTEIN_COLUMNS)


QUANTIFY_EXPORT_FOLDER_SQL = f"""
WITH merged AS MATERIALIZED ({PREPROCESS_EXPORT_FOLDER_SQL})
{annotated_sql(filtered_summary_sql("FROM merged"), "FROM merged WHERE obs_type = 'P'", "replicate, record_no")}"""


def deliver_sample_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on export files, write six CSV files per sample to a flat directory and summarize each."""
    return deliver_exports(_files(spark, folder), get_output_dir(spark), EXPORT_NAMING)


DELIVER_SAMPLE_FILES_SQL = f"""
WITH merged AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY sample ORDER BY obs_type DESC, replicate, record_no, record_no_light)
        AS place
    FROM ({PREPROCESS_EXPORT_FOLDER_SQL})),
scored AS MATERIALIZED ({scored_sql("FROM merged")}),
lines AS (
    SELECT if(obs_type = 'P', 'peptide', 'fragment') || 'MergedAndPreprocessed' AS report,
        sample, protein_entry, place, ratio FROM merged
    UNION ALL SELECT 'unfiltered', sample, protein_entry, place, ratio FROM scored
    UNION ALL SELECT 'filtered', sample, protein_entry, place, ratio FROM scored WHERE passed = 1
    UNION ALL SELECT 'unfiltered_protein', sample, protein_entry, min(place), median(ratio) FROM scored
        WHERE num_obs >= 2 GROUP BY sample, protein_entry
    UNION ALL SELECT 'filtered_protein', sample, protein_entry, min(place), median(ratio) FILTER (passed = 1)
        FROM scored GROUP BY sample, protein_entry HAVING max(passed) = 1)
SELECT sample || '_' || report || '.csv' AS file_name, sample, report, count(place) AS records,
    count(DISTINCT protein_entry) AS proteins, first(protein_entry ORDER BY place) AS first_entry,
    last(protein_entry ORDER BY place) AS last_entry, coalesce(sum(ratio), 0) AS ratio_sum
FROM (SELECT sample, unnest({list(DELIVERY_RATIO_COLUMNS)}) AS report FROM ({COMPLETE_SAMPLES_SQL}))
LEFT JOIN lines USING (sample, report) GROUP BY sample, report"""


def filter_merged_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Run outlier removal on flat merged files and return each protein's ratio before and after filtering."""
    reports = filter_merged_files(
        read_table(spark, folder, "merged_files"), get_output_dir(spark)
    )
    before_cols = (
        F.col(name).alias(f"{name}_before") for name in ("median", "num_obs")
    )
    unfiltered = reports.proteins_unfiltered.select(*PROTEIN_GROUP_KEYS, *before_cols)
    return reports.proteins_filtered.select(*PROTEIN_COLUMNS).join(
        unfiltered, list(PROTEIN_GROUP_KEYS)
    )
