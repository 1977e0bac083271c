"""Check named queries against their reference SQL and known answers on facility, edge-case and empty tables."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from functools import partial

import pyarrow.parquet as pq
import pytest

from ratioquant.queries import steps
from ratioquant.queries.catalog import discover_queries, get_query_sql
from ratioquant.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from tests.awkward import write_edge_case_tables
from tests.builders import settings, table
from tests.comparison import assert_same_rows, run_sql
from tests.known_answers import CASES

QUERIES = discover_queries()
END_TO_END_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ != steps.__name__
]

REPRESENTATIVE_QUERIES = [
    "preprocess_export_folder",
    "filter_merged_samples",
    "coeluting_precursors",
    "build_spectral_library",
    "peptide_level_ratios",
    "normalized_protein_ratios",
    "decoy_q_values",
    "mass_error_since_calibration",
    "stream_mass_error_windows",
]

# Together, these queries cover every code path that splits a skewed group or avoids a broadcast.
SKEW_SENSITIVE_QUERIES = [
    *REPRESENTATIVE_QUERIES,
    "deliver_sample_files",
    "absolute_protein_abundance",
    "proteins_unfiltered",
    "validate_loaded_hits",
    "match_type_crosstab",
    "ratio_spread_by_intensity",
    "recover_unpaired_fragments",
    "fragment_evidence_gain",
    "replicate_agreement",
    "sequence_coverage",
    "interference_prone_fragments",
]

EMPTY_INPUT_ROW_COUNTS = {
    "ppm_limit_sweep": 9,
    "fence_parameter_sweep": 12,
    "peptide_filter_rollup": 1,
    "approx_distinct_identifications": 1,
}


def mark_exhaustive_except(names: Iterable[str], always_run: Iterable[str]) -> list:
    return [
        pytest.param(name, marks=() if name in always_run else pytest.mark.exhaustive)
        for name in names
    ]


@pytest.fixture(scope="module")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(spark, tmp_path_factory.mktemp("awkward"), 1600)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(spark, tmp_path_factory.mktemp("empty"), 0)


def checked_rows(spark, folder: str, name: str) -> int:
    result = QUERIES[name](spark, folder).toArrow()
    if sql := get_query_sql(QUERIES[name]):
        assert_same_rows(result, run_sql(sql, folder))
    return result.num_rows


@pytest.fixture(scope="module")
def sweep() -> Iterator[Callable]:
    """Run all selected cases of a test concurrently on its first call, since small queries leave most cores idle."""
    futures = {}

    def get_result(
        request: pytest.FixtureRequest, run_case: Callable[[str], object]
    ) -> object:
        if request.node not in futures:
            for item in request.session.items:
                if item.function is request.function:
                    futures[item] = executor.submit(
                        run_case, item.callspec.params["name"]
                    )
            wait(futures.values())
        return futures[request.node].result()

    executor = ThreadPoolExecutor(5)
    yield get_result
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_known_answers(request, spark, sweep, tmp_path, name):
    def run_case(name: str) -> list[tuple]:
        (tmp_path / name).mkdir()
        for table_name, rows in CASES[name].tables.items():
            pq.write_table(
                table(spark, table_name, rows).toArrow(),
                tmp_path / name / f"{table_name}.parquet",
            )
        result_df = QUERIES[name](spark, str(tmp_path / name))
        return list(map(tuple, result_df.select(CASES[name].columns.split()).collect()))

    actual = sweep(request, run_case)
    assert len(actual) == len(CASES[name].rows)
    for row in CASES[name].rows:
        assert tuple(map(pytest.approx, row)) in actual


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_query_sql(query)]
)
def test_on_facility_tables(request, spark, sweep, medium_tables, name):
    assert sweep(request, partial(checked_rows, spark, medium_tables)) > 0


@pytest.mark.parametrize(
    "name", mark_exhaustive_except(END_TO_END_QUERIES, REPRESENTATIVE_QUERIES)
)
def test_on_edge_case_tables(request, spark, sweep, awkward_tables, name):
    assert sweep(request, partial(checked_rows, spark, awkward_tables)) > 0


@pytest.mark.parametrize(
    "name",
    mark_exhaustive_except(
        END_TO_END_QUERIES, [*REPRESENTATIVE_QUERIES, *EMPTY_INPUT_ROW_COUNTS]
    ),
)
def test_on_empty_tables(request, spark, sweep, empty_tables, name):
    assert sweep(
        request, partial(checked_rows, spark, empty_tables)
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "name", mark_exhaustive_except(SKEW_SENSITIVE_QUERIES, REPRESENTATIVE_QUERIES)
)
def test_with_skewed_groups_and_no_broadcasts(
    request, spark, sweep, awkward_tables, name
):
    with settings(spark, {MAX_GROUP_ROWS: 20, MAX_BROADCAST_ROWS: 3}):
        assert sweep(request, partial(checked_rows, spark, awkward_tables)) > 0
