"""CSV serialization for files whose columns may differ between samples."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.functions.numeric import as_column
from ratioquant.schema import CSV_HEADERS
from ratioquant.sources.folders import Folder

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CHARS_REQUIRING_QUOTES = '",\r\n'

# Appended to an extra column's header when it collides with a fixed header.
_DUPLICATE_HEADER_SUFFIX = ".1"


@dataclass(frozen=True, eq=False)
class Sheet:
    """Rows in output order, with ``headers`` mapping each output column to its CSV header.

    With ``has_extras``, one field per entry in a sample's ``extra_headers`` is appended to its records,
    populated from the ``extras`` map. The rows must then include both columns and ``file_line``.
    """

    rows: DataFrame
    headers: Mapping[str, str]
    has_extras: bool = False

    @property
    def header(self) -> Column:
        """The header line of a sample's files."""

        def disambiguate(name: Column) -> Column:
            return F.when(
                name.isin(*self.headers.values()),
                F.concat(name, F.lit(_DUPLICATE_HEADER_SUFFIX)),
            ).otherwise(name)

        return self._line([F.lit(self._fixed_header)], disambiguate)

    @property
    def record(self) -> Column:
        dtypes = dict(self.rows.dtypes)
        fields = [_format_csv_field(name, dtypes[name]) for name in self.headers]
        return self._line(fields, lambda name: F.try_element_at("extras", name))

    @property
    def headed_record(self) -> Column:
        """The CSV record, preceded by the header line for the first row of a file."""
        return F.concat(
            F.when(F.col("file_line") == 1, self.header).otherwise(""), self.record
        )

    def write(
        self, folder: Folder, key: Column, file_name_fn: Callable[[str], str] = str
    ) -> DataFrame:
        """Write consecutive rows with the same ``key`` to a file with a header, without a shuffle; list the files."""
        text, preamble = (
            (self.headed_record, "")
            if self.has_extras
            else (self.record, f"{self._fixed_header}\n")
        )
        return folder.write(
            self.rows.select(key.alias("key"), text.alias("text")),
            preamble,
            file_name_fn,
        )

    def write_with_excerpts(
        self,
        folder: Folder,
        key: Column,
        subset_folder: Folder,
        predicate: Column,
        file_name_fn: Callable[[str], str] = str,
    ) -> DataFrame:
        """Like ``write``, but also write rows matching ``predicate`` to ``subset_folder``, serializing each only once."""
        header = F.lit("")
        preamble = f"{self._fixed_header}\n"
        if self.has_extras:
            header = F.when(F.col("file_line") == 1, self.header).otherwise("")
            preamble = ""
        lines_df = self.rows.select(key, header, self.record, predicate).toDF(
            "key", "header", "text", "chosen"
        )
        return folder.write_with_excerpts(
            lines_df, subset_folder, preamble, file_name_fn
        )

    @property
    def _fixed_header(self) -> str:
        def quote_header(name: str) -> str:
            return (
                name
                if set(name).isdisjoint(_CHARS_REQUIRING_QUOTES)
                else '"' + name.replace('"', '""') + '"'
            )

        return ",".join(map(quote_header, self.headers.values()))

    def _line(
        self, fields: list[Column], extra_field_fn: Callable[[Column], Column]
    ) -> Column:
        if self.has_extras:
            fields = [
                *fields,
                F.transform(
                    "extra_headers", lambda name: _quote_if_needed(extra_field_fn(name))
                ),
            ]
        return F.concat(F.concat_ws(",", *fields), _line_feed())


def get_export_headers(*columns: str) -> dict[str, str]:
    """Map column names to the CSV headers used by the lab."""
    return {column: CSV_HEADERS.get(column, column) for column in columns}


def to_output_column(name: str) -> Column:
    """Return the column as it appears in CSV output, with ``match_ok`` rendered as Yes/No."""
    value = as_column(name)
    return F.when(value, "Yes").when(~value, "No") if name == "match_ok" else value


def _line_feed() -> Column:
    """Return a newline via a lambda, so codegen cannot fuse a whole record into a method too large to JIT-compile."""
    return F.transform(F.array(F.lit("\n")), lambda x: x)[0]


def _format_csv_field(name: str, dtype: str) -> Column:
    value = to_output_column(name)
    if dtype == "timestamp":
        value = F.date_format(value, TIMESTAMP_FORMAT)
    skip_quoting = dtype in ("int", "bigint", "double", "boolean", "timestamp")
    return (
        F.coalesce(value.cast("string"), F.lit(""))
        if skip_quoting
        else _quote_if_needed(value.cast("string"))
    )


def _quote_if_needed(text: Column) -> Column:
    has_quote, has_comma, has_cr, has_lf = map(text.contains, _CHARS_REQUIRING_QUOTES)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(text.isNull(), "")
        .when(has_quote | has_comma | has_cr | has_lf, quoted)
        .otherwise(text)
    )
