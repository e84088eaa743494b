"""Read and write CSV files with a header row. Column names and numeric types are inferred from the files."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.functions.literals import quoted
from veilframe.functions.text import NUMBER_PATTERN, matches, parse_number

# Embedded quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_NON_FINITE = r"(?i:[-+]?(?:inf|infinity|nan))"
_SHORT_INTEGER = r"-?[0-9]{1,18}"  # Always fits in 64 bits.
# Candidate column types, from narrowest to widest.
_TYPES = ("bigint", "decimal(38,0)", "double", "string")
_HAS_OPEN_QUOTE = """(length(value) - length(replace(value, '"'))) % 2 = 1"""
_SAMPLE_LINES = 1000
_MAX_FIELDS = 20_480  # Spark's maxColumns.


class CsvTable(NamedTuple):
    """The result of a CSV read: the typed DataFrame (``rows``) and its row count (``records``)."""

    rows: DataFrame
    records: int

    @property
    def number_columns(self) -> list[str]:
        """The names of the columns inferred as numeric, including all-null columns."""
        return [name for name, data_type in self.rows.dtypes if data_type != "string"]


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files with headers to a new folder. Strings round-trip unchanged through :func:`read_csv`."""
    df.write.options(**_CSV_OPTIONS, quoteAll=True).csv(folder)


def _infer_narrowest_type(cell: Column) -> Column:
    """Return the index of the narrowest type in ``_TYPES`` that fits the value. Common cases are checked first."""
    return (
        F.when(cell.isNull() | matches(cell, f"{_SHORT_INTEGER}|{_NON_FINITE}"), 0)
        .when(~matches(cell, NUMBER_PATTERN), 3)
        .when(parse_number(cell, _TYPES[0]).isNotNull(), 0)
        .when(parse_number(cell, _TYPES[1]).isNotNull(), 1)
        .otherwise(2)
    )


def _is_from_csv_safe(line: Column) -> Column:
    """Check whether ``from_csv`` is guaranteed to parse the line the same way as the CSV file reader.

    ``from_csv`` keeps blank lines, stops at U+FFFF, and fails on too many separators inside a quoted field.
    """
    return (
        ~matches(line, r"[\x00-\x20]*")
        & ~line.contains("\uffff")
        & (F.octet_length(line) < _MAX_FIELDS)
    )


def _profile_lines(
    lines: DataFrame, header: list[str], separator: str
) -> tuple[bool, list[int] | None]:
    """Detect unbalanced quotes and collect stats (record count and each column's narrowest type) in a single pass.

    The stats are None unless every file consists of ``header`` followed by one complete record per line.
    """
    fields = [f"field_{position}" for position in range(len(header))]
    schema = ", ".join(f"{field} string" for field in [*fields, "malformed"])
    options = _CSV_OPTIONS | {
        "sep": separator,
        "columnNameOfCorruptRecord": "malformed",
    }
    record = F.from_csv(
        F.when(_is_from_csv_safe(F.col("value")), F.col("value")), schema, options
    )
    parsed = (
        lines.select("_metadata.file_path", "value")
        .withColumns({"line": F.monotonically_increasing_id(), "record": record})
        .select("*", "record.*")
        # Checking the first field short-circuits for nearly every line, which avoids building an array.
        .withColumn(
            "is_header",
            (F.col(fields[0]) == header[0]) & (F.array(*fields) == F.lit(header)),
        )
    )
    cells = {
        field: F.when(~F.col("is_header"), F.nullif(field, F.lit("")))
        for field in fields
    }
    file_stats = parsed.groupBy("file_path").agg(
        F.expr(f"bool_or({_HAS_OPEN_QUOTE}) AS has_open_quote"),
        F.expr("min_by(is_header, line) AND count_if(is_header) = 1 AS is_headed"),
        F.expr("bool_and(record IS NOT NULL AND malformed IS NULL) AS is_parsed"),
        F.expr("count(*) - 1 AS records"),
        *(
            F.max(_infer_narrowest_type(cell)).alias(field)
            for field, cell in cells.items()
        ),
    )
    has_open_quote, is_simple_csv, *stats = file_stats.agg(
        F.bool_or("has_open_quote"),
        F.expr("bool_and(is_headed AND is_parsed AND NOT has_open_quote)"),
        F.sum("records"),
        *map(F.max, fields),
    ).first()
    return has_open_quote, stats if is_simple_csv else None


def read_csv(
    spark: SparkSession, path: str, pattern: str = "*.csv", separator: str = ","
) -> CsvTable:
    """Read a CSV file, or all files in a folder that match ``pattern``. If none match, the result has no columns.

    Types are inferred from all values, and integers of up to 38 digits keep full precision. Empty fields become null,
    as do non-finite values in numeric columns. A mismatched header or a record with the wrong number of fields fails
    the read; use :mod:`veilframe.sources.csv_lines` to flag malformed records instead.

    Files are split across tasks unless there is a multiline quoted field, in which case each file is read by one task.
    Multiline detection and type inference share a single pass. A second pass, using Spark's CSV reader, is needed if
    the files have irregular lines or the first multiline field occurs after the sampled lines.
    """
    file_options = {"recursiveFileLookup": True, "pathGlobFilter": pattern}
    lines = spark.read.options(**file_options).text(path).filter("value != ''")
    open_quotes = [
        is_open for (is_open,) in lines.selectExpr(_HAS_OPEN_QUOTE).take(_SAMPLE_LINES)
    ]
    if not open_quotes:
        return CsvTable(lines.select(), 0)
    reader = spark.read.options(
        **file_options,
        **_CSV_OPTIONS,
        sep=separator,
        enforceSchema=False,
        mode="FAILFAST",
    )
    raw_df, stats = reader.csv(path, multiLine=any(open_quotes)), None
    if raw_df.columns and not any(open_quotes):
        has_open_quote, stats = _profile_lines(lines, raw_df.columns, separator)
        if has_open_quote:
            raw_df = reader.csv(path, multiLine=True)
    cells = [F.nullif(F.col(quoted(name)), F.lit("")) for name in raw_df.columns]
    row_count, *type_indices = (
        stats
        or raw_df.agg(
            F.count("*"), *(F.max(_infer_narrowest_type(cell)) for cell in cells)
        ).first()
    )
    types = [_TYPES[type_index or 0] for type_index in type_indices]
    # Adding 0 normalizes -0 to 0.
    typed_columns = [
        cell if data_type == "string" else parse_number(cell, data_type) + 0
        for cell, data_type in zip(cells, types)
    ]
    return CsvTable(raw_df.select(*typed_columns).toDF(*raw_df.columns), row_count)
