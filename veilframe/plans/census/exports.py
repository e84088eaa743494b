"""Anonymity audits that run directly on CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.functions.coarsen import zero_digits
from veilframe.functions.literals import quoted
from veilframe.operators import anonymity
from veilframe.plans.census.layout import SENSITIVE
from veilframe.plans.census.preparation import EXPORT_HEADER, EXPORT_SCHEMA
from veilframe.runtime import resolve_output_folder
from veilframe.sources.csv_files import read_csv
from veilframe.sources.csv_lines import parse_csv_lines
from veilframe.sources.store import publish
from veilframe.validation import require_columns


def census_file_audit(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    pattern: str = "*.csv",
    line_end: str | None = None,
    qis: tuple[str, ...] = ("education", "marital_status"),
    sensitive: str = SENSITIVE,
    ks: tuple[int, ...] = (3, 7),
) -> DataFrame:
    """Report anonymity metrics for each census CSV export individually and for all exports combined.

    ``tables`` is a single file, or a folder searched recursively for files matching ``pattern``. ``line_end`` overrides
    the default line separators. Malformed records are counted as ``rejected`` and excluded from equivalence classes.
    Writes ``file_audit``, with one row per file that has records and an overall row with a null ``file_name``.
    """
    raw_df = spark.read.text(
        tables, lineSep=line_end, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    lines_df = raw_df.select(F.col("_metadata.file_path").alias("file_name"), "value")
    parsed_df = parse_csv_lines(lines_df, "value", EXPORT_SCHEMA, EXPORT_HEADER)
    require_columns(parsed_df, [*qis, sensitive])
    is_valid = F.expr("status = 'ok' AS accepted")
    agg_exprs = (
        F.count("*").alias("n"),
        F.min(sensitive).alias("low"),
        F.max(sensitive).alias("high"),
    )
    classes_df = (
        parsed_df.groupBy("file_name", is_valid, *qis)
        .agg(*agg_exprs)
        .withColumn("file_name", F.expr("explode(array(file_name, NULL))"))
        .groupBy("file_name", "accepted", *qis)
        .agg(F.expr("sum(n) AS n"), F.expr("min(low) = max(high) AS homogeneous"))
        .drop(*qis)
    )
    # Add a zero-count rejected class so that the overall row exists even when there are no records.
    report_df = (
        classes_df.union(spark.sql("SELECT NULL, false, 0, false"))
        .groupBy("file_name")
        .agg(
            F.expr("sum(n) AS records"),
            F.expr("sum(if(accepted, 0, n)) AS rejected"),
            F.expr("count_if(accepted) AS classes"),
            F.expr("min(if(accepted, n, NULL)) AS k"),
            *(
                F.expr(f"sum(if(accepted AND n < {k:d}, n, 0)) AS rows_below_{k:d}")
                for k in ks
            ),
            F.expr("count_if(homogeneous) AS homogeneous_classes"),
        )
    )
    return publish(report_df, f"{resolve_output_folder(spark, output)}/file_audit")


def csv_table_audit(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    pattern: str = "*.csv",
    separator: str = ",",
    qis: tuple[str, ...] = (),
    digits: tuple[str, ...] = (),
    sensitive: str | None = None,
    ks: tuple[int, ...] = (3, 7),
) -> DataFrame:
    """Report the columns, k-anonymity and l-diversity of any CSV export with a header row.

    ``tables`` is a single file, or a folder whose files matching ``pattern`` are read as one table. ``qis`` defines the
    equivalence classes. A ``digits`` entry such as ``age=1`` first zeroes that many digits before the decimal point,
    truncating toward zero. Numbers are compared by value and strings by exact match. Omit ``qis`` and ``digits`` to
    inspect the columns.

    Writes ``table_audit``, a single row whose ``table_name`` is the file or folder name.
    """
    table = read_csv(spark, tables, pattern, separator)
    levels = {
        name: int(level)
        for name, _, level in (entry.rpartition("=") for entry in digits)
    }
    require_columns(table.rows, [*qis, *([] if sensitive is None else [sensitive])])
    if invalid_cols := sorted(
        name for name in levels if name not in qis or name not in table.number_columns
    ):
        raise ValueError(
            f"only quasi-identifiers that hold numbers can lose digits, which {invalid_cols} are not"
        )

    # Alias the input columns by position to avoid name collisions with the audit's own columns.
    qi_cols = {
        f"qi_{position}": (
            zero_digits(quoted(name), levels[name])
            if name in levels
            else F.col(quoted(name))
        )
        for position, name in enumerate(qis)
    }
    sensitive_col = F.lit(None) if sensitive is None else F.col(quoted(sensitive))
    generalized_df = table.rows.select(*qi_cols.values(), sensitive_col).toDF(
        *qi_cols, "secret"
    )
    metrics_df = anonymity.audit(
        generalized_df, {"chosen": list(qi_cols)}, "secret", ks
    ).drop("view")
    report_df = metrics_df.select(
        F.lit(tables.rstrip("/").rpartition("/")[2]).alias("table_name"),
        F.lit(table.records).cast("bigint").alias("records"),
        F.lit(table.rows.columns).cast("array<string>").alias("column_names"),
        F.lit(table.number_columns).cast("array<string>").alias("number_columns"),
        "*",
    )
    return publish(report_df, f"{resolve_output_folder(spark, output)}/table_audit")
