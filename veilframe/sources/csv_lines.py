"""Parse raw CSV lines into typed records, with an error status for each malformed line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from veilframe.functions.text import matches, parse_number

# A quoted field (embedded quotes doubled) or an unquoted one. Possessive quantifiers avoid backtracking on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def parse_csv_lines(
    lines: DataFrame, text_column: str, schema: str, header: str
) -> DataFrame:
    """Parse each data line, adding the ``schema`` columns (strings, integers and doubles) and a ``status``.

    The status is ``bad_shape`` for malformed quoting or a wrong field count, ``bad_number`` for an unparseable or
    out-of-range number, and ``ok`` otherwise. Values are populated only for ``ok`` lines; empty fields are null.
    Null lines, empty lines and all occurrences of ``header`` are skipped.
    """
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    numeric_columns = [
        name for name, data_type in types.items() if data_type != "string"
    ]
    line = F.col(text_column)
    # Parse fields as strings first, because the CSV reader's own number parsing is lenient.
    string_schema = StructType(
        [StructField(name, StringType()) for name in types]
    ).toDDL()
    is_well_formed = matches(line, f"{_FIELD}(?:,{_FIELD}){{{len(types) - 1}}}")
    cells = {name: F.col("_cells")[name] for name in types}
    parse_failures = F.array(
        F.lit(False),
        *[cells[name].isNotNull() & F.col(name).isNull() for name in numeric_columns],
    )
    status = (
        F.when(F.col("_cells").isNull(), "bad_shape")
        .when(F.array_max(parse_failures), "bad_number")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    return (
        lines.filter(~line.isin("", header))
        .withColumn(
            "_cells",
            F.when(is_well_formed, F.from_csv(line, string_schema, {"escape": '"'})),
        )
        .withColumns(
            {
                name: (
                    parse_number(cells[name], types[name])
                    if name in numeric_columns
                    else cells[name]
                )
                for name in types
            }
        )
        .withColumn("status", status)
        .select(
            *lines.columns,
            "status",
            *[F.when(is_ok, F.col(name)).alias(name) for name in types],
        )
    )
