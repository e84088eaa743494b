"""Parsers for training run output files: summaries, metrics records and logs.

Each parser takes a DataFrame with one row per file, containing its ``file_path`` and its full text as ``body``. All
other columns are passed through.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.functions.text import NUMBER_PATTERN, parse_number

MISSING = "-"

# Maps each summary column to its type and its header aliases, in order of preference.
SUMMARY_COLUMNS = {
    "dataset": ("string", ["dataset"]),
    "epochs": ("int", ["epochs", "teacher_epochs"]),
    "nb_teachers": ("int", ["nb_teachers"]),
    "target_eps": ("double", ["target_eps", "epsilon_target"]),
    "sigma": ("double", ["sigma"]),
    "achieved_eps": ("double", ["achieved_eps", "epsilon_achieved"]),
    "final_accuracy": ("double", ["final_accuracy", "accuracy"]),
    "best_accuracy": ("double", ["best_accuracy", "accuracy"]),
    "wall_time_s": ("double", ["wall_time_s"]),
}

# Additional columns written by this library's own sweeps.
RUN_SETTINGS = {
    "method": ("string", ["method"]),
    "train_rows": ("bigint", ["train_images"]),
    "batch_size": ("int", ["batch_size"]),
    "lr": ("double", ["lr"]),
    "status": ("string", ["status"]),
}

METRICS_SCHEMA = (
    "dataset string, epochs int, nb_teachers int, noise_scale double, epsilon double, achieved_epsilon double, "
    "delta double, student_accuracy double, final_accuracy double"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches an epoch line in a training log; private runs append the budget spent so far. Only LF terminates a line.
_EPOCH_LINE = (
    rf"(?md)^ *Epoch ([0-9]+/[0-9]+ — loss: (?:nan|{NUMBER_PATTERN}) \| accuracy: {NUMBER_PATTERN}"
    rf"(?: \| ε = {NUMBER_PATTERN}, δ = {NUMBER_PATTERN})?)$"
)


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read each file under ``folder`` matching ``pattern`` into a row of ``file_path``, ``written_at`` and ``body``."""
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files.selectExpr(
        "path AS file_path", "modificationTime AS written_at", "string(content) AS body"
    )


def _passthrough_columns(files: DataFrame) -> list[str]:
    return [column for column in files.columns if column != "body"]


def _header_position(aliases: list[str]) -> Column:
    """Return the 1-based position of the first of ``aliases`` present in the header, or null if there is none."""
    position_exprs = ", ".join(
        f"nullif(array_position(_header, '{alias}'), 0)" for alias in aliases
    )
    return F.expr(f"int(coalesce({position_exprs}))")


def parse_summaries(
    files: DataFrame, column_specs: dict[str, tuple[str, list[str]]] = SUMMARY_COLUMNS
) -> DataFrame:
    """Parse tab-separated summaries into one row per non-empty data line. Columns may differ between files.

    ``outcome`` is ``malformed`` if a line's field count differs from its header's, otherwise ``ok`` or ``failed``
    based on its status. Missing, empty, ``-`` and unparseable values are null, as are all values of a malformed line.
    """
    columns = column_specs | {"status": RUN_SETTINGS["status"]}
    cells = {
        name: F.expr(f"if(_whole, get(_cells, {name} - 1), NULL)") for name in columns
    }
    typed_columns = [
        (
            F.when(~F.col(name).isin("", MISSING), F.col(name))
            if data_type == "string"
            else parse_number(F.col(name), data_type)
        )
        for name, (data_type, _) in column_specs.items()
    ]
    outcome = "CASE WHEN NOT _whole THEN 'malformed' WHEN status = 'OK' THEN 'ok' ELSE 'failed' END AS outcome"
    return (
        files.withColumn("_header", F.split(F.substring_index("body", "\n", 1), "\t"))
        .withColumns(
            {name: _header_position(aliases) for name, (_, aliases) in columns.items()}
        )
        .withColumn("_width", F.size("_header"))
        .select(
            *_passthrough_columns(files),
            *columns,
            "_width",
            F.posexplode(F.split("body", "\n")).alias("_index", "line"),
        )
        .filter("_index > 0 AND line != ''")
        .withColumn("_cells", F.split("line", "\t"))
        .withColumn("_whole", F.expr("size(_cells) = _width"))
        .withColumns(cells)
        .select(
            *_passthrough_columns(files),
            F.expr("_index + 1 AS line_no"),
            "line",
            F.expr(outcome),
            *[value.alias(name) for name, value in zip(column_specs, typed_columns)],
        )
    )


def parse_metrics(files: DataFrame) -> DataFrame:
    """Parse each metrics file into one row, normalizing field names that differ across the three training methods.

    A file is ``readable`` if it contains exactly one complete JSON object. Otherwise all of its metrics are null.
    """
    # from_json stops after the first value and ignores trailing content. Wrap the body as the first element of a
    # two-element array so that it is accepted only if it is exactly one object.
    elements = F.from_json(
        F.concat(F.lit("["), "body", F.lit(",{}]")),
        "array<struct<unused: string>>",
        _STRICT_JSON,
    )
    return (
        files.withColumn("elements", elements)
        .withColumn(
            "readable", F.expr("get(elements, 0) IS NOT NULL AND size(elements) = 2")
        )
        .withColumn(
            "record",
            F.when(
                F.col("readable"), F.from_json("body", METRICS_SCHEMA, _STRICT_JSON)
            ),
        )
        .selectExpr(
            *_passthrough_columns(files),
            "readable",
            "record.dataset",
            "record.epochs",
            "record.nb_teachers",
            "record.noise_scale AS sigma",
            "coalesce(record.epsilon, record.achieved_epsilon) AS epsilon",
            "record.delta",
            "coalesce(record.student_accuracy, record.final_accuracy) AS accuracy",
        )
    )


def parse_logs(files: DataFrame) -> DataFrame:
    """Parse each epoch line into a row indexed by ``entry``: ``epoch``, ``planned_epochs``, loss, accuracy and epsilon."""
    # Example tokens after splitting: 3 10 — loss: 0.8690 | accuracy: 0.4520 | ε = 4.38 δ = 1e-05
    epoch_lines = F.regexp_extract_all("body", F.lit(_EPOCH_LINE), 1)
    return (
        files.select(
            *_passthrough_columns(files),
            F.posexplode(epoch_lines).alias("entry", "line"),
        )
        .withColumn("words", F.split("line", "[ /]"))
        .selectExpr(
            *_passthrough_columns(files),
            "entry",
            "try_cast(words[0] AS int) AS epoch",
            "try_cast(words[1] AS int) AS planned_epochs",
            "double(nullif(words[4], 'nan')) AS loss",
            "double(words[7]) AS accuracy",
            "double(replace(get(words, 11), ',')) AS epsilon",
        )
    )
