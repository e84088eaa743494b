"""Schemas and readers for the input tables, which are stored in one folder as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "census_people": (
        "row_id bigint, name string, dob string, ssn string, zip bigint, age bigint, sex string, education string, "
        "education_num int, marital_status string, occupation string, hours_per_week int, capital_gain int, "
        "target string"
    ),
    "census_lines": "line_id bigint, file_name string, line_no int, raw_line string",
    "labour_survey": (
        "rec_num bigint, survyear int, survmnth int, lfsstat int, prov int, age_12 int, gender int, educ int, "
        "noc_43 int, atothrs int, paidot int, unpaidot int, hrlyearn bigint"
    ),
    "ldp_reports": "report_id bigint, prov int, sent_at timestamp_ntz, bits array<int>",
    "secret_shares": "record_id bigint, pool_id bigint, operand string, x bigint, y bigint",
    "labelled_images": (
        "image_id bigint, dataset string, split string, channels int, height int, width int, "
        "pixels array<smallint>, label int"
    ),
    "teacher_models": "model_id bigint, dataset string, teacher_no int, weights array<float>, bias array<float>",
    "teacher_predictions": (
        "ensemble_id bigint, image_id bigint, teacher_no int, probs array<float>, scored_at timestamp_ntz"
    ),
    "saved_votes": "query_id bigint, labelling_id bigint, sigma double, votes array<int>",
    "privacy_ledger": (
        "charge_id bigint, subject_id bigint, charged_at timestamp_ntz, mechanism string, "
        "curve array<struct<rdp_order: double, rdp: double>>"
    ),
    "run_results": (
        "run_id bigint, study_id bigint, dataset string, method string, epochs int, nb_teachers int, "
        "target_eps double, train_rows bigint, batch_size int, lr double, sigma double, achieved_eps double, "
        "final_accuracy double, best_accuracy double, wall_time_s double, status string, finished_at timestamp_ntz"
    ),
    "run_files": (
        "file_id bigint, study_id bigint, method string, file_path string, written_at timestamp_ntz, body string"
    ),
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
}

STREAM_BYTES_PER_CORE = 64 * 2**20


def read_table(
    spark: SparkSession, tables_dir: str, name: str, *, stored_only: bool = False
) -> DataFrame:
    """Read a table from a Parquet file or folder using its declared schema.

    Declared columns missing from the files are read as null, or dropped if ``stored_only`` is set.
    """
    path = f"{tables_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return (
        df.drop(*set(df.columns) - set(spark.read.parquet(path).columns))
        if stored_only
        else df
    )


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, scaling the micro-batch size with the cluster's parallelism."""
    batch_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{tables_dir}/{{{name}.parquet}}")
