"""Turn raw documents into training tokens: language filtering, deduplication, decontamination and tokenization."""

from pyspark.sql import DataFrame, SparkSession

from veilframe.llm import jobs
from veilframe.runtime import resolve_output_folder

STAGES = [
    ("language_id", jobs.drop_unknown_languages),
    ("exact_dedup", jobs.drop_exact_copies),
    ("near_dedup", jobs.drop_near_copies),
    ("decontamination", jobs.drop_benchmark_leaks),
    ("sentence_pieces", jobs.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet to the new directory ``output`` (by default under ``spark.checkpoint.dir``), and the
    next stage reads it back. This truncates the lineage, so losing an executor only recomputes the current stage.
    """
    output_dir = resolve_output_folder(spark, output)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
