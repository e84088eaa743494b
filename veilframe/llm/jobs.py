"""Ready-to-run corpus jobs over a directory of tables, and the stages of the data preparation pipeline.

A job ``job(spark, tables)`` applies one operator to an entire table and returns results for every row. Long outputs are
replaced by SHA-256 digests so that runs or tokenizers can be compared cheaply; call the operators for the full values.

A stage ``stage(spark, docs, tables)`` processes the output of the previous stage. A filtering stage returns the
retained rows with all their columns, regardless of column names. Empty input produces empty output. Rows with a null id
cannot be compared, so they pass through the deduplication and decontamination stages unchecked.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.functions.literals import array_sql
from veilframe.llm.corpus import exclude_documents
from veilframe.llm.decontamination import find_overlaps
from veilframe.llm.exact_dedup import find_exact_duplicates
from veilframe.llm.language_id import identify_languages, train_language_model
from veilframe.llm.minhash import MinHashScheme
from veilframe.llm.near_dedup import find_near_duplicates
from veilframe.llm.passage_dedup import remove_repeated_passages
from veilframe.llm.personal_data import (
    KINDS,
    find_personal_data,
    label_by_patterns,
    train_tagger,
)
from veilframe.llm.ranked_search import search
from veilframe.llm.sentence_pieces import PieceModel, encode
from veilframe.llm.suffix_dedup import remove_duplicate_substrings
from veilframe.llm.suffix_tree import score_texts
from veilframe.llm.token_counts import count_tokens
from veilframe.llm.url_filter import Rule, is_junk_page, classify_urls
from veilframe.llm.whitening import (
    fit_whitening,
    identity_error,
    select_valid_vectors,
    whiten,
)
from veilframe.runtime import checkpoint, repartition_if_underpartitioned

# Crawl policy rules: verdict, host and path prefix.
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def load_sql_statement(name: str) -> str:
    """Load the DuckDB statement ``<name>.sql`` from this package. It expects a view named after each input table."""
    return (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def _read_table(spark: SparkSession, tables: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _resolve_tokenizer_path(name: str) -> str:
    """Resolve a relative path against ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def _is_held_out(num_buckets: int = 4) -> Column:
    """Flag a deterministic holdout set of documents, excluded from training so it can be used for evaluation."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_buckets
    ).eqNullSafe(2)


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Detect personal data (PII) in each document so that it can be masked before training.

    The per-kind counts and ``base_sha256`` cover pattern matches only. ``spans`` also includes the ``n_added`` spans
    found only by the tagger, which is trained on pattern matches from a sample of the corpus.
    """
    docs = _read_table(spark, tables)
    pii_df = find_personal_data(docs, train_tagger(label_by_patterns(docs)))
    return pii_df.withColumn(
        "base", F.expr("filter(spans, span -> span.by_pattern)")
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in KINDS
        ),
        F.sha2(_format_spans(F.col("base")), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        F.expr("bigint(size(spans) - size(base)) AS n_added"),
    )


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language with a model trained on the labeled documents that are not ``held_out``."""
    docs = _read_table(spark, tables)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~_is_held_out()))
    )
    return predictions_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def token_counts(
    spark: SparkSession,
    tables: str,
    *,
    tokenizer: str = "byte_bpe_50k.json",
    context_tokens: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context window."""
    counts_df = count_tokens(
        _read_table(spark, tables), _resolve_tokenizer_path(tokenizer)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > context_tokens)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 50-word passages that are near-duplicates of an earlier passage, and report their sources.

    ``has_repeat`` flags both the documents a passage was removed from and those containing its first occurrence.
    """
    deduped_df = remove_repeated_passages(_read_table(spark, tables))
    return deduped_df.selectExpr(
        "doc_id", "n_removed > 0 OR n_copiers > 0 AS has_repeat", "* EXCEPT (doc_id)"
    )


def near_copies(
    spark: SparkSession, tables: str, *, shingle_words: int = 4
) -> DataFrame:
    """Cluster near-duplicates that share 80% of their word shingles, and mark the first in each cluster as kept."""
    return find_near_duplicates(
        _read_table(spark, tables), MinHashScheme(shingle_words=shingle_words)
    )


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents with identical text, and mark the latest (largest id) in each group as kept."""
    return find_exact_duplicates(_read_table(spark, tables), keep="largest")


def piece_round_trip(
    spark: SparkSession, tables: str, *, tokenizer: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of the token ids and decoded text."""
    model = PieceModel(_resolve_tokenizer_path(tokenizer))
    return encode(
        _read_table(spark, tables), model, packed=True, round_trip=True
    ).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Check each document for benchmark contamination; ``matches`` lists the overlaps as ``item:start:end``."""
    docs = _read_table(spark, tables)
    match = F.struct(F.col("item_id").alias("kind"), "start", "end")
    overlaps_df = (
        find_overlaps(docs, _read_table(spark, tables, "benchmark"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(match)).alias("matches"),
            F.max("similarity").alias("similarity"),
        )
    )
    matches = F.coalesce("matches", F.array())
    return (
        docs.select("doc_id")
        .join(overlaps_df, "doc_id", "left")
        .select(
            "doc_id",
            F.col("matches").isNotNull().alias("contaminated"),
            F.size(matches).cast("long").alias("n_items"),
            F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
            _format_spans(matches).alias("matches"),
        )
    )


def repeated_bytes(
    spark: SparkSession, tables: str, *, min_bytes: int = 200
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes`` across the corpus; report bytes removed per document."""
    return remove_duplicate_substrings(
        _read_table(spark, tables), min_bytes=min_bytes
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the junk rate of its path template."""
    return classify_urls(
        _read_table(spark, tables, "pages"), is_junk_page(F.col("html")), URL_RULES
    )


def benchmark_neighbours(spark: SparkSession, tables: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` lexical matches for each benchmark item, to review for paraphrased contamination."""
    return search(
        _read_table(spark, tables), _read_table(spark, tables, "benchmark"), k
    )


def whitened_embeddings(
    spark: SparkSession,
    tables: str,
    *,
    components: int = 32,
    steps_per_unit: int = 64,
    zero_point: int = 1_000_000,
) -> DataFrame:
    """Quantize the embeddings to integers and whiten them, returning one row per vector and ``component``.

    ``deviation`` is a vector's squared distance from the mean of all ``n`` vectors, scaled by n^2 to make it an
    integer; it is null on 64-bit overflow. ``explained`` is the component's explained variance ratio, and
    ``identity_error`` measures how far the output covariance is from the identity matrix.
    """
    quantize_sql = f"transform(embedding, entry -> double(floor({steps_per_unit:d} * entry)) + {zero_point:d})"
    vectors_df = checkpoint(
        select_valid_vectors(_read_table(spark, tables, "embeddings")).withColumn(
            "embedding", F.expr(quantize_sql)
        )
    )
    model = fit_whitening(vectors_df, components)
    diff_sql = f"try_subtract(try_multiply(try_cast(entry AS long), {model.count}L), try_cast(total AS long))"
    diffs_sql = f"zip_with(embedding, CAST({array_sql(model.sums)} AS array<double>), (entry, total) -> {diff_sql})"
    deviation_sql = f"aggregate({diffs_sql}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap))) AS deviation"
    exploded_df = (
        whiten(vectors_df, model)
        .selectExpr("*", deviation_sql)
        .select("*", F.posexplode("whitened"))
    )
    return exploded_df.select(
        "vec_id",
        F.expr("pos + 1 AS component"),
        F.expr(f"{model.count}L AS n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.expr(f"double({array_sql(model.explained)}[pos]) AS explained"),
        F.lit(identity_error(vectors_df, model)).alias("identity_error"),
    )


def text_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score the likelihood of each text under a model trained on the documents that are not ``held_out``.

    Relative to texts with similar ``n_tokens``, a very low score indicates junk and a very high score boilerplate.
    """
    scored_df = score_texts(_read_table(spark, tables), ~_is_held_out(7))
    return scored_df.selectExpr(
        "doc_id", "NOT learns AS held_out", "* EXCEPT (doc_id, learns)"
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, tables: str
) -> DataFrame:
    """Drop documents that match no language in the training labels, or whose text is null or contains no letters.

    Each row is classified by its text alone, even if its id or language is null or the row is a duplicate.
    """
    model = train_language_model(docs.filter(~_is_held_out()))
    return repartition_if_underpartitioned(docs, "doc_id").filter(
        ~model.predict("text")["rejected"]
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the smallest id. Null and empty texts form a single group."""
    return exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row with the smallest id.

    Texts that are null or contain no words are always retained.
    """
    return exclude_documents(docs, find_near_duplicates(docs).filter("NOT kept"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, tables: str
) -> DataFrame:
    """Keep one row per document that contains no ``benchmark`` table item. Null and empty texts are retained."""
    return exclude_documents(
        docs, find_overlaps(docs, _read_table(spark, tables, "benchmark"))
    )


def encode_pieces(
    spark: SparkSession,
    docs: DataFrame,
    tables: str,
    *,
    tokenizer: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Tokenize each row for training, returning ``doc_id``, ``n_tokens``, ``ids`` and a digest of the decoded text.

    A null or empty text produces only the BOS and EOS ids.
    """
    model = PieceModel(_resolve_tokenizer_path(tokenizer))
    encoded_df = encode(docs, model, round_trip=True)
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )
