"""Aggregate teacher predictions into vote counts, and derive labels with or without differential privacy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.literals import explode_grid
from veilframe.functions.noise import gaussian_sql, key_sql
from veilframe.functions.scores import argmax, margin, vote_total

CLASSES = 10


def tally(
    predictions_df: DataFrame, keys: Sequence[str], classes: int = CLASSES
) -> DataFrame:
    """Aggregate rows with one ``vote`` each into a ``votes`` array of per-class counts, grouped by ``keys``."""
    counts_sql = ", ".join(f"int(count_if(vote = {label}))" for label in range(classes))
    return predictions_df.groupBy(*keys).agg(F.expr(f"array({counts_sql}) AS votes"))


def build_vote_bitmaps(
    predictions_df: DataFrame, keys: Sequence[str], classes: int = CLASSES
) -> DataFrame:
    """Build teacher bitmaps from rows of ``teacher_no`` and ``vote``, which may contain duplicates.

    Per ``keys`` and ``bank`` of 64 teachers, ``voters`` holds one bitmap per class and ``present`` is a bitmap of all
    teachers, including those with a null vote. Bitwise OR is idempotent, so partial aggregation deduplicates votes
    before the shuffle, which then carries one row per bank instead of one per prediction.
    """
    bitmaps_sql = ", ".join(
        f"bit_or(if(vote = {label}, _bit, 0))" for label in range(classes)
    )
    return (
        predictions_df.selectExpr(
            "*",
            "shiftright(teacher_no, 6) AS bank",
            "shiftleft(1L, int(teacher_no & 63)) AS _bit",
        )
        .groupBy(*keys, "bank")
        .agg(
            F.expr(f"array({bitmaps_sql}) AS voters"), F.expr("bit_or(_bit) AS present")
        )
    )


def tally_votes(
    bitmaps_df: DataFrame, keys: Sequence[str], classes: int = CLASSES
) -> DataFrame:
    """Count per-class ``votes``, voting ``teachers`` and ``rejected`` votes from bitmaps, grouped by ``keys``."""
    count_exprs = [f"int(sum(bit_count(voters[{label}])))" for label in range(classes)]
    return bitmaps_df.groupBy(*keys).agg(
        F.expr(f"array({', '.join(count_exprs)}) AS votes"),
        F.expr(f"{' + '.join(count_exprs)} AS teachers"),
        F.expr(f"int(sum(bit_count(present))) - {' - '.join(count_exprs)} AS rejected"),
    )


def accuracy_by_teacher(
    bitmaps_df: DataFrame, keys: Sequence[str], label_col: str, classes: int = CLASSES
) -> DataFrame:
    """Compute :func:`accuracy` for each teacher in the vote bitmaps, against the nullable true label ``label_col``."""
    voted_sql = " | ".join(f"voters[{label}]" for label in range(classes))
    teacher_votes_df = (
        bitmaps_df.selectExpr(
            *keys,
            "bank",
            "present",
            f"{voted_sql} AS voted",
            f"get(voters, {label_col}) AS were_right",
        )
        .withColumn("bit", explode_grid(range(64)))
        .filter("getbit(present, bit) = 1")
        .withColumn("teacher_no", F.expr("bank * 64 + bit"))
    )
    is_correct = F.expr("if(getbit(voted, bit) = 1, getbit(were_right, bit) = 1, NULL)")
    return accuracy(teacher_votes_df, [*keys, "teacher_no"], is_correct)


def plurality(vote_counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the noise-free plurality ``label`` and consensus metrics for each row with at least one vote."""
    top_votes = F.array_max("votes")
    return vote_counts_df.filter("teachers > 0").select(
        *keys,
        argmax("votes").alias("label"),
        top_votes.alias("top_votes"),
        margin("votes").alias("margin"),
        (top_votes / F.col("teachers")).alias("agreement"),
    )


def with_noisy_label(
    queries: DataFrame,
    keys: Sequence[str],
    seed: str | None = None,
    classes: int = CLASSES,
) -> DataFrame:
    """Add ``noisy_label``: the argmax of ``votes`` after adding Gaussian noise with standard deviation ``sigma``.

    Classes with no votes also get noise; otherwise a label would reveal that at least one teacher voted for it.
    ``keys`` identify a query, which gets independent noise for each sigma and for each ensemble's votes.
    """
    error_sql = (
        f"raise_error('sigma must be positive and votes must have {classes} counts')"
    )
    noisy_sql = ", ".join(
        f"get(votes, {label}) + _sigma * {gaussian_sql('_key', label)}"
        for label in range(classes)
    )
    return (
        queries.withColumn(
            "_key",
            F.expr(key_sql(seed, ("noisy max", list(keys)), *keys, "sigma", "votes")),
        )
        .withColumn(
            "_sigma",
            F.expr(f"if(sigma > 0 AND size(votes) = {classes}, sigma, {error_sql})"),
        )
        .withColumn("_noisy", F.expr(f"array({noisy_sql})"))
        .select(*queries.columns, argmax("_noisy").alias("noisy_label"))
    )


def with_confident_label(
    queries: DataFrame, keys: Sequence[str], consensus: float, seed: str | None = None
) -> DataFrame:
    """Add ``answered``: whether the noisy top vote count exceeds the ``consensus`` fraction of all votes.

    The noise is Gaussian with standard deviation ``sigma``. Also adds ``noisy_label``, which uses independent noise
    and is null for unanswered queries.
    """
    noise_key = key_sql(
        seed, ("consensus", float(consensus), list(keys)), *keys, "sigma", "votes"
    )
    noisy_top_votes = F.array_max("votes") + F.col("sigma") * F.expr(
        gaussian_sql(noise_key)
    )
    return (
        with_noisy_label(queries, keys, seed)
        .withColumn(
            "answered", noisy_top_votes > vote_total("votes") * float(consensus)
        )
        .select(
            *queries.columns,
            "answered",
            F.when(F.col("answered"), F.col("noisy_label")).alias("noisy_label"),
        )
    )


def accuracy(df: DataFrame, keys: Sequence[str], is_correct: Column) -> DataFrame:
    """Compute ``scored``, ``correct`` and ``accuracy`` per ``keys``, ignoring rows where ``is_correct`` is null."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count(is_correct).alias("scored"), F.count_if(is_correct).alias("correct")
        )
        .withColumn("accuracy", F.expr("try_divide(correct, scored)"))
    )
