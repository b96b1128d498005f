"""Account spam scoring from content and timing features, trained on moderator labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    count,
    length,
    lit,
    log,
    log1p,
    pmod,
    zeroifnull,
)

from tagtide.functions.clock import MICROS_PER_SECOND, MINUTE
from tagtide.models.linear import fit_logistic_regression
from tagtide.operators.load import count_account_arrivals, compute_trailing_load
from tagtide.operators.occurrences import with_tags
from tagtide.sources.scratch import materialize


def score_spam_accounts(
    statuses: DataFrame, labels: DataFrame, n_folds: int = 3
) -> DataFrame:
    """Return every named account with its label, if any, and its out-of-fold spam probability.

    Accounts are hashed into ``n_folds`` folds, each scored by a model trained on the others. This prevents
    label leakage, so a score that contradicts its label is worth reviewing.
    """
    account_features = build_account_features(statuses)
    features = [
        col(name)
        for name in account_features.columns
        if name not in ("screen_name", "n_statuses")
    ]
    accounts = materialize(
        account_features.join(labels, "screen_name", "left"), "accounts"
    )
    labelled = accounts.filter(col("is_spam").isNotNull())
    fold = pmod(F.hash("screen_name"), lit(n_folds))
    scores = [
        fit_logistic_regression(
            labelled.filter(fold != holdout_fold), features, col("is_spam")
        )
        for holdout_fold in range(n_folds)
    ]
    return accounts.select(
        "screen_name", "n_statuses", "is_spam", array(*scores)[fold].alias("spam_score")
    )


def build_account_features(statuses: DataFrame) -> DataFrame:
    """Compute ``n_statuses`` and the content and timing features for each named account."""
    n_tags = col("n_tags")
    text = coalesce("text", lit(""))
    status_features = {
        "log_tags": log1p(n_tags),
        "tagged": n_tags > 0,
        "chained": n_tags >= 3,
        "stuffed": n_tags >= 6,
        "repeats_tags": zeroifnull(array_size(array_distinct("tags"))) < n_tags,
        "links": text.contains("://"),
        "mentions": text.contains("@"),
        "reposts": text.startswith("RT "),
        "log_length": log1p(length(text)),
    }
    content_features = (
        with_tags(statuses.filter(col("screen_name").isNotNull()))
        .groupBy("screen_name")
        .agg(
            count("*").alias("n_statuses"),
            log(count("*")).alias("log_statuses"),
            log1p(F.max(n_tags)).alias("log_most_tags"),
            *[
                avg(value.cast("double")).alias(name)
                for name, value in status_features.items()
            ],
        )
    )
    timing_features = (
        compute_trailing_load(count_account_arrivals(statuses), MINUTE)
        .groupBy("screen_name")
        .agg(
            log(F.max("load")).alias("log_peak_load"),
            avg((col("load") > 1).cast("double")).alias("hurried"),
            log1p(
                (F.max("instant") - F.min("instant")) / MICROS_PER_SECOND / count("*")
            ).alias("log_spacing"),
        )
    )
    return content_features.join(timing_features, "screen_name")
