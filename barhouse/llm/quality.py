"""Classify quality by perplexity under a model of trusted text, with per-language cutoffs.

Dropping a fixed fraction of every language would discard good text from a clean corpus and keep bad
text in a noisy one. Instead, some trusted texts are held out of training and scored like any other
document, and each language's cutoff is set at the quantile that lets nearly all of them pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.llm import kneser_ney
from barhouse.llm.tables import pack_rows, materialize, unpack_rows, workspace
from barhouse.llm.text import WHITESPACE, null_to_empty, text_digest
from barhouse.operators.skew import salted_join

# Perplexities are bucketed in 0.1% steps, which leaves few enough buckets for exact quantiles.
_STEPS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityRule:
    """Configuration for model training and per-language perplexity cutoffs.

    One in ``hold_out_every`` distinct trusted texts is held out. A language's cutoff is ``slack``
    times the ``trusted_quantile`` of its held-out perplexities. Small samples tend to underestimate
    such a high quantile, so if the quantile pooled across languages is higher, the two are averaged
    on a log scale, with the pooled value weighted as ``pooled_weight`` texts. A language with no
    held-out texts gets the pooled cutoff. The documents being scored do not affect the cutoff.

    For ``order``, ``min_count`` and the wave settings, see :mod:`barhouse.llm.kneser_ney`. A text
    is ``repetitive`` if more than ``max_repetition`` of its n-grams repeat earlier ones.
    """

    order: int = 3
    min_count: int = 1
    counting_waves: int = kneser_ney.COUNTING_WAVES
    scoring_waves: int = kneser_ney.SCORING_WAVES
    hold_out_every: int = 5
    trusted_quantile: float = 0.995
    slack: float = 2.0
    pooled_weight: int = 200
    max_repetition: float = 0.6


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``lang`` for documents with a good label and no bad or toxic labels."""
    is_bad_or_toxic = (F.col("quality") == 0) | (F.col("toxic") == 1)
    trusted_ids = materialize(
        labels.groupBy("doc_id")
        .agg(
            F.count_if(F.col("quality") == 1).alias("good"),
            F.count_if(is_bad_or_toxic).alias("bad"),
        )
        .filter("good > 0 AND bad = 0")
        .select("doc_id")
    )
    texts = docs.select("doc_id", "text", "lang")
    return salted_join(texts, trusted_ids, ["doc_id"], "left_semi").drop("doc_id")


def score_quality(
    docs: DataFrame, trusted: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Add ``n_words``, ``perplexity``, ``quantile``, ``cutoff`` and ``keep``.

    ``keep`` depends only on perplexity. A text that repeats a few common words has a normal
    perplexity, so ``repetition`` and the ``repetitive`` flag are added for the caller to filter on.

    Both inputs need ``text`` and ``lang``. Quantiles and cutoffs are per language, with null
    treated as a separate language. Trusted texts are deduplicated. Null and blank documents have
    no perplexity and are not kept. Tied rows get the same result. If no trusted text is held out,
    there is no cutoff and all non-blank documents are kept.
    """
    added_cols = (
        "n_words",
        "perplexity",
        "quantile",
        "cutoff",
        "keep",
        "repetition",
        "repetitive",
    )
    return unpack_rows(_join_quality_verdicts(docs, trusted, rule), *added_cols)


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return the documents that :func:`score_quality` keeps, with only their original columns."""
    return unpack_rows(_join_quality_verdicts(docs, trusted, rule).filter("keep"))


def _join_keys() -> dict[str, Column]:
    # Wrap the language in a struct to make the join null-safe.
    return {
        "digest": text_digest(null_to_empty()),
        "language": F.struct(F.col("lang").alias("code")),
    }


def _join_quality_verdicts(
    docs: DataFrame, trusted: DataFrame, rule: QualityRule
) -> DataFrame:
    with workspace(docs.sparkSession) as persist_result:
        scores = _compute_perplexities(docs, trusted, rule)
        histogram = materialize(
            scores.filter(F.isnotnull("step"))
            .groupBy("language", "step")
            .agg(
                F.count_if("held_out").alias("held_out"),
                F.count_if("in_corpus").alias("docs"),
            )
        )
        cutoffs = materialize(_compute_quantiles_and_cutoffs(histogram, rule))
        within_cutoff = F.col("step") <= F.coalesce("last_step", "step")
        verdicts = persist_result(
            scores.filter("in_corpus")
            .distinct()
            .join(cutoffs, ["language", "step"], "left")
            .select(
                *_join_keys(),
                (F.col("n_tokens") - 1).alias("n_words"),
                F.when(F.isnotnull("step"), F.exp("log_perplexity")).alias(
                    "perplexity"
                ),
                "quantile",
                F.exp(F.col("last_step") / _STEPS_PER_NAT).alias("cutoff"),
                "repetition",
                (F.col("repetition") > rule.max_repetition).alias("repetitive"),
                F.coalesce(within_cutoff, F.lit(False)).alias("keep"),
            )
        )
    return pack_rows(docs, **_join_keys()).join(verdicts, list(_join_keys()), "left")


def _compute_perplexities(
    docs: DataFrame, trusted: DataFrame, rule: QualityRule
) -> DataFrame:
    """Compute perplexity and its bucket (``step``) for each document and held-out trusted text."""

    def select_keys_and_text(df: DataFrame) -> DataFrame:
        return pack_rows(df, **_join_keys(), text=null_to_empty()).drop("row")

    is_held_out = F.pmod(F.xxhash64("digest"), F.lit(rule.hold_out_every)) == 0
    has_words = F.col("text").rlike(f"[^{WHITESPACE}]")
    deduped = (
        select_keys_and_text(trusted)
        .filter(has_words)
        .dropDuplicates(list(_join_keys()))
    )
    model = kneser_ney.train_language_model(
        deduped.filter(~is_held_out), rule.order, rule.min_count, rule.counting_waves
    )
    texts = select_keys_and_text(docs).withColumn("held_out", F.lit(False))
    texts = texts.union(
        materialize(deduped.filter(is_held_out)).withColumn("held_out", F.lit(True))
    )
    step = F.when(
        F.col("n_tokens") > 1, F.ceil(F.col("log_perplexity") * _STEPS_PER_NAT)
    )
    scored = kneser_ney.with_perplexity(texts, model, rule.scoring_waves)
    return scored.withColumns({"step": step, "in_corpus": ~F.col("held_out")})


def _compute_quantiles_and_cutoffs(
    histogram: DataFrame, rule: QualityRule
) -> DataFrame:
    """Compute the ``quantile`` and inclusive cutoff (``last_step``) for each language and step."""
    lang_window = Window.partitionBy("language")

    def cumulative_fraction(count_col: str) -> Column:
        return F.try_divide(
            F.sum(count_col).over(lang_window.orderBy("step")),
            F.sum(count_col).over(lang_window),
        )

    trusted_step = F.min(
        F.when(F.col("trusted_share") >= rule.trusted_quantile, F.col("step"))
    )
    (pooled_step,) = (
        histogram.groupBy(F.lit("all").alias("language"), "step")
        .agg(F.sum("held_out").alias("held_out"))
        .withColumn("trusted_share", cumulative_fraction("held_out"))
        .agg(trusted_step)
        .first()
    )
    pooled = F.lit(pooled_step).cast("long")
    n_held_out = F.sum("held_out").over(lang_window)
    lang_step = F.coalesce(trusted_step.over(lang_window), pooled)
    shrinkage = F.try_divide(F.lit(rule.pooled_weight), n_held_out + rule.pooled_weight)
    blended_step = lang_step + F.ceil(
        F.greatest((pooled - lang_step) * shrinkage, F.lit(0.0))
    )
    last_step = blended_step + round(math.log(rule.slack) * _STEPS_PER_NAT)
    return histogram.withColumns(
        {
            "quantile": cumulative_fraction("docs"),
            "trusted_share": cumulative_fraction("held_out"),
        }
    ).select("language", "step", "quantile", last_step.alias("last_step"))
