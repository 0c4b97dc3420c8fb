"""Hierarchical language identification with linear support vector machines.

A one-vs-rest SVM per family selects the language family. Within that family, one-vs-one SVMs vote
on the language, each trained only on its own pair of languages. Every SVM is fitted in a separate
task, on a bounded number of texts.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barhouse.llm import linear_svm
from barhouse.llm.tables import (
    literal_table,
    pack_rows,
    materialize,
    unpack_rows,
    workspace,
)
from barhouse.operators.ranking import top_per_group
from barhouse.operators.skew import fan_out

# ISO 639-1 codes by family. A language that is not listed forms a family of its own.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

BinaryTask = tuple[Sequence[str], Sequence[str]]


@dataclass(frozen=True)
class LanguageClassifier:
    """Trained languages by family, with one-vs-rest family SVMs and one-vs-one language SVMs."""

    families: dict[str, list[str]]
    family_svms: np.ndarray
    duel_svms: dict[str, np.ndarray]


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def train_language_classifier(
    labelled_df: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    texts_per_side: int = 1000,
    max_languages: int = 500,
) -> LanguageClassifier:
    """Train a classifier on ``text`` and ``lang``, skipping null labels and texts without letters.

    Each class of an SVM is capped at about ``texts_per_side`` distinct texts, split evenly across
    its languages. Texts are sampled by hash, so duplicates and row order do not affect the model.

    Every SVM takes 256 KB on each executor, so more than ``max_languages`` labels raise an error.
    """
    valid_df = labelled_df.filter(F.isnotnull("lang") & _has_letter())
    texts = valid_df.select("lang", F.xxhash64("text").alias("key"), "text")
    with workspace(labelled_df.sparkSession):
        keys = materialize(texts.select("lang", "key").distinct())
        text_counts = dict(
            keys.groupBy("lang").count().limit(max_languages + 1).collect()
        )
        if len(text_counts) > max_languages:
            raise ValueError(f"The labels name more than {max_languages} languages.")
        sampled_keys = _sample_lowest_keys(keys, text_counts, texts_per_side)
        by_family = _group_by_family(sorted(text_counts), families)

        all_languages = [
            language for members in by_family.values() for language in members
        ]
        one_vs_rest = [
            (
                members,
                [language for language in all_languages if language not in members],
            )
            for members in by_family.values()
            if len(by_family) > 1
        ]
        one_vs_one = [
            [
                ([positive], [negative])
                for positive, negative in itertools.combinations(members, 2)
            ]
            for members in by_family.values()
        ]
        stages = [one_vs_rest, *one_vs_one]
        svms = _fit(texts, sampled_keys, list(itertools.chain(*stages)), texts_per_side)
    family_svms, *pairwise_svms = np.split(
        svms, np.cumsum([len(stage) for stage in stages])[:-1]
    )
    return LanguageClassifier(
        by_family, family_svms, dict(zip(by_family, pairwise_svms))
    )


def _sample_lowest_keys(
    keys: DataFrame, text_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` lowest keys per language, with their ``rank``.

    Keys are uniformly distributed, so it is enough to rank a range that holds about twice as many.
    """
    fractions = [
        (language, (2 * sample_size + 100) / count)
        for language, count in text_counts.items()
    ]
    ranges = literal_table(keys.sparkSession, fractions, "lang string, share double")
    in_range = F.col("key") / 2.0**64 + 0.5 <= F.col("share")
    candidates = keys.join(F.broadcast(ranges), "lang").filter(in_range).drop("share")
    return top_per_group(candidates, ["lang"], ["key"], sample_size, "rank")


def _group_by_family(
    languages: list[str], families: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    language_to_family = {
        language: name for name, members in families.items() for language in members
    }
    by_family: dict[str, list[str]] = {}
    for language in languages:
        by_family.setdefault(language_to_family.get(language, language), []).append(
            language
        )
    return by_family


def _fit(
    texts: DataFrame,
    sampled_keys: DataFrame,
    tasks: list[BinaryTask],
    texts_per_side: int,
) -> np.ndarray:
    """Fit one row of SVM weights per binary task. Broadcasts are bounded by the language count."""
    if not tasks:
        return np.zeros((0, 2**linear_svm.FEATURE_BITS), np.float32)
    quotas = [
        {
            "contest": task_id,
            "lang": lang,
            "sign": sign,
            "quota": math.ceil(texts_per_side / len(languages)),
        }
        for task_id, task in enumerate(tasks)
        for sign, languages in zip((1, -1), task)
        for lang in languages
    ]
    examples = (
        texts.join(F.broadcast(sampled_keys), ["lang", "key"])
        .dropDuplicates(["lang", "key"])
        .join(
            F.broadcast(
                texts.sparkSession.createDataFrame(pa.Table.from_pylist(quotas))
            ),
            "lang",
        )
        .filter("rank <= quota")
        .select(F.col("contest").cast("int").alias("contest"), "sign", "key", "text")
    )
    examples_by_task = fan_out(examples, "contest").groupBy("contest")
    fitted = examples_by_task.applyInArrow(
        linear_svm.fit_contest, linear_svm.WEIGHTS_SCHEMA
    ).toArrow()
    return np.stack(fitted.sort_by("contest")["weights"].to_numpy())


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred``, ``family_pred`` and a ``score`` from 0 to 1, based only on the full text.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model
    has no languages. Identical texts get identical predictions. No rows are shuffled.

    The family with the largest margin is selected, then its language with the most one-vs-one
    votes, breaking ties by the largest minimum pairwise margin. Remaining ties go to the language
    code that sorts first, or to its family.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        (classifier.families, classifier.family_svms, classifier.duel_svms)
    )
    rows = pack_rows(docs, text=F.when(_has_letter(), F.col("text")).otherwise(""))
    prediction_schema = StructType.fromDDL(linear_svm.PREDICTION_SCHEMA)
    predictions = rows.mapInArrow(
        partial(linear_svm.predict, model=model),
        StructType([rows.schema["row"], *prediction_schema]),
    )
    return unpack_rows(predictions, *prediction_schema.names)
