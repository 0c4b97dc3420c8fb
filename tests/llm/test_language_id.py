import re
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from barhouse.llm import linear_svm
from barhouse.llm.language_id import identify_languages, train_language_classifier
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    count_rows_by,
    make_documents_df,
    generate_text,
)


def make_labelled_rows(seeds, length):
    return [
        (seed, generate_text(seed, length, lang), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]


TRAINING_ROWS = make_labelled_rows(range(30), 60) + EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="module")
def classifier():
    return train_language_classifier(
        make_documents_df(TRAINING_ROWS), texts_per_side=20
    )


def test_trains_family_svms_and_pairwise_svms_within_each_family(classifier):
    assert classifier.families == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    assert len(classifier.family_svms) == 2
    assert [len(svms) for svms in classifier.duel_svms.values()] == [1, 1]


def test_identifies_unseen_short_texts(classifier):
    rows = identify_languages(
        make_documents_df(make_labelled_rows(range(100, 150), 8)), classifier
    ).collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.98
    assert all(0.25 <= row.score <= 1 for row in rows)


def test_uses_full_text_and_marks_text_without_letters_undetermined(classifier):
    texts = [
        None,
        "",
        "12 + 3 = ٤ 😀",
        f"{generate_text(0, 3000, 'en')} {generate_text(0, 30_000, 'es')}",
    ]
    rows = (
        identify_languages(make_documents_df(enumerate(texts)), classifier)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "es"]
    assert [row.score for row in rows[:3]] == [0, 0, 0]


def test_duplicates_and_row_order_do_not_affect_model(classifier):
    retrained = train_language_classifier(
        make_documents_df(TRAINING_ROWS[::-1] * 2), texts_per_side=20
    )
    assert np.array_equal(retrained.family_svms, classifier.family_svms)


@pytest.mark.parametrize(
    "families", [{}, {"all": list(SYLLABLES)}], ids=["apart", "together"]
)
def test_supports_custom_language_families(families):
    model = train_language_classifier(
        make_documents_df(make_labelled_rows(range(20), 60)), families
    )
    predictions_df = identify_languages(
        make_documents_df(make_labelled_rows([99], 40)), model
    )
    assert set(count_rows_by(predictions_df, "lang", "lang_pred")) == {
        (lang, lang) for lang in SYLLABLES
    }


@pytest.mark.parametrize(("lang", "expected"), [(None, ("und", 0)), ("fi", ("fi", 1))])
def test_trains_on_zero_or_one_language(lang, expected):
    docs_df = make_documents_df([(1, "sana", lang)])
    predictions_df = identify_languages(docs_df, train_language_classifier(docs_df))
    assert count_rows_by(predictions_df, "lang_pred", "score") == {expected: 1}


def compute_reference_vector(text):
    words = re.findall(b"[a-z\x80-\xff]+", text.lower().encode())
    padded = b" " + b" ".join(words) + b" "
    ngrams = [
        padded[i : i + n] for n in (1, 2, 3, 4) for i in range(len(padded) - n + 1)
    ]
    vector = np.zeros(2**16)
    for ngram, count in Counter(ngrams).items():
        vector[int.from_bytes(ngram) * 2654435769 % 2**32 >> 16] += count / len(ngrams)
    return np.sqrt(vector)


def fit_reference_svm(rows, positive_langs, negative_langs):
    """Minimize the squared hinge loss exactly, using projected gradient descent on the dual."""
    samples = [
        (text, 1 if lang in positive_langs else -1)
        for _, text, lang in rows
        if lang in positive_langs + negative_langs
    ]
    vectors = np.array([compute_reference_vector(text) for text, _ in samples])
    labels = [y for _, y in samples]
    signed_vectors = vectors * np.array(labels)[:, None]
    hessian = signed_vectors @ signed_vectors.T + np.diag(
        [labels.count(label) / len(labels) for label in labels]
    )
    dual_coefs = np.zeros(len(labels))
    step_size = 1 / np.linalg.norm(hessian, 2)
    for _ in range(3000):
        dual_coefs = np.maximum(dual_coefs - step_size * (hessian @ dual_coefs - 1), 0)
    return dual_coefs @ signed_vectors


def test_predictions_match_local_hierarchical_classifier(monkeypatch):
    for name, value in {
        "_EXCERPT_WORDS": (),
        "_TOLERANCE": 1e-7,
        "_MAX_EPOCHS": 500,
    }.items():
        monkeypatch.setattr(linear_svm, name, value)
    families = {"three": ["de", "en", "fr"], "one": ["es"]}
    rows = make_labelled_rows(range(8), 12)
    model = train_language_classifier(make_documents_df(rows), families)
    family_svm = fit_reference_svm(rows, families["three"], families["one"])
    pairwise_svms = {
        (a, b): fit_reference_svm(rows, [a], [b])
        for a, b in combinations(families["three"], 2)
    }
    pairwise_svms |= {(b, a): -weights for (a, b), weights in pairwise_svms.items()}

    lang_pairs = combinations(SYLLABLES, 2)
    mixed_texts = [
        f"{generate_text(n, 2, a)} {generate_text(-n, 2, b).title()}, 7!"
        for a, b in lang_pairs
        for n in range(15)
    ]
    for row in identify_languages(
        make_documents_df(enumerate(mixed_texts)), model
    ).collect():
        vector = compute_reference_vector(row.text)
        family = "three" if family_svm @ vector > 0 else "one"
        results = {}
        for lang in families[family]:
            margins = [
                weights @ vector
                for (a, _), weights in pairwise_svms.items()
                if a == lang
            ]
            results[lang] = sum(margin > 0 for margin in margins), min(
                margins, default=np.inf
            )
        lang = max(results, key=results.get)
        odds = np.exp(-3 * np.array([abs(family_svm @ vector), results[lang][1]]))
        assert (row.family_pred, row.lang_pred) == (family, lang)
        assert row.score == pytest.approx(np.prod(1 / (1 + odds)), abs=1e-4)


def test_ties_resolve_to_first_language(classifier):
    zeroed_svms = {family: 0 * svms for family, svms in classifier.duel_svms.items()}
    zeroed_model = replace(
        classifier, family_svms=0 * classifier.family_svms, duel_svms=zeroed_svms
    )
    predictions_df = identify_languages(make_documents_df([(1, "que")]), zeroed_model)
    assert count_rows_by(predictions_df, "lang_pred", "score") == {("de", 0.25): 1}


def test_raises_when_max_languages_exceeded():
    with pytest.raises(ValueError, match="more than 3 languages"):
        train_language_classifier(make_documents_df(TRAINING_ROWS), max_languages=3)


def test_solver_converges_to_analytic_solution():
    vectors = [(np.array([feature]), np.ones(1)) for feature in (0, 1)]
    # w**2 / 2 + (1 - w)**2 is minimized at w = 2 / 3.
    assert linear_svm.fit_svm(vectors, [1, -1])[:3] == pytest.approx([2 / 3, -2 / 3, 0])
