import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from barhouse.llm import kneser_ney, quality, shards
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows_by,
    make_documents_df,
    generate_text,
    split_on_whitespace,
    table,
)
from tests.support import make_df


def generate_zipf_text(seed, length):
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(length))


def shape(word):
    return re.sub(
        "[0-9]+", "0", re.sub("[A-Z]+", "A", re.sub("[a-zäèéñó]+", "a", word))
    )


TRAINING_TEXTS = [
    *(generate_zipf_text(seed, seed) for seed in range(90)),
    "a café or a Bar, or a café",
]
START, END = "text start", "text end"


class ReferenceModel:
    """Recursive reference implementation of the Kneser-Ney model, using plain dictionaries."""

    def __init__(self, texts, order, min_count):
        self.order, self.min_count = order, min_count
        self.raw = Counter()
        predecessors = defaultdict(set)
        for text in texts:
            for ngram in self.grams(text):
                for start in range(order):
                    self.raw[ngram[start:]] += 1
                    predecessors[ngram[start + 1 :]].add(ngram[start])
        self.followers = defaultdict(dict)
        counts_of_counts = Counter()
        for ngram, raw_count in self.raw.items():
            count = raw_count if len(ngram) == order else len(predecessors[ngram])
            self.followers[ngram[:-1]][ngram] = count
            counts_of_counts[len(ngram), count] += 1
        self.discounts = {
            length: kneser_ney.discounts(
                *(counts_of_counts[length, count] for count in (1, 2, 3, 4))
            )
            for length in range(1, order + 1)
        }
        self.words = {word for text in texts for word in split_on_whitespace(text)}
        self.shapes = Counter(map(shape, self.words))

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_on_whitespace(text) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def prior(self, word):
        shape_prob = (self.shapes[shape(word)] + 1) / (
            len(self.words) + len(self.shapes) + 1
        )
        return shape_prob / (len(self.words) + 1)

    def probability(self, ngram):
        counts = self.followers[ngram[:-1]]
        total = sum(counts.values())
        discounted_probs = {
            seen_ngram: (count - self.discounts[len(ngram)][min(count, 3) - 1]) / total
            for seen_ngram, count in counts.items()
            if self.raw[seen_ngram] >= self.min_count
        }
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else self.prior(ngram[0])
        )
        return (
            discounted_probs.get(ngram, 0)
            + (1 - sum(discounted_probs.values())) * lower_order_prob
        )

    def log_perplexity(self, text):
        probs = [self.probability(ngram) for ngram in self.grams(text)]
        return -sum(map(math.log, probs)) / len(probs)

    def repetition(self, text):
        return 1 - len(set(self.grams(text))) / len(self.grams(text))


@pytest.mark.parametrize(
    ("order", "min_count", "keys", "waves"),
    [(3, 2, 2**19, 3), (5, 1, 100, 1), (1, 1, 10, 2)],
)
def test_perplexities_match_reference_model(monkeypatch, order, min_count, keys, waves):
    for limit_name in ("ENTRIES_PER_SHARD", "REQUESTS_PER_TASK"):
        monkeypatch.setattr(shards, limit_name, keys)
    monkeypatch.setattr(shards, "FAN_OUT", 16)
    monkeypatch.setattr(kneser_ney, "MIN_WAVE_BYTES", 1)
    model = kneser_ney.train_language_model(
        make_documents_df(enumerate(TRAINING_TEXTS)), order, min_count, waves
    )
    reference = ReferenceModel(TRAINING_TEXTS, order, min_count)
    texts = [None, " ", "NEVER seen!", "w1 w2 " * 20, *TRAINING_TEXTS[50::20]]
    texts += [generate_zipf_text(-n, 9 * n) for n in range(12)]
    scored_df = kneser_ney.with_perplexity(
        make_documents_df(enumerate(texts)), model, waves
    )
    for row, text in zip(scored_df.orderBy("doc_id").collect(), texts, strict=True):
        assert row.log_perplexity == pytest.approx(
            reference.log_perplexity(text), abs=1e-5
        )
        assert row.repetition == pytest.approx(reference.repetition(text))

    vocabulary = [*reference.words, END]
    effective_oov_count = (1 - sum(map(reference.prior, vocabulary))) / reference.prior(
        "?"
    )
    for *context, _ in reference.grams(TRAINING_TEXTS[5]):
        probs = [reference.probability((*context, word)) for word in vocabulary]
        oov_mass = effective_oov_count * reference.probability((*context, "?"))
        assert sum(probs) + oov_mass == pytest.approx(1)


def test_learns_all_repeated_words_in_large_vocabulary():
    words = [f"w{n}" for n in range(100_000)]
    training_df = make_documents_df(
        [(0, " ".join(words)), (1, " ".join(reversed(words)))]
    )
    model = kneser_ney.train_language_model(training_df, order=1, waves=1)
    eval_df = make_documents_df(enumerate([*words[::1000], "w100000"]))
    scored_rows = (
        kneser_ney.with_perplexity(eval_df, model, waves=1).orderBy("doc_id").collect()
    )
    *in_vocab_scores, oov_score = (row.log_perplexity for row in scored_rows)
    assert len(set(in_vocab_scores)) == 1 and in_vocab_scores[0] < oov_score


def test_computes_discounts_from_counts_of_counts():
    assert kneser_ney.discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2))
    assert (
        kneser_ney.discounts(100, 0, 0, 0)
        == kneser_ney.discounts(9, 1, 50, 1)
        == (0.5, 1, 1.5)
    )


def test_rejects_low_quality_text_and_keeps_clean_text_per_language():
    trusted = [
        (n, generate_text(n, 80, lang), lang)
        for n in range(200)
        for lang in ("en", "fr")
    ]
    clean = [
        (0, generate_text(-n, 80, lang), lang)
        for n in range(1, 60)
        for lang in ("en", "fr")
    ]
    # Deliberately corrupted test data.
    corrupted = [
        (1, text.upper().replace(" ", "!! "), lang) for _, text, lang in clean[:30]
    ]
    repetitive = [
        (1, (" ".join(text.split()[:6]) + " ") * 20, lang)
        for _, text, lang in clean[:4]
    ]
    blank = [(2, None, "en"), (2, "\n", None)]
    docs_df = make_documents_df(clean * 2 + corrupted + repetitive + blank)
    rule = quality.QualityRule(pooled_weight=10)
    scored_df = quality.score_quality(docs_df, make_documents_df(trusted), rule)
    verdicts_df = scored_df.selectExpr("doc_id", "keep AND NOT repetitive")
    assert count_rows_by(verdicts_df, "*") == {
        (0, True): 236,
        (1, False): 34,
        (2, False): 2,
    }
    assert count_rows_by(scored_df.filter("repetitive"), "text") == Counter(
        row[1:2] for row in repetitive
    )

    scored_rows = scored_df.filter("doc_id < 2").collect()
    assert (
        len({(row.lang, row.cutoff) for row in scored_rows})
        == len({r.cutoff for r in scored_rows})
        == 2
    )
    for row in scored_rows:
        lang_perplexities = [
            other.perplexity for other in scored_rows if other.lang == row.lang
        ]
        min_rank, max_rank = (
            sum(p <= row.perplexity * factor for p in lang_perplexities)
            for factor in (1, 1.0011)
        )
        assert (
            min_rank / len(lang_perplexities)
            <= row.quantile
            <= max_rank / len(lang_perplexities)
        )


def test_verdicts_match_brute_force_for_languages_with_mostly_corrupted_or_no_trusted_text():
    rule = quality.QualityRule(scoring_waves=1, trusted_quantile=0.9, pooled_weight=30)
    trusted_counts = {"en": 300, "fr": 40, "es": 15}
    trusted = [
        (n, generate_text(n, 40, lang), lang)
        for lang, count in trusted_counts.items()
        for n in range(count)
    ]
    clean = [
        (0, generate_text(-n, 40, lang), lang)
        for n in range(1, 11)
        for lang in (*trusted_counts, "de")
    ]
    # Deliberately corrupted test data.
    corrupted_texts = [
        generate_text(-n, 40).upper().replace(" ", "!! ") for n in range(40)
    ]
    corrupted = [(1, text, lang) for text in corrupted_texts for lang in ("en", None)]
    rows = quality.score_quality(
        make_documents_df(clean + corrupted), make_documents_df(trusted), rule
    ).collect()

    def is_held_out(text):
        digest = xxhash.xxh64_digest(
            hashlib.sha256(text.encode()).digest()[:16], seed=42
        )
        return int.from_bytes(digest, signed=True) % rule.hold_out_every == 0

    reference = ReferenceModel(
        [text for _, text, _ in trusted if not is_held_out(text)], 3, 1
    )
    held_out_scores = [
        (row[2], reference.log_perplexity(row[1]))
        for row in trusted
        if is_held_out(row[1])
    ]

    def compute_quantile(values):
        ranked = enumerate(sorted(values), 1)
        return next(
            value
            for rank, value in ranked
            if rank / len(values) >= rule.trusted_quantile
        )

    pooled_quantile = compute_quantile([score for _, score in held_out_scores])
    for row in rows:
        lang_scores = [score for lang, score in held_out_scores if lang == row.lang]
        lang_quantile = (
            compute_quantile(lang_scores) if lang_scores else pooled_quantile
        )
        blended_quantile = np.average(
            [lang_quantile, pooled_quantile],
            weights=[len(lang_scores), rule.pooled_weight],
        )
        cutoff = rule.slack * math.exp(max(lang_quantile, blended_quantile))
        assert row.cutoff == pytest.approx(cutoff, rel=0.003)
        assert row.keep == (math.exp(reference.log_perplexity(row.text)) <= cutoff)
    assert not any(row.keep for row in rows if row.doc_id == 1)
    assert all(row.keep for row in rows if row.doc_id == 0 and row.lang == "en")


def test_cutoff_varies_smoothly_with_held_out_count():
    rows = [(str(n), 5000, n, 1) for n in range(150, 250)] + [("large", 8000, 10**6, 1)]
    histogram_df = make_df(rows, "language string, step long, held_out long, docs long")
    cutoffs_df = quality._compute_quantiles_and_cutoffs(
        histogram_df, quality.QualityRule()
    ).filter("step = 5000")
    cutoff_bins = [row.last_step for row in sorted(cutoffs_df.collect())]
    assert all(
        0 <= previous - current <= 10 for previous, current in pairwise(cutoff_bins)
    )


def test_keeps_all_non_blank_documents_without_trusted_text():
    filtered_df = quality.drop_low_quality(
        make_documents_df(EDGE_CASE_DOCUMENTS), make_documents_df([])
    )
    assert count_rows_by(filtered_df, "*") == Counter(
        row for row in EDGE_CASE_DOCUMENTS if split_on_whitespace(row[1])
    )


def test_document_is_trusted_only_without_disqualifying_labels():
    labels = [
        *[(1, 1, 0)] * 2,
        (2, 1, None),
        (3, 1, 1),
        (4, 1, 0),
        (4, 0, 0),
        (5, None, 0),
    ]
    docs_df = make_documents_df((n, str(n)) for n in [*range(7), None])
    trusted_df = quality.trusted_documents(
        docs_df, table("labels", [*labels, (None, 1, 0)])
    )
    assert count_rows_by(trusted_df, "text") == {("1",): 1, ("2",): 1}
