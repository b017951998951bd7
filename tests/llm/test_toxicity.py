"""Tests for the toxicity classifier. Toxic samples are synthetic: random text with nonsense words as insults."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from sparkmon.llm.kneser_ney import START_TOKEN, estimate, estimate_tables
from sparkmon.llm.toxicity import ToxicitySettings, fit_toxicity
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    bag,
    documents,
    replace_words,
    generate_text,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
COUNTS_SCHEMA = "previous long, token long, ordinary long, toxic long"
TOXIC_WORDS = ["zorg", "Quux,", "snorkum", "snorkel", "snorkish", "snorkly"]


def insulting(seed) -> str:
    rng, text = Random(seed), generate_text(seed, 80)
    for position in rng.sample(range(80), 4):
        text = replace_words(text, position, word=rng.choice(TOXIC_WORDS))
    return text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, insulting(n) if n % 8 == 0 else generate_text(n, 80)) for n in range(480)
    ]
    rows += [(1000 + 8 * n, "bystander " + insulting("copied")) for n in range(30)]
    rows += [(2001 + 8 * n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "nobody")
    ]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows[:-1]] + [
        (None, 1),
        (1, None),
        (2, 7),
        (8, 0),
        (9999, 1),
    ]
    return fit_toxicity(
        add_conflicting_columns(documents(spark, rows)),
        add_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA)),
    )


def reference_bigram_probability(
    counts, label, previous, token, n_tokens, discount=0.75
):
    class_counts = counts[label]
    pooled_bigrams = set(counts[0]) | set(counts[1])
    pooled_prob = (sum(w == token for _, w in pooled_bigrams) + 1) / (
        len(pooled_bigrams) + n_tokens
    )
    continuation_counts = Counter(w for _, w in class_counts)
    backoff_prob = (
        max(continuation_counts[token] - discount, 0)
        + discount * len(continuation_counts) * pooled_prob
    ) / len(class_counts)
    successor_counts = {w: n for (u, w), n in class_counts.items() if u == previous}
    if not successor_counts:
        return backoff_prob
    return (
        max(successor_counts.get(token, 0) - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts.values())


def test_probabilities_match_reference_and_sum_to_one_after_pruning(spark):
    rng = Random(0)
    counts = [
        Counter(pairwise([START_TOKEN, *rng.choices(range(1, vocab_size), k=60)]))
        for vocab_size in (8, 5)
    ]
    counts_df = spark.createDataFrame(
        [(*b, counts[0][b], counts[1][b]) for b in counts[0] | counts[1]], COUNTS_SCHEMA
    )
    previous, tokens = np.divmod(np.arange(81), 9)
    expected = [
        [
            reference_bigram_probability(counts, label, u, w, 9)
            for u, w in zip(previous, tokens)
        ]
        for label in (0, 1)
    ]
    assert estimate(counts_df, 9, 0.75, 1000).probabilities(
        previous, tokens
    ) == pytest.approx(np.array(expected))
    pruned_probs = estimate(counts_df, 9, 0.75, 5).probabilities(previous, tokens)
    assert pruned_probs.reshape(2, 9, 9).sum(axis=2) == pytest.approx(1)


def test_distributed_probabilities_match_reference(either):
    rng = Random(0)
    counts = [
        Counter(pairwise([START_TOKEN, *rng.choices(range(1, vocab_size), k=60)]))
        for vocab_size in (18, 5)
    ]
    counts_df = either.createDataFrame(
        [(*b, counts[0][b], counts[1][b]) for b in counts[0] | counts[1]], COUNTS_SCHEMA
    )
    bigrams_df = either.range(400).selectExpr(
        "id DIV 20 AS previous", "id % 20 AS token"
    )
    actual = sorted(
        estimate_tables(counts_df, 20, 0.75).probabilities(bigrams_df).collect()
    )
    expected = [
        [
            u,
            w,
            *(
                reference_bigram_probability(counts, label, u, w, 20)
                for label in (0, 1)
            ),
        ]
        for u, w in np.ndindex(20, 20)
    ]
    assert np.array(actual) == pytest.approx(np.array(expected))


@pytest.mark.parametrize(
    "small", [ToxicitySettings(max_vocabulary=1), ToxicitySettings(max_bigrams=2)]
)
def test_model_too_large_to_broadcast_matches_broadcast_scores(spark, small):
    docs = documents(
        spark,
        [(n, insulting(n) if n % 8 == 0 else generate_text(n, 80)) for n in range(320)],
    )
    labels = spark.createDataFrame(
        [(n, int(n % 8 == 0)) for n in range(320)], LABELS_SCHEMA
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *TOXIC_WORDS,
        "Snorkissimo zorg",
        generate_text(900, 80),
        insulting(901),
        insulting(901),
    ]
    holdout_df = add_conflicting_columns(documents(spark, list(enumerate(texts))))
    models = fit_toxicity(docs, labels), fit_toxicity(docs, labels, small)
    broadcast_scores, join_scores = (
        model.score(holdout_df).orderBy("doc_id").toPandas() for model in models
    )
    score_columns = ["margin", "score"]
    assert join_scores[score_columns].to_numpy() == pytest.approx(
        broadcast_scores[score_columns].to_numpy()
    )
    assert join_scores.drop(columns=score_columns).equals(
        broadcast_scores.drop(columns=score_columns)
    )


def test_long_discriminative_words_are_not_truncated(spark):
    rows = [
        (n, replace_words(generate_text(n, 40), 20, word="z" * 70 + "ab"[n % 2]))
        for n in range(200)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        spark.createDataFrame([(n, n % 2) for n in range(160)], LABELS_SCHEMA),
    )
    assert bag(model.score(documents(spark, rows)), "doc_id", "predicted") == Counter(
        (n, n % 2) for n, _ in rows
    )


def test_classifies_held_out_documents(spark, model):
    rows = [
        (n, insulting(n) if n % 2 else generate_text(n, 80)) for n in range(5000, 5200)
    ]
    assert bag(model.score(documents(spark, rows)), "doc_id", "predicted") == Counter(
        (n, n % 2) for n, _ in rows
    )


def test_duplicates_do_not_bias_vocabulary_and_stems_match_unseen_spellings(
    spark, model
):
    assert "bystander" not in model.vocabulary
    unseen_text = replace_words(generate_text(1, 60), 5, 20, 40, word="Snorkissimo")
    assert model.score(documents(spark, [(1, unseen_text)])).first().predicted == 1


def test_labels_too_large_to_broadcast_produce_same_model(spark, crowded):
    rows = [
        (n, insulting(n) if n % 8 == 0 else generate_text(n, 80)) for n in range(600)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(0, 600, 2)]
    broadcast_model, shuffle_model = (
        fit_toxicity(
            documents(session, rows), session.createDataFrame(labels, LABELS_SCHEMA)
        )
        for session in (spark, crowded)
    )
    assert broadcast_model.vocabulary == shuffle_model.vocabulary != ()
    assert (broadcast_model.slope, broadcast_model.intercept) == pytest.approx(
        (shuffle_model.slope, shuffle_model.intercept)
    )


def test_scores_edge_cases_and_long_texts_without_truncation(spark, model):
    long_text = generate_text(1, 100_000) + " " + " ".join(map(insulting, range(2000)))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, insulting(1)),
        (None, insulting(1)),
        (50, long_text),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    scored_rows = model.score(docs).collect()
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.5)
        and row.key == "extra"
        for row in scored_rows
    )
    assert [row.score for row in scored_rows if row.doc_id in (0, 1, 2)] == [0, 0, 0]
    non_toxic_df = model.drop_toxic(docs)
    assert non_toxic_df.columns == docs.columns
    assert bag(non_toxic_df, "doc_id", "text", "Score") == Counter(
        (n, text, "extra") for n, text in enumerate(EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize(
    "labels, predicted", [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_falls_back_to_prior_with_fewer_than_two_classes(spark, labels, predicted):
    docs = documents(spark, [(1, "some words"), (2, "other words")])
    assert bag(
        fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA)).score(docs),
        "predicted",
    ) == {(predicted,): 2}


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        fit_toxicity(docs, spark.createDataFrame([], LABELS_SCHEMA))
        .score(docs)
        .collect()
        == []
    )
