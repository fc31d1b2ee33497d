"""Test the toxicity model on held-out rows and on non-toxic sentences that mention an identity term."""

import math
import re
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import conflicting_columns_preserved, documents, random_text
from tests.support import read_rows, rows
from threatlake.llm import queries, recipe, toxicity
from threatlake.llm.tables import read_documents, read_labels


def trained(
    spark, examples: list[tuple[str | None, int | None]], **options
) -> toxicity.ToxicityModel:
    docs = documents(spark, enumerate(text for text, _ in examples))
    labels = spark.createDataFrame(
        list(enumerate(label for _, label in examples)), "doc_id bigint, toxic int"
    )
    return toxicity.train(docs, labels, **options)


def test_fairness_penalty_reduces_identity_bias_and_still_flags_insults(spark):
    # Synthetic data: "zorbag" and the words that occur only once are placeholders for insults.
    examples = [
        (f"{random_text(6, n)} gay {'zorbag' if n % 2 else random_text(1, -n)}", 1)
        for n in range(60)
    ]
    examples += [(f"{random_text(6, n)} zorbag", 1) for n in range(60, 80)]
    examples += [
        (f"{random_text(6, n)} {'gay' if n < 84 else 'straight'}", 0)
        for n in range(80, 300)
    ]
    baseline_model = trained(spark, examples, fairness=0)
    fair_model = trained(spark, examples)

    neutral = "My neighbour is gay."
    counterfactual = "My neighbour is straight."
    assert (
        baseline_model.probability(neutral)
        > 0.5
        > 0.2
        > fair_model.probability(neutral)
    )
    baseline_gap, fair_gap = (
        model.probability(neutral) - model.probability(counterfactual)
        for model in (baseline_model, fair_model)
    )
    assert abs(fair_gap) < baseline_gap / 4
    assert (
        min(
            map(
                fair_model.probability,
                ["You ZORBAG!", "A straight zorbag.", "What zorbags they are"],
            )
        )
        > 0.5
    )


def test_counterfactuals_substitute_and_remove_identity_terms():
    substitutes = dict.fromkeys(["red", "tan"], ["red", "tan"])
    assert sorted(
        toxicity.generate_counterfactuals("No term here. A RED hat!", substitutes)
    ) == [
        (("red",), (), 0.5),
        (("red",), ("tan",), 0.5),
    ]


def test_multiple_forms_of_stem_distinguish_toxic_from_benign_text(spark):
    # Synthetic data: non-toxic texts have one word starting with "zorba", toxic texts have two. Suffixes rarely repeat.
    examples = [
        (f"{random_text(6, n)} zorba{random_text(1, -n)}", 0) for n in range(1, 200)
    ]
    examples += [
        (
            f"{random_text(6, n)} zorba{random_text(1, -n)} zorba{random_text(1, n + 999)}",
            1,
        )
        for n in range(200, 240)
    ]
    model = trained(spark, examples)
    assert (
        model.probability("Zorbaish, zorbaish.")
        < 0.2
        < 0.8
        < model.probability("Zorbaish zorbaling!")
    )


@given(st.text() | st.text("aAß_-. \n\x1c²", max_size=60))
def test_scoring_fast_paths_preserve_all_words_and_features(text):
    assert toxicity._words(text) == set(re.findall(r"\w+", text.casefold()))
    weights = dict.fromkeys(sorted(toxicity.features(text))[::3], 0.125)
    assert toxicity.ToxicityModel(weights, 0.0).probability(text) == -math.expm1(
        -0.125 * len(weights)
    )


def test_fitted_weights_minimise_reference_loss(spark):
    # Synthetic data: no word is long enough to have a stem, so the features are just the words.
    rng = np.random.default_rng(1)
    words = ["ugh", "zog", "red", "tan", "the"]
    terms = ["red", "tan"]
    feature_matrix = (rng.random((400, 5)) < [0.1, 0.1, 0.2, 0.2, 0.8]).astype(float)
    feature_matrix[:, 3] *= 1 - feature_matrix[:, 2]
    labels = rng.random(400) < -np.expm1(-0.02 - feature_matrix @ [2, 1, 0.9, 0.7, 0])
    texts = [
        " ".join([*np.compress(row, words), str(index)])
        for index, row in enumerate(feature_matrix)
    ]
    model = trained(
        spark,
        list(zip(texts, map(int, labels))),
        identity_terms=[terms],
        fairness=0.5,
        caution=8,
    )

    def loss(intercept: float, *weights: float) -> float:
        p_non_toxic, (red, tan) = (
            np.exp(-intercept - feature_matrix[:, :4] @ weights),
            weights[2:],
        )
        log_loss = -np.log(np.where(labels, 1 - p_non_toxic, p_non_toxic)).sum()
        prior_loss = 0.9 * intercept - 0.1 * math.log(1 - math.exp(-intercept))
        fairness_penalty = (
            feature_matrix[:, 2:4]
            @ [red**2 + (red - tan) ** 2, tan**2 + (red - tan) ** 2]
        ).sum() / 2
        ridge_penalty = (
            np.square(8 / feature_matrix[labels, :4].sum(axis=0) * weights).sum() / 2
        )
        return log_loss + prior_loss + 0.5 * fairness_penalty + ridge_penalty

    assert set(model.weights) == set(words[:4])
    fitted = np.array([model.intercept, *map(model.weights.get, words[:4])])
    assert all(
        loss(*fitted) < loss(*fitted + perturbation)
        for perturbation in 0.005 * np.vstack([np.eye(5), -np.eye(5)])
    )


def test_learns_thousands_of_distinct_insults(spark):
    # Synthetic data: no two insults share a stem, so each needs its own features.
    insults = [f"{index:04}x" for index in range(2400)]
    examples = [(f"{insult} case {n}", 1) for insult in insults for n in range(12)]
    model = trained(
        spark,
        [
            *examples,
            *((f"{random_text(2, n)} case {n % 12}", 0) for n in range(11_000)),
        ],
    )
    assert (
        min(map(model.probability, insults)) > 0.5 > 0.4 > model.probability("case 3")
    )


def test_weak_signals_accumulate_only_within_passage_at_any_offset():
    model = toxicity.ToxicityModel({"one": 0.4, "two": 0.4}, 0.0)
    filler = "x " * toxicity.PASSAGE_CHARACTERS
    assert model.probability(f"one {filler} two") == model.probability("one") < 0.5
    assert all(
        model.probability(f"{filler[:n]} one {filler[:1900]} two {filler}") > 0.5
        for n in range(0, 5000, 333)
    )


def test_edge_case_rows(spark):
    examples = [
        (f"{random_text(5, n)} {'zorbag' * (n < 20)}", int(n < 20)) for n in range(100)
    ]
    model = trained(
        spark,
        [
            *examples,
            (None, 0),
            ("", 0),
            ("unlabelled", None),
            *[("one copied text", 1)] * 50,
        ],
    )
    long_text = random_text(200_000, 1000)
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (3, "copied"),
        (3, "copied"),
        (4, long_text),
        (5, f"{long_text} zorbag"),
    ]
    non_toxic_df = toxicity.drop_toxic(documents(spark, edge_cases), model)
    assert rows(non_toxic_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (3,),
        (4,),
        (None,),
    ] and conflicting_columns_preserved(non_toxic_df)
    assert 0 < model.probability(None) == model.probability("") < 0.1
    assert rows(toxicity.drop_toxic(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    ("examples", "low", "high"),
    [([], 0.099, 0.101), ([("a", 0)], 0, 0.1), ([("a", 1)], 0.5, 1)],
)
def test_falls_back_to_prior_with_too_few_labels(spark, examples, low, high):
    assert low < trained(spark, examples).probability("anything") < high


def test_training_sample_size_is_capped(spark):
    docs = documents(spark, [(n, random_text(3, n)) for n in range(50)])
    assert (
        toxicity._sample_examples(
            docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"), 7
        ).count()
        == 7
    )


def test_job_meets_recall_and_precision_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= 0.85 * (
        true_positives + false_negatives
    ) and true_positives >= 0.95 * (true_positives + false_positives)


def test_long_documents_are_flagged_only_when_containing_toxic_passage(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    model = recipe.train_toxicity_model(docs, labels)
    held_out = rows(
        docs.join(labels, "doc_id").where(recipe.is_held_out()),
        "doc_id",
        "toxic",
        "text",
    )
    non_toxic_text = "\n".join(text for _, toxic, text in held_out if not toxic)
    long_texts = [
        non_toxic_text[start : start + 250_000]
        for start in range(0, len(non_toxic_text), 250_000)
    ]
    assert len(long_texts) > 5 and max(map(model.probability, long_texts)) < 0.5
    true_positives = [
        text
        for _, toxic, text in held_out
        if toxic and len(text) < 2000 and model.probability(text) >= 0.5
    ]
    assert (
        min(
            model.probability(f"{long_texts[0]}\n{text}\n{long_texts[1]}")
            for text in true_positives[:20]
        )
        >= 0.5
    )
