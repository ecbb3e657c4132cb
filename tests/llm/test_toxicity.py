"""These tests use made-up words as placeholders for toxic terms."""

import math
import random
from functools import partial

import numpy as np
import pytest

from tablekeeper.llm import toxicity
from tablekeeper.llm.toxicity import (
    TrainingConfig,
    corpus_risk,
    fit_positive_unlabelled,
    score_toxicity,
    train_toxicity_model,
)
from tests.building import create_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

INSULTS = ["grux", "Blorg!", "snarfling", "snarfish"]


def test_detects_unlabelled_toxic_documents(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {INSULTS[doc_id % 4] * (doc_id % 5 == 0)}",
        )
        for doc_id in range(800)
    ]
    hard_positives = [(1000, generate_text(0, 50_000) + " grux"), (1001, "SNARFERS")]
    docs_df = with_clashing_columns(
        documents(spark, rows + hard_positives + make_edge_case_rows())
    )
    positive_ids_df = spark.createDataFrame(
        [(doc_id,) for doc_id in [*range(0, 300, 5), 0, None, 7777]], "doc_id bigint"
    )
    model = train_toxicity_model(
        docs_df, positive_ids_df, 0.2, TrainingConfig(max_examples=50)
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows + hard_positives + make_edge_case_rows())
    assert [doc_id for doc_id in range(800) if scores[doc_id] >= 0.5] == list(
        range(0, 800, 5)
    )
    assert scores[1000] > 0.5 and scores[1001] > 0.5
    assert scores[900] == scores[901] == min(scores.values()) > 0


def test_risk_gradients_and_scores_match_per_document_reference(spark, monkeypatch):
    rng, prior, captured = random.Random(0), 0.1, {}
    texts = [
        f"ka {' '.join(rng.choices(['grux', 'blorg', 'ri'], k=2)) * (doc_id % 10 == 0)}"
        for doc_id in range(60_000)
    ]
    positive_ids = range(0, 9000, 10)

    def fake_fit(risk_fn, num_terms, *_):
        captured["values"] = params = np.append(np.linspace(0.2, 0.9, num_terms), -2)
        captured["risk"] = risk_fn(params)
        return params[:-1], params[-1]

    monkeypatch.setattr(toxicity, "fit_positive_unlabelled", fake_fit)
    docs_df = documents(spark, list(enumerate(texts)))
    model = train_toxicity_model(
        docs_df,
        create_df(spark, "doc_id bigint", [(doc_id,) for doc_id in positive_ids]),
        prior,
    )
    terms = model.terms.to_pylist()
    expected_scores = []
    negative_risk = 0
    negative_risk_gradient = 0
    positive_risk_gradient = 0
    for doc_id, text in enumerate(texts):
        features = np.array(
            [*(term.removesuffix("+") in text.split() for term in terms), True]
        )
        expected_scores.append(
            score := 1 / (1 + math.exp(-(features @ captured["values"])))
        )
        positive_weight = prior / len(positive_ids) * (doc_id in positive_ids)
        negative_risk -= (1 / len(texts) - positive_weight) * math.log(1 - score)
        negative_risk_gradient += (1 / len(texts) - positive_weight) * score * features
        positive_risk_gradient -= positive_weight * (1 - score) * features
    assert terms == ["blorg", "blorg+", "grux", "grux+", "ri", "ri+"]
    assert np.hstack(captured["risk"]) == pytest.approx(
        np.hstack([negative_risk, negative_risk_gradient, positive_risk_gradient])
    )
    assert np.allclose(
        [score for _, score in sorted(score_toxicity(docs_df, model).collect())],
        expected_scores,
    )


def test_vocabulary_includes_all_discriminative_terms(spark):
    chars = generate_text("many", 400_000).replace(" ", "")
    toxic_text = " ".join({chars[i : i + 30] for i in range(0, len(chars), 100)})
    docs_df = documents(
        spark, [(doc_id, toxic_text if doc_id < 5 else "pa") for doc_id in range(100)]
    )
    model = train_toxicity_model(
        docs_df, docs_df.filter("doc_id < 5"), 0.05, TrainingConfig(steps=1)
    )
    assert (
        set(toxic_text.split()) <= set(model.terms.to_pylist())
        and len(toxic_text.split()) > 20_000
    )


def test_overfitting_does_not_drive_negative_class_risk_far_below_zero(spark):
    rows = [([term], 0.0, 0.3 / 400) for term in range(400)] + [([], 1.0, 0.0)]
    term_sets_df = create_df(
        spark, "terms array<bigint>, unlabelled double, toxic double", rows
    )
    risk_fn = partial(corpus_risk, term_sets_df.coalesce(1))
    weights, bias = fit_positive_unlabelled(
        risk_fn, 400, 0.3, 400, TrainingConfig(sparsity=0)
    )
    assert weights.min() > 0 and risk_fn(np.append(weights, bias)).harmless > -0.06


def test_scores_equal_prior_without_positive_examples(spark):
    docs_df = documents(spark, [(1, "grux"), (2, None)])
    scored_rows = score_toxicity(
        docs_df, train_toxicity_model(docs_df, docs_df.limit(0), 0.1)
    ).collect()
    assert [score for _, score in scored_rows] == pytest.approx([0.1, 0.1])


def test_rejects_invalid_prior(spark):
    with pytest.raises(ValueError):
        train_toxicity_model(documents(spark, []), documents(spark, []), 1)
