import random

import numpy as np
import pytest

from corpus import with_repeats_and_null_ids
from trellis.llm.quality import FEATURES, QualityModel, fit_quality, score_quality
from trellis.llm.toxicity import fit_toxicity, score_toxicity


def labelled_rows(seed, insult, n=400):
    """Texts made up for the test: every fourth one holds an invented insult, or shouted signs."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"{rng.choice('bdfgk')}{rng.choice('aeiou')}{rng.choice('lmnrst')}" for _ in range(rng.randrange(20, 200))]
        marked = i % 4 == 0
        if marked and insult:
            words[rng.randrange(len(words))] = "zwoggle"
        elif marked:
            words[10:20] = [w.upper() + "!!" for w in words[10:20]]
        rows.append((" ".join(words), int(marked if insult else not marked)))
    return rows


def accuracy(spark, score, model, rows):
    docs = spark.createDataFrame(rows, "text string, label int")
    return np.mean([r.predicted == r.label for r in score(docs, model).collect()])


@pytest.mark.parametrize("fit, score, insult", [(fit_toxicity, score_toxicity, True), (fit_quality, score_quality, False)])
def test_held_out_accuracy_and_odd_rows(spark, docs, no_docs, fit, score, insult):
    model = fit(spark.createDataFrame(labelled_rows(1, insult), "text string, label int").repartition(3))
    assert accuracy(spark, score, model, labelled_rows(2, insult)) > 0.95
    many = with_repeats_and_null_ids(docs)
    found = score(many, model)
    assert sorted(found.columns) == sorted(many.columns + ["predicted"])
    by_text = {}
    for r in found.collect():
        assert 0 <= r.score <= 1
        assert by_text.setdefault(r.text, r.score) == pytest.approx(r.score)
    assert score(no_docs, model).count() == 0


@pytest.mark.parametrize("fit, score", [(fit_toxicity, score_toxicity), (fit_quality, score_quality)])
def test_without_labelled_rows(spark, docs, fit, score):
    model = fit(spark.createDataFrame([], "text string, label int"))
    assert all(0 <= r.score <= 1 for r in score(docs, model).collect())


def test_quality_gradients():
    rng = np.random.default_rng(3)
    model, starts, labels = QualityModel.start(1), np.array([0, 2, 3]), np.array([1.0, 0.0, 1.0])
    model.score[:] = rng.normal(size=model.score.shape)
    passages = rng.random((7, FEATURES))

    def loss():
        p = model.forward(passages, starts)["p"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for weight, slope in zip(model.weights(), model.gradients(passages, starts, labels)):
        at = tuple(rng.integers(0, n) for n in weight.shape)
        weight[at] += 1e-5
        above = loss()
        weight[at] -= 2e-5
        below = loss()
        weight[at] += 1e-5
        assert slope[at] == pytest.approx((above - below) / 2e-5, abs=1e-6)
