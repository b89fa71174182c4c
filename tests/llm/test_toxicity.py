import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from test_text_scores import labelled_rows
from trellis.llm import toxicity
from trellis.llm.toxicity import fit_toxicity, score_toxicity


def plain_differences(counted, texts):
    """The differences by dictionaries, straight from the definition."""
    seen = {1: (Counter(), Counter()), 2: (Counter(), Counter())}
    for text, label in counted:
        words = text.split()
        seen[1][label].update(set(words))
        seen[2][label].update(set(zip(words, words[1:])))

    def ratio(expression, kind):
        n = [sum(c.values()) for c in seen[kind]]
        counts = [c[expression] for c in seen[kind]]
        common = sum(counts) / sum(n)
        if not common:
            return 0.0
        ordinary, toxic = (common + max(c - size * common - toxicity.DISCOUNT * math.sqrt(size * common + 1), 0) / size
                           for c, size in zip(counts, n))
        return math.log(toxic / ordinary)

    found = []
    for text in texts:
        words, total = text.split(), 0.0
        for before, word in zip([None, *words], words):
            pair = ratio((before, word), 2) if before else 0.0
            total += pair - ratio(before, 1) if pair else ratio(word, 1)
        found.append(total / max(len(words), 1))
    return found


@pytest.mark.parametrize("held_rows", [toxicity.HELD_ROWS, 0])
def test_differences_equal_the_definition(spark, monkeypatch, held_rows):
    monkeypatch.setattr(toxicity, "HELD_ROWS", held_rows)
    monkeypatch.setattr(toxicity, "GATHERED", 500)
    rng = random.Random(5)
    rows = [(text.replace("zwoggle", rng.choice(["zwoggle", "you zwoggle"])), label)
            for text, label in labelled_rows(4, True, 300)]
    labelled = spark.createDataFrame(rows, "text string, label int").repartition(3)
    model = fit_toxicity(labelled)
    part = F.pmod(F.xxhash64("text"), F.lit(toxicity.CALIBRATION_PART))
    counted = [tuple(r) for r in labelled.filter(part != 0).collect()]
    texts = [text for text, _ in labelled_rows(6, True, 60)] + ["zwoggle you zwoggle", "you", "", "zwoggle " * 5000]
    scores = {r.text: r.score for r in score_toxicity(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()}
    for text, difference in zip(texts, plain_differences(counted, texts)):
        step = np.sign(difference) * np.log1p(abs(difference) * 1000)
        assert scores[text] == pytest.approx(1 / (1 + math.exp(-model.slope * step - model.offset)))
    assert len({round(s, 6) for s in scores.values()}) > 10


def test_no_text_is_moved_for_scores_alone(spark, docs, monkeypatch):
    monkeypatch.setattr(toxicity, "HELD_ROWS", 0)
    model = fit_toxicity(spark.createDataFrame(labelled_rows(1, True), "text string, label int"))
    plan = score_toxicity(docs, model).select("doc_id", "score")._jdf.queryExecution().optimizedPlan().toString()
    join = plan[plan.index("Join LeftOuter"):].split("\n")[1]
    assert score_toxicity(docs, model).count() == docs.count()
    assert "Project" in join and "text#" not in join.split("md5")[0]
