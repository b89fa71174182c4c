"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages of `PASSAGE` words. Each passage is encoded, gated attention
weighs the passages against each other, and the weighted sum of their codes is scored. Only
documents have labels: the weights that point to the telling passages are learned from those
(Ilse, Tomczak and Welling, 2018).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE = 64
# Passages scored together: more take memory and save no time.
PASSAGES_AT_ONCE = 4_000
CODE = 24
# Kinds of characters: small letters, capitals, digits, blanks, line breaks, sentence signs, brackets
# and quotes, other ASCII signs, everything beyond ASCII.
KINDS = 9
FEATURES = KINDS * KINDS + 4


def _kinds() -> np.ndarray:
    kinds = np.full(128, 7)
    kinds[[9, 11, 12, 13, 32]] = 3
    for kind, signs in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "",
                                  "\n", ".,;:?-", "()[]\"'")):
        kinds[[ord(sign) for sign in signs]] = kind
    return kinds


def describe_passages(text: str | None) -> np.ndarray:
    """A row of FEATURES numbers per passage: which kinds of characters follow each other, and how words vary.

    A text without words is one passage of zeros.
    """
    words = (text or "").split(" ")
    kinds, rows = _kinds(), []
    for start in range(0, len(words), PASSAGE):
        part = words[start:start + PASSAGE]
        points = np.frombuffer(" ".join(part).encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(points):
            continue
        kind = np.where(points < 128, kinds[np.minimum(points, 127)], 8)
        pairs = np.bincount(kind[:-1] * KINDS + kind[1:], minlength=KINDS * KINDS)
        distinct = len(set(part)) / len(part)
        rows.append(np.concatenate((np.sqrt(pairs / len(points)), (
            distinct, distinct * distinct, min(len(points) / len(part), 40) / 10, len(part) / PASSAGE))))
    return np.array(rows, np.float32) if rows else np.zeros((1, FEATURES), np.float32)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights: passage encoder, both sides of the attention gate, attention and document score."""

    encoder: np.ndarray    # FEATURES + 1 x CODE
    content: np.ndarray    # CODE x CODE
    gate: np.ndarray       # CODE x CODE
    attention: np.ndarray  # CODE
    score: np.ndarray      # CODE + 1

    @staticmethod
    def start(seed: int = 0) -> QualityModel:
        rng = np.random.default_rng(seed)
        return QualityModel(rng.normal(0, 0.3, (FEATURES + 1, CODE)), rng.normal(0, 0.2, (CODE, CODE)),
                            rng.normal(0, 0.2, (CODE, CODE)), rng.normal(0, 0.2, CODE), np.zeros(CODE + 1))

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Every step for the documents whose passages begin at `starts`; `p` holds their scores."""
        x = np.concatenate((passages, np.ones((len(passages), 1), passages.dtype)), axis=1)
        code = np.tanh(x @ self.encoder)
        content, gate = np.tanh(code @ self.content), _sigmoid(code @ self.gate)
        weight = np.exp(np.clip((content * gate) @ self.attention, -30, 30))
        sizes = np.diff(np.append(starts, len(passages)))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        bag = np.add.reduceat(weight[:, None] * code, starts, axis=0)
        return {"x": x, "code": code, "content": content, "gate": gate, "weight": weight, "bag": bag,
                "sizes": sizes, "p": _sigmoid(bag @ self.score[:-1] + self.score[-1])}

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, in the order of the weights."""
        f = self.forward(passages, starts)
        error = (f["p"] - labels) / len(labels)
        to_bag = np.repeat(error[:, None] * self.score[:-1], f["sizes"], axis=0)
        to_weight = (to_bag * f["code"]).sum(1)
        mean = np.repeat(np.add.reduceat(f["weight"] * to_weight, starts), f["sizes"])
        to_logit = f["weight"] * (to_weight - mean)
        gated = to_logit[:, None] * self.attention
        to_content = gated * f["gate"] * (1 - f["content"] ** 2)
        to_gate = gated * f["content"] * f["gate"] * (1 - f["gate"])
        to_code = to_bag * f["weight"][:, None] + to_content @ self.content.T + to_gate @ self.gate.T
        return [f["x"].T @ (to_code * (1 - f["code"] ** 2)), f["code"].T @ to_content, f["code"].T @ to_gate,
                (f["content"] * f["gate"]).T @ to_logit, np.append(f["bag"].T @ error, error.sum())]

    def weights(self) -> list[np.ndarray]:
        return [self.encoder, self.content, self.gate, self.attention, self.score]


def _bags(described: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = [len(bag) for bag in described]
    return np.concatenate(described), np.cumsum([0, *sizes[:-1]])


def fit_quality(labelled: DataFrame, rounds: int = 30, batch: int = 64, seed: int = 0,
                passages: int = 128) -> QualityModel:
    """Learn from `labelled` (text, label), whose rows the caller has bounded; label 1 is good.

    The passages are described by Spark tasks and the few thousand weights are learned from
    their descriptions here, by Adam. A text with more than `passages` passages gives that many,
    spread evenly from its first to its last, so the memory needed doesn't grow with the texts'
    lengths. Without rows every text scores 0.5.
    """
    def sample(text):
        found = describe_passages(text)
        return found if len(found) <= passages else found[np.linspace(0, len(found) - 1, passages).astype(int)]

    def described(batches):
        for rows in batches:
            yield pd.DataFrame({"bag": [sample(text).tobytes() for text in rows["text"]],
                                "label": rows["label"]})

    found = labelled.mapInPandas(described, "bag binary, label int").toArrow().to_pydict()
    model, rng = QualityModel.start(seed), np.random.default_rng(seed)
    order = sorted(range(len(found["bag"])), key=lambda i: (found["bag"][i], found["label"][i]))
    bags = [np.frombuffer(found["bag"][i], np.float32).reshape(-1, FEATURES) for i in order]
    labels = np.array([found["label"][i] for i in order], float)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights()]
    steps, last = 0, rounds * -(-len(bags) // batch)
    for _ in range(rounds):
        shuffled = rng.permutation(len(bags))
        for start in range(0, len(bags), batch):
            chosen = shuffled[start:start + batch]
            steps += 1
            rate = 0.01 * (1 - steps / (last + 1))
            slopes = model.gradients(*_bags([bags[i] for i in chosen]), labels[chosen])
            for weight, slope, (mean, square) in zip(model.weights(), slopes, moments):
                slope = slope + 1e-4 * weight
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                weight -= rate * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.999 ** steps)) + 1e-8)
    return model


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """`docs` with `score`, the probability from 0 to 1 that `text` is good, and `predicted`, 1 from `threshold` on.

    Rows are scored one by one by their text alone: repeats get equal scores and a null text
    counts as empty. Columns named like an added one are replaced.
    """
    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        scores, held, passages = [], [], 0
        for text in texts:
            held.append(describe_passages(text))
            passages += len(held[-1])
            if passages > PASSAGES_AT_ONCE:
                scores.append(model.forward(*_bags(held))["p"])
                held, passages = [], 0
        if held:
            scores.append(model.forward(*_bags(held))["p"])
        return pd.Series(np.concatenate(scores) if scores else [], dtype=float)

    return (docs.withColumn("score", probability(F.col("text").cast("string")))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
