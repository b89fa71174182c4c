"""Language identification in two steps: the language family first, then the language within it.

Texts are described by how often their runs of one to three letters occur. Families differ in most
of these, so one linear support vector machine per family finds it. Related languages share most
of them; for each two languages of a family a machine of their own has learned just what
tells those two apart, and the language that wins most of its duels is the answer.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Language families by ISO 639-1 code; a language that is in none is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi", "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk", "Baltic": "lt lv", "Celtic": "br cy ga gd", "Uralic": "et fi hu",
    "Indo-Aryan": "bn gu hi mr ne pa si ur", "Iranian": "fa ku ps tg", "Turkic": "az kk ky tr tk tt uz",
    "Dravidian": "kn ml ta te", "Semitic": "am ar he mt", "Malayo-Polynesian": "id jv mg ms tl", "Chinese": "zh",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

FEATURES = 1 << 12
LETTER = re.compile(r"[^\W\d_]")
# Characters described at a time; the longest text needs no more memory than this many.
PIECE = 1_000_000
UNKNOWN = "und"
SAMPLE = 4_000
MOST_LANGUAGES = 100


def describe_text(text: str | None) -> np.ndarray:
    """Square roots of the shares of letter runs by hash, so that the squares add up to 1 for each length of run."""
    counts = np.zeros((3, FEATURES))
    text = text or ""
    for start in range(0, len(text), PIECE):
        points = np.frombuffer(text[start:start + PIECE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        points = np.where((points > 96) & (points < 123) | (points > 127), points, 32).astype(np.uint64)
        points = points[(points != 32) | (np.append(0, points[:-1]) != 32)]  # one blank between words
        run = np.zeros(len(points), np.uint64)
        for length in range(3):
            run = (run[:len(points) - length] + points[length:]) * np.uint64(0x9E3779B97F4A7C15)
            counts[length] += np.bincount((run >> np.uint64(52)).astype(np.int64), minlength=FEATURES)
            run = run[:-1]
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(shares.sum(axis=0) / 3).astype(np.float32)


def train_machine(x: np.ndarray, sides: np.ndarray, penalty: float = 1e-4, rounds: int = 200) -> np.ndarray:
    """Weights and offset of a linear support vector machine with squared hinge loss; `sides` are -1 and 1.

    Both sides weigh the same however many rows they have. Found by accelerated gradient descent.
    """
    x = np.concatenate((x, np.ones((len(x), 1), x.dtype)), axis=1)
    share = np.where(sides > 0, 0.5 / max((sides > 0).sum(), 1), 0.5 / max((sides < 0).sum(), 1)).astype(x.dtype)
    rate = 1 / (2 * 2 + penalty)  # no row is longer than the square root of 2
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    for i in range(rounds):
        short = np.maximum(1 - sides * (x @ ahead), 0) * sides * share
        step = ahead - rate * (penalty * ahead - 2 * (short @ x))
        ahead = step + i / (i + 3) * (step - weights)
        weights = step
    return weights


@dataclass
class LanguageModel:
    """Machines by family, and by pair of languages of one family."""

    families: dict[str, list[str]]
    of_family: dict[str, np.ndarray]
    of_pair: dict[tuple[str, str], np.ndarray]

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language, and how sure it is from 0 to 1."""
        if not self.families or not LETTER.search(text or ""):
            return UNKNOWN, 0.0
        x = np.append(describe_text(text), np.float32(1))
        margins = {family: float(x @ machine) for family, machine in self.of_family.items()}
        family = max(sorted(margins), key=margins.get) if margins else next(iter(self.families))
        sure = _logistic(margins.get(family, 4.0))
        languages = self.families[family]
        wins = {language: [0, 0.0] for language in languages}
        for one, other in combinations(languages, 2):
            margin = float(x @ self.of_pair[one, other])
            wins[one if margin > 0 else other][0] += 1
            wins[one][1] += margin
            wins[other][1] -= margin
        found = max(languages, key=wins.get)
        return found, sure * _logistic(wins[found][1] / (len(languages) - 1) if len(languages) > 1 else 4.0)


def _logistic(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(4 * margin, -30, 30))))


def fit_languages(labelled: DataFrame, sample: int = SAMPLE, family_of: dict[str, str] = FAMILY_OF) -> LanguageModel:
    """Learn from `labelled` (text, lang) with at most `sample` rows, as many of each language as of any other.

    Only the MOST_LANGUAGES languages with the most rows are learned; null languages and texts without
    letters are left out. Which rows are taken depends on their texts alone. A language's family is looked up by
    what stands before the first hyphen or underscore. Without rows every text is unknown.
    """
    labelled = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    languages = sorted(r["lang"] for r in labelled.groupBy("lang").count()
                       .orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect())
    if not languages:
        return LanguageModel({}, {}, {})
    first = Window.partitionBy("lang").orderBy("draw", "length")
    chosen = (labelled.filter(F.col("lang").isin(languages))
              .withColumn("draw", F.xxhash64("text")).withColumn("length", F.char_length("text")))
    # texts are found again by checksum and length, so that only those are sorted
    keys = (chosen.select("lang", "draw", "length").distinct().withColumn("at", F.row_number().over(first))
            .filter(F.col("at") <= sample // len(languages)).drop("at"))
    rows = chosen.join(F.broadcast(keys), ["lang", "draw", "length"]).dropDuplicates(["lang", "draw", "length"])

    def described(batches):
        for batch in batches:
            yield pd.DataFrame({"x": [describe_text(text).tobytes() for text in batch["text"]], "lang": batch["lang"]})

    found = rows.select("text", "lang").mapInPandas(described, "x binary, lang string").toPandas().sort_values(["lang", "x"])
    x = np.frombuffer(b"".join(found["x"]), np.float32).reshape(-1, FEATURES)
    lang = found["lang"].to_numpy()
    families: dict[str, list[str]] = {}
    for language in languages:
        families.setdefault(family_of.get(re.split("[-_]", language.lower())[0], language), []).append(language)
    of_family = {family: train_machine(x, np.where(np.isin(lang, members), 1.0, -1.0).astype(np.float32))
                 for family, members in families.items()} if len(families) > 1 else {}
    of_pair = {}
    for members in families.values():
        for one, other in combinations(members, 2):
            both = np.isin(lang, (one, other))
            of_pair[one, other] = train_machine(x[both], np.where(lang[both] == one, 1.0, -1.0).astype(np.float32))
    return LanguageModel(families, of_family, of_pair)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with `lang_pred`, the language of `text`, and `score`, how sure it is from 0 to 1.

    Texts are read whole. A null text or one without a letter is "und" with score 0; repeated rows get the same
    answer. Columns named like an added one are replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.identify(text) for text in texts], columns=["lang_pred", "score"])

    return (docs.drop("lang_pred", "score").withColumn("found_language", identify(F.col("text").cast("string")))
            .select("*", "found_language.*").drop("found_language"))
