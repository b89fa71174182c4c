import random

from corpus import with_repeats_and_null_ids
from trellis.llm.language import fit_languages, identify_languages

# Syllables of languages made up for the test; "no" and "sv" share most of theirs, as do "it" and "es".
SYLLABLES = {"no": "ska vik øre ken det gjø", "sv": "ska vik öre ken det gjö", "it": "gli one che ura tta zza",
             "es": "llo one que ura cho ñez", "tlh-x": "qap laH bat leh wIj chu"}


def texts(seed, n):
    rng = random.Random(seed)
    return [(" ".join("".join(rng.choices(parts.split(), k=rng.randrange(1, 4))) for _ in range(rng.randrange(4, 40))), lang)
            for lang, parts in SYLLABLES.items() for _ in range(n)]


def test_held_out_accuracy_and_odd_rows(spark, docs, no_docs):
    schema = "text string, lang string"
    odd = [(None, "no"), ("", "sv"), ("123 456", "it"), ("ska vik", None), ("ska vik", None)]
    model = fit_languages(spark.createDataFrame(texts(1, 60) + odd, schema), sample=250)
    assert sorted(map(sorted, model.families.values())) == [["es", "it"], ["no", "sv"], ["tlh-x"]]
    found = identify_languages(spark.createDataFrame(texts(2, 40), schema), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.95 * len(found)
    many = with_repeats_and_null_ids(docs)
    answers = {}
    for r in identify_languages(many, model).collect():
        assert 0 <= r.score <= 1 and answers.setdefault(r.text, (r.lang_pred, r.score)) == (r.lang_pred, r.score)
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
    assert identify_languages(no_docs, model).count() == 0


def test_one_language_or_none(spark):
    rows = spark.createDataFrame([("ska vik", "no")], "text string, lang string")
    assert identify_languages(rows, fit_languages(rows)).first().lang_pred == "no"
    assert identify_languages(rows, fit_languages(rows.limit(0))).first().lang_pred == "und"
