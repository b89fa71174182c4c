"""Personal data in texts: fixed patterns, and phone numbers that only weak evidence gives away.

E-mail and IP addresses, payment card numbers and international phone numbers follow patterns and
checks. National phone numbers have no such form, so three labelers vote on every number of a
phone's length: its shape, known dialling codes, and words like "call" before it. No labeler is
trusted: expectation-maximisation estimates from their agreement how reliable each is, and what
it concludes about each number trains a naive Bayes classifier on the numbers' form, which
decides together with the votes.

Everything is a DataFrame operation inside the rows of the texts. Only counts per combination of
votes and form, a few hundred at most, leave them to be fitted.
"""

from __future__ import annotations

from collections import defaultdict
from math import log, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.columns import let, without_columns

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers keep matching linear in the text and never change what matches: what
# follows each of them can't begin with a character that it takes.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OCTETS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

BLOCK_MATCHES = 100

# Digit groups as phone numbers are written: an area code, then one to three groups.
SHAPE = (r"(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /.-]|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{3,5}"
         r"|(?:\(0[0-9]{2,4}\) ?|0[0-9]{2,4}[ /-])[0-9]{5,8}")
PHONE_SHAPE = rf"^(?:{SHAPE})$"
# A number that is written like a phone number ends there; others go on over single signs.
NUMBER = rf"(?<![0-9A-Za-z+.-])(?:(?:{SHAPE})(?![0-9])|\(?[0-9]++(?:(?:\) ?|[\x20.-])[0-9]++)*+)"
PHONE_WORDS = r"(?i)(phone|phone number|call|tel|mobile|cell|fax|telefon|anruf|téléphone|appel|teléfono|llama)[^A-Za-z0-9]{0,3}$"
# Dialling codes that are free to call or set aside for examples.
DIALLING_CODES = ("800", "833", "844", "855", "866", "877", "888", "900", "555", "0800", "0900")


def spans(text: Column, pattern: str) -> Column:
    """Array of (start, end, match) of the leftmost matches that don't overlap, in characters from 0."""
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def place(pieces, first):  # what lies before each match, and the match; the text after the last has none
        return F.aggregate(
            pieces, F.struct(first.alias("at"), none.alias("out")),
            lambda sofar, piece: F.when(piece["match"].isNull(), sofar).otherwise(let(
                sofar["at"] + F.char_length(piece["before"]), lambda start: let(
                    start + F.char_length(piece["match"]), lambda end: F.struct(
                        end.alias("at"), F.array_append(sofar["out"], F.struct(
                            start.alias("start"), end.alias("end"), piece["match"].alias("match"))).alias("out"))))))["out"]

    def place_blocks(blocks):
        def length(block):
            return F.aggregate(block, F.lit(0), lambda sum_, piece: sum_ + F.char_length(piece["before"])
                               + F.coalesce(F.char_length(piece["match"]), F.lit(0)))
        firsts = F.aggregate(
            blocks, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out")),
            lambda sofar, block: F.struct((sofar["at"] + length(block)).alias("at"),
                                          F.array_append(sofar["out"], sofar["at"]).alias("out")))["out"]
        return F.flatten(F.zip_with(blocks, firsts, place))

    def in_blocks(pieces):  # appending copies what is there, so arrays are kept short until the end
        return F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK_MATCHES)), lambda i: F.slice(pieces, i, BLOCK_MATCHES))

    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda before, match: F.struct(before.alias("before"), match.alias("match")))
    return F.when(text.rlike(pattern), let(let(pieces, in_blocks), place_blocks)).otherwise(none)


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has the check digit of a payment card."""
    def value(i):
        digit = F.substring(number, F.length(number) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), lambda sum_, i: sum_ + value(i)) % 10 == 0


CHECKS = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(OCTETS),
    "card": lambda m: let(digits(m), lambda d: F.when(F.length(d).between(16, 19), passes_luhn(d)).otherwise(False)),
    "phone": lambda m: F.length(digits(m)).between(8, 15),
}


def base_spans(text: Column) -> Column:
    """Struct of one array of spans for each kind."""
    def checked(kind):
        return F.filter(spans(text, PATTERNS[kind]), lambda span: CHECKS[kind](span["match"]))

    return F.struct(*[checked(kind).alias(kind) for kind in KINDS])


def without_base_spans(text: Column) -> Column:
    """`text` with an x for every character that a pattern has already found."""
    def crossed_out(text, kind):
        def piece(before, match):
            hidden = F.when(CHECKS[kind](match), F.repeat(F.lit("x"), F.char_length(match))).otherwise(match)
            return F.concat(before, F.coalesce(hidden, F.lit("")))
        pieces = F.zip_with(F.split(text, PATTERNS[kind], -1), F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)), piece)
        return F.when(text.rlike(PATTERNS[kind]), F.array_join(pieces, "")).otherwise(text)

    def hide(text, kind):
        return let(text, lambda t: crossed_out(t, kind))

    for kind in KINDS:
        text = hide(text, kind)
    return text


def candidates(text: Column) -> Column:
    """Numbers of a phone's length outside the base spans: (start, end, votes, form).

    `votes` has a bit per labeler: shape 1, dialling code 2, context 4.
    """
    def judged(span):
        number = digits(span["match"])
        before = F.substring(text, F.greatest(span["start"] - 15, F.lit(1)), F.least(span["start"], F.lit(16)))
        votes = (span["match"].rlike(PHONE_SHAPE).cast("int")
                 + 2 * F.coalesce(F.regexp_extract(number, r"^(0?[0-9]{3})", 1).isin(*DIALLING_CODES), F.lit(False)).cast("int")
                 + 4 * before.rlike(PHONE_WORDS).cast("int"))
        signs = F.least(F.char_length(span["match"]) - F.length(number), F.lit(5))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), votes.alias("votes"),
                        (F.length(number) * 6 + signs).alias("form"))

    free = F.filter(let(without_base_spans(text), lambda left: spans(left, NUMBER)), lambda span: F.length(digits(span["match"])).between(7, 15)
                    & ~span["match"].rlike(r"^[0-9]+(\.[0-9]+)+$"))
    return F.transform(free, judged)


def estimate_reliability(counts: dict[int, int], labelers: int = 3, rounds: int = 100) -> dict[int, float]:
    """Probability that a candidate is a phone number, for each combination of votes.

    Expectation-maximisation over the counts of combinations. Labelers start as right in four of
    five cases, which also weighs as ten observed candidates, so that rare votes prove little.
    """
    patterns = range(1 << labelers)
    share, right = 0.2, [(0.8, 0.8)] * labelers  # of phone numbers voted for, of others voted against
    chance = {}
    for _ in range(rounds):
        for votes in patterns:
            yes = share * prod(r if votes >> i & 1 else 1 - r for i, (r, _) in enumerate(right))
            no = (1 - share) * prod(1 - s if votes >> i & 1 else s for i, (_, s) in enumerate(right))
            chance[votes] = yes / (yes + no)
        total = sum(counts.values())
        phones = sum(n * chance[v] for v, n in counts.items())
        share = (phones + 2) / (total + 10)
        right = [((sum(n * chance[v] for v, n in counts.items() if v >> i & 1) + 8) / (phones + 10),
                  (sum(n * (1 - chance[v]) for v, n in counts.items() if not v >> i & 1) + 8) / (total - phones + 10))
                 for i in range(labelers)]
    return chance


def train_span_classifier(counts: dict[tuple[int, int], int]) -> tuple[dict[int, float], dict[int, float]]:
    """Log-odds for each combination of votes, and what each form adds, from counts by (votes, form)."""
    by_votes, forms = defaultdict(int), defaultdict(lambda: [1.0, 1.0])
    for (votes, _), n in counts.items():
        by_votes[votes] += n
    chance = estimate_reliability(by_votes)
    for (votes, form), n in counts.items():
        forms[form][0] += n * chance[votes]
        forms[form][1] += n * (1 - chance[votes])
    phones, others = (sum(pair[i] for pair in forms.values()) or 1 for i in (0, 1))
    return ({votes: log(p / (1 - p)) for votes, p in chance.items()},
            {form: log(yes / phones) - log(no / others) for form, (yes, no) in forms.items()})


def find_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with `base`, a struct of the spans of each of KINDS, and `added`, further phone numbers.

    Spans have start and end in characters from 0, end exclusive, in order of start. A null text is
    empty and has none. Every row is judged by its own text, with the classifier trained on all
    of them. Columns named like an added one are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = (docs.select(F.struct(*without_columns(docs, {"base", "added"})).alias("row"), text.alias("body"))
              .withColumn("base", base_spans(F.col("body")))
              .withColumn("numbers", candidates(F.col("body"))))
    seen = judged.select(F.explode("numbers").alias("n")).groupBy("n.votes", "n.form").count().collect()
    odds, forms = train_span_classifier({(r["votes"], r["form"]): r["count"] for r in seen})

    def table(values):
        return F.create_map(*[F.lit(x) for pair in values.items() for x in pair]) if values else F.lit(None).cast("map<int,double>")

    added = F.filter("numbers", lambda n: F.coalesce(
        F.element_at(table(odds), n["votes"]) + F.element_at(table(forms), n["form"]), F.lit(-1.0)) > 0)
    return judged.select("row.*", "base", F.transform(added, lambda n: F.struct(n["start"], n["end"])).alias("added"))
