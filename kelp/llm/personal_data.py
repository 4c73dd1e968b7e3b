"""Personal data in texts: strict forms, and weaker hints that are weighed together.

Addresses, card and phone numbers that follow a strict form are always
reported. Other strings that could be contact or account data (numbers in
groups, written-out mail addresses) are voted on by three labelers: their form,
a list of known endings and prefixes, and the words before them. How reliable
each labeler is, is estimated by expectation-maximisation from the counts of
their combined votes; the resulting probabilities train the classifier that
decides on every span. Everything runs in built-in functions; only counts per
combination, of fixed number, pass the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.llm.spans import apart, count_of, match_spans, written
from kelp.llm.texts import read_table, whole_text
from kelp.sources.outputs import materialize

#: Strict forms in the order in which they are listed. A mail address begins where its run of characters does or
#: where the last match ended, which keeps long runs without an "@" linear.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Strings that may be personal: grouped numbers, and addresses with the sign written out.
CANDIDATES = (
    r"(?<![0-9A-Za-z.+-])(?:\([0-9]{3}\)\x20?[0-9]{3}-[0-9]{4}|[0-9]{3}[-.][0-9]{2,3}[-.][0-9]{4})(?![0-9A-Za-z-])"
    r"|(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+\x20?(?:\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,63}+(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]{1,63}+)++"
)

#: Known endings of addresses, and prefixes of numbers for services or examples rather than persons.
ENDINGS = r"(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|ch|at|it|nl)$"
SERVICE_NUMBERS = r"^\(?(?:000|800|888|877|866|900|999)\D"

#: Words before contact and account data, and words before other numbers.
PERSONAL_WORDS = r"(?i)\b(?:call|phone|tel|mobile|cell|fax|reach|contact|mail|e-mail|email|write|ssn|social|security|account|me|my|is)\b[^\n]{0,12}$"
OTHER_WORDS = r"(?i)\b(?:isbn|issn|version|part|order|model|section|serial|page|no|article)\b[^\n]{0,12}$"

#: Labelers, and how reliable each is held to be at first. The words before a number tell more than its form.
LABELERS = {"form": 0.7, "list": 0.85, "context": 0.9}
#: Groups that the words before spans fall into, for the classifier.
WORD_GROUPS = 256
BEFORE = 30


def passes_luhn(value: Column) -> Column:
    """Whether the digits in ``value`` pass the check of card numbers."""
    digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), "")
    sums = F.transform(
        F.filter(digits, lambda d: d != ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int"))),
    )
    return F.aggregate(sums, F.lit(0), lambda total, x: total + x) % 10 == 0


def _strict(spans: Column, kind: str) -> Column:
    """The spans of a form that also meet its rule."""

    def digits(s: Column) -> Column:
        return F.length(F.regexp_replace(s["value"], "[^0-9]", ""))

    rules = {
        "ip": lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": lambda s: digits(s).between(13, 19) & passes_luhn(s["value"]),
        "phone": lambda s: digits(s).between(9, 15),
    }
    return F.filter(spans, rules[kind]) if kind in rules else spans


def _votes(span: Column) -> dict[str, Column]:
    """Each labeler's vote on a span: 1 personal, -1 not, 0 undecided."""
    value, before = span["value"], span["before"]
    address = value.rlike("(?i)[(\\[]at")
    return {
        "form": F.when(address | value.rlike(r"^(?:\(|[0-9]{3}-[0-9]{2,3}-)"), 1).when(value.contains("."), -1).otherwise(0),
        "list": F.when(address & value.rlike(ENDINGS), 1).when(~address & value.rlike(SERVICE_NUMBERS), -1).otherwise(0),
        "context": F.when(before.rlike(OTHER_WORDS), -1).when(before.rlike(PERSONAL_WORDS), 1).otherwise(0),
    }


def estimate(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span with these votes is personal, by expectation-maximisation.

    ``counts`` has the number of spans per combination of votes. A labeler's
    reliability is the share of its votes that are right, for personal spans
    and for others apart, so one that always votes the same tells nothing.
    What it starts with is worth ten votes each, so that few spans cannot
    overturn it.
    """
    first = list(LABELERS.values())
    right, share = {1: first[:], -1: first[:]}, 0.5
    odds: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = share, 1 - share
            for i, vote in enumerate(votes):
                if vote:
                    yes *= right[1][i] if vote > 0 else 1 - right[1][i]
                    no *= right[-1][i] if vote < 0 else 1 - right[-1][i]
            odds[votes] = yes / (yes + no)
        share = (sum(n * odds[v] for v, n in counts.items()) + 5) / (sum(counts.values()) + 10)
        for truth, rates in right.items():
            weight = {v: n * (odds[v] if truth > 0 else 1 - odds[v]) for v, n in counts.items()}
            for i, start in enumerate(first):
                cast, agreed = (sum(w for v, w in weight.items() if v[i] in votes) for votes in ((1, -1), (truth,)))
                rates[i] = (agreed + 10 * start) / (cast + 10)
    return odds


def _features(span: Column) -> dict[str, Column]:
    """What the classifier sees of a span; each has a few values."""
    value, votes = span["value"], _votes(span)
    shape = F.regexp_replace(F.regexp_replace(value, "[0-9]+", "9"), "[A-Za-z]+", "a")
    word = F.lower(F.regexp_extract(span["before"], r"(\p{L}+)[^\p{L}]*$", 1))
    return {
        "shape": F.when(value.rlike("(?i)[(\\[]at"), "address").otherwise(shape),
        "word": F.pmod(F.xxhash64(word), F.lit(WORD_GROUPS)).cast("string"),
        "list": votes["list"].cast("string"),
        "context": votes["context"].cast("string"),
    }


def train(candidates: DataFrame) -> dict[tuple[str, str], float]:
    """Log odds of a naive Bayes classifier, per feature and value, from rows ``span``.

    Its soft labels are the labelers' combined probabilities. Under ``("", "")``
    stand the log odds of the classes themselves.
    """
    votes = _votes(F.col("span"))
    rows = candidates.select(*(v.alias(n) for n, v in votes.items()), F.explode(F.create_map(*(x for n, f in _features(F.col("span")).items() for x in (F.lit(n), f)))).alias("feature", "value"))
    counted = rows.groupBy(*votes, "feature", "value").count().collect()
    by_votes: dict[tuple[int, ...], int] = {}
    for r in counted:
        if r.feature == "shape":
            key = tuple(r[n] for n in LABELERS)
            by_votes[key] = by_votes.get(key, 0) + r["count"]
    odds = estimate(by_votes)
    personal = sum(n * odds[v] for v, n in by_votes.items()) + 1
    other = sum(by_votes.values()) + 2 - personal
    sums: dict[tuple[str, str], list[float]] = {}
    for r in counted:
        pair, yes = sums.setdefault((r.feature, r.value), [0.0, 0.0]), odds[tuple(r[n] for n in LABELERS)]
        pair[0] += r["count"] * yes
        pair[1] += r["count"] * (1 - yes)
    # A value that is rare tells as little as the classes themselves.
    share = personal / (personal + other)
    weights = {key: math.log((yes + share) / personal) - math.log((no + 1 - share) / other) for key, (yes, no) in sums.items()}
    return weights | {("", ""): math.log(personal / other)}


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans``, by kind as in ``FORMS`` and then by start, of each whole text.

    Each has ``kind``, ``start``, ``end`` (code points, end exclusive) and
    ``value``. Spans that only the classifier reports are of kind ``contact``,
    come last and overlap no other. Null and empty texts have an empty list;
    repeated rows are searched each.
    """
    text = whole_text(text_col)
    rows = documents.select(id_col, text.alias("text_"))
    rows = rows.select(id_col, "text_", *(match_spans(F.col("text_"), p).alias(f"{k}_") for k, p in (FORMS | {"contact": CANDIDATES}).items()))
    rows = rows.select(id_col, "text_", "contact_", *(_strict(F.col(f"{k}_"), k).alias(f"{k}_") for k in FORMS))
    strict = F.concat(*(F.col(f"{k}_") for k in FORMS))

    def start(s: Column) -> Column:
        return F.greatest(s["start"] - BEFORE, F.lit(0))

    contact = F.transform(
        apart(F.col("contact_"), strict),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), F.substr(F.col("text_"), start(s) + 1, s["start"] - start(s)).alias("before")),
    )
    rows = materialize(rows.select(id_col, *(f"{k}_" for k in FORMS), contact.alias("contact_")))
    weights = train(rows.select(F.explode("contact_").alias("span")))

    def personal(span: Column) -> Column:
        known = F.create_map(*(F.lit(x) for (n, v), w in weights.items() for x in (f"{n}={v}", w)))
        parts = [F.coalesce(known[F.concat(F.lit(f"{n}="), f)], F.lit(0.0)) for n, f in _features(span).items()]
        return reduce(Column.__add__, parts, F.lit(weights["", ""])) > 0

    def named(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))

    every = F.concat(*(named(F.col(f"{k}_"), k) for k in FORMS), named(F.filter("contact_", personal), "contact"))
    return rows.select(id_col, every.alias("spans"))


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts of the strict forms, their digest, and all places."""
    found = find_personal_data(read_table(spark, source_dir, "documents"))
    strict = F.filter("spans", lambda s: s["kind"] != "contact")
    return found.select(
        "doc_id",
        *(count_of(F.col("spans"), k).alias(f"n_{k}") for k in FORMS),
        F.sha2(written(strict), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
