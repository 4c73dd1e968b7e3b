"""Secrets in texts: known forms, and strings that look random.

Known forms (assigned passwords and keys, access keys, long hexadecimal
strings) are found by patterns. Other long strings with digits are judged by
two Markov models of neighbouring characters, one of random strings and one of
ordinary identifiers. A string is reported if the random model makes it much
likelier. Everything runs in built-in functions; only the models' table of
character pairs, of fixed size, passes the driver.
"""

from __future__ import annotations

import json
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.llm.spans import apart, count_of, match_spans, written
from kelp.llm.texts import read_table, whole_text

#: Known forms in the order in which equal starts are listed.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++"""
FORMS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
}

#: Assigned values of fewer characters are no secrets.
LONG_VALUE = r"[A-Za-z0-9+/_.=-]{6,}$"
ASSIGNMENT = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?"""

#: Strings for the models: runs of 20 and more key characters, with a letter and a digit.
STRINGS = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"

CODES = 128


def random_strings(spark: SparkSession, count: int = 4000) -> DataFrame:
    """``value``: strings as random keys have them, in hexadecimal, base 64 and base 64 without signs."""
    digest = F.unhex(F.sha2(F.col("id").cast("string"), 256))
    plain = F.regexp_replace(F.base64(digest), "[+/=]", "")
    forms = F.element_at(F.array(F.lower(F.hex(digest)), F.rtrim(F.base64(digest), F.lit("=")), plain), (F.col("id") % 3 + 1).cast("int"))
    return spark.range(count).select(forms.alias("value"))


def ordinary_strings(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``value``: words and identifiers of all texts, without known secrets."""
    text = F.regexp_replace(whole_text(text_col), "|".join(f"(?:{p})" for p in FORMS.values()), " ")
    words = documents.select(F.explode(F.regexp_extract_all(text, F.lit("[A-Za-z0-9+/_=-]{6,}"), F.lit(0))).alias("value"))
    # Numbers and unknown long keys are no ordinary identifiers.
    return words.where("value rlike '[A-Za-z]' and not (length(value) >= 20 and value rlike '[0-9]')")


def fit_ratios(random: DataFrame, ordinary: DataFrame, smoothing: float = 10.0) -> list[float]:
    """Log likelihood ratio, random against ordinary, of each character after another.

    Both tables are samples of strings labelled by where they come from. The
    entry for two ASCII codes a and b is at ``128 * a + b``.
    """
    both = random.select("value", F.lit(1).alias("is_random")).unionByName(ordinary.select("value", F.lit(0).alias("is_random")))
    places = F.sequence(F.lit(1), F.length("value") - 1)
    # Most words repeat, so each is cut into pairs once.
    words = both.where("length(value) > 1").groupBy("is_random", "value").agg(F.count("*").alias("n"))
    pairs = words.select("is_random", "n", F.explode(F.transform(places, lambda i: F.substr("value", i, F.lit(2)))).alias("pair"))
    counts = {(r.is_random, ord(r.pair[0]), ord(r.pair[1])): r.n for r in pairs.groupBy("is_random", "pair").agg(F.sum("n").alias("n")).collect()}
    firsts, seconds, sizes = Counter(), Counter(), Counter()
    for (kind, first, second), n in counts.items():
        firsts[kind, first] += n
        seconds[kind, second] += n
        sizes[kind] += n

    def chance(kind, first, second):
        # Rare first characters fall back on how common the second is; 66 characters occur in keys.
        common = (seconds[kind, second] + 1) / (sizes[kind] + 66)
        return (counts.get((kind, first, second), 0) + smoothing * common) / (firsts[kind, first] + smoothing)

    return [math.log(chance(1, a, b) / chance(0, a, b)) for a in range(CODES) for b in range(CODES)]


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """Sum of a string's log likelihood ratios over its neighbouring characters."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    sums = F.zip_with(codes, F.slice(codes, 2, F.greatest(F.length(value) - 1, F.lit(0))), lambda a, b: F.get(table, a * CODES + b))
    return F.aggregate(sums, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))


def find_secrets(
    documents: DataFrame,
    ratios: list[float],
    id_col: str = "doc_id",
    text_col: str = "text",
    least: float = 12.0,
) -> DataFrame:
    """``id_col`` and ``secrets``, ordered by start, of each whole text.

    Each has ``start``, ``end``, ``kind`` and ``value``; strings found only by
    the models are of kind ``random`` and overlap no known form. ``least`` is
    the log likelihood ratio that reports a string. Null and empty texts have
    an empty list; repeated rows are searched each.
    """
    order = {"random": 3} | {kind: i for i, kind in enumerate(FORMS)}
    rows = documents.select(id_col, whole_text(text_col).alias("text_"))
    rows = rows.select(id_col, *(match_spans(F.col("text_"), p).alias(f"{k}_") for k, p in (FORMS | {"random": STRINGS}).items()))
    assigned = F.filter("assign_", lambda s: F.regexp_replace(s["value"], ASSIGNMENT, "").rlike(LONG_VALUE))
    rows = rows.withColumn("assign_", assigned)
    known = F.concat(*(F.col(f"{kind}_") for kind in FORMS))
    likely = F.filter(apart(F.col("random_"), known), lambda s: log_ratio(s["value"], ratios) >= least)

    def named(spans: Column, kind: str) -> Column:
        return F.transform(
            spans,
            lambda s: F.struct(s["start"].alias("start"), F.lit(order[kind]).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")),
        )

    every = F.concat(*(named(F.col(f"{kind}_"), kind) for kind in FORMS), named(likely, "random"))
    secrets = F.transform(F.array_sort(every), lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"]))
    return rows.select(id_col, secrets.cast("array<struct<start:int,end:int,kind:string,value:string>>").alias("secrets"))


def train_and_find(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``find_secrets`` with models fitted to random strings and to the documents' own words."""
    ratios = fit_ratios(random_strings(documents.sparkSession), ordinary_strings(documents, text_col))
    return find_secrets(documents, ratios, id_col, text_col)


def mask_secrets(documents: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text_col`` replaced by ``mask``; overlapping ones by one mask.

    All columns and rows stay. Texts without secrets, null ones included, are
    not changed.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    found = train_and_find(rows, "row")
    text = F.make_valid_utf8(F.col(f"row.{text_col}").cast("string"))

    def cut(state: Column, secret: Column) -> Column:
        before = F.concat(F.substr(text, state["at"] + 1, secret["start"] - state["at"]), F.lit(mask))
        written = F.concat(state["text"], F.when(secret["start"] >= state["at"], before).otherwise(""))
        return F.struct(F.greatest(state["at"], secret["end"]).alias("at"), written.alias("text"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate("secrets", begin, cut, lambda state: F.concat(state["text"], F.substr(text, state["at"] + 1)))
    changed = F.when(F.size("secrets") > 0, masked).otherwise(F.col(f"row.{text_col}"))
    return found.select(*(changed.alias(c) if c == text_col else F.col(f"row.{c}") for c in documents.columns))


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all places."""
    found = train_and_find(read_table(spark, source_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *(count_of(F.col("secrets"), k).alias(f"n_{k}") for k in FORMS),
        F.sha2(written(known), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
