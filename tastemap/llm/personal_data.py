"""Find personal data: fixed formats, plus candidates chosen by boosted trees.

Spans in a fixed format (email, ip, card, phone) are always reported.  Loose
generators then propose further, overlapping spans.  Gradient-boosted trees judge
them by their format and by the text before them, and a threshold calibrated on
held-out documents selects those to redact.

The trees learn from weak labels on the candidates of all documents: a candidate is positive if
it overlaps a fixed-format span or is assigned to a name such as "token" or "password".
The fitted trees become one column expression, so scoring moves no rows.

A null or empty text has no spans.  Repeated rows are judged one by one.  With no
candidates, or with labels of one kind only, no model is fitted and nothing is added.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.corpus import read_documents
from tastemap.llm.text_columns import match_spans
from tastemap.workspace import fresh_folder

KINDS = ("email", "ip", "card", "phone")

#: Fixed formats.  Possessive repeats match the same text without recursion on long runs.
EMAIL = "[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\\.[A-Za-z0-9-]+)++"
IP = "[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+"
CARD = "[0-9](?:[\\x20-]?[0-9])++"
PHONE = "\\+[0-9][\\x20().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Loose generators of further candidates.  Each match holds a digit or an at sign, so one test skips most texts.
GENERATORS = {
    "contact": "(?<![^\\s@])[^\\s@]++@[^\\s@]{3,255}+",
    "number": "(?<![0-9])[+(]?[0-9][0-9 ().-]{7,40}[0-9]",
    "secret": "(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{20,}+",
}
_GATE = "[0-9@]"
_CUES = "(?i)token|secret|password|passwd|api.?key|mail|phone|tel|card|iban"
_ASSIGNED = "(?i)(?:token|secret|password|passwd|key)[\"' ]*[:=][\"' ]*$"
CONTEXT = 24
PRECISION = 0.95


def _typed(spans: Column, kind: str) -> Column:
    """Spans as struct<start, rank, kind, end, match, before>, which sorts by place, then kind."""
    rank = KINDS.index(kind) if kind in KINDS else len(KINDS) + list(GENERATORS).index(kind)
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"),
        s["match"].alias("match"), s["before"].alias("before"),
    ))


_NONE = "array<struct<start:int,rank:int,kind:string,end:int,match:string,before:string>>"


def _where(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(_NONE))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def fixed_format_spans(text: Column) -> Column:
    """Emails, addresses, payment cards and phone numbers, ordered by place."""
    has_digit = text.rlike("[0-9]")
    ip_ok = lambda s: s["match"].rlike(f"^{_BYTE}(?:\\.{_BYTE}){{3}}$")
    card_ok = lambda s: F.char_length(_digits(s["match"])).between(14, 19) & F.call_function("luhn_check", _digits(s["match"]))
    phone_ok = lambda s: F.char_length(_digits(s["match"])).between(10, 15)
    return F.sort_array(F.concat(
        _where(F.contains(text, F.lit("@")), _typed(match_spans(text, EMAIL), "email")),
        _where(has_digit, _typed(F.filter(match_spans(text, IP), ip_ok), "ip")),
        _where(has_digit, _typed(F.filter(match_spans(text, CARD), card_ok), "card")),
        _where(F.contains(text, F.lit("+")), _typed(F.filter(match_spans(text, PHONE), phone_ok), "phone")),
    ))


def candidate_spans(text: Column) -> Column:
    """Everything that the loose generators propose; spans may overlap."""
    return F.concat(*[
        _where(text.rlike(_GATE), _typed(match_spans(text, pattern, CONTEXT), kind)) for kind, pattern in GENERATORS.items()
    ])


def _features(c: Column) -> list[Column]:
    """Format and context of a candidate."""
    length = F.char_length(c["match"])
    share = lambda chars: F.regexp_count(c["match"], F.lit(chars)) / length
    return [
        length.cast("double"), share("[0-9]"), share("[a-z]"), share("[A-Z]"), share("[ ().-]"), share("[@/_+]"),
        F.regexp_count(c["match"], F.lit("[0-9](?=[A-Za-z])")).cast("double"),
        c["before"].rlike("[:=][\"' ]*$").cast("double"), c["before"].rlike(_CUES).cast("double"),
        c["before"].rlike("[0-9A-Za-z]$").cast("double"), c["rank"].cast("double"),
    ]


def _overlaps(c: Column, spans: str) -> Column:
    return F.exists(spans, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))


def _trees_as_column(model, features: list[Column]) -> Column:
    """The summed tree outputs of a fitted boosted model as one expression over its features."""
    lines = [line.strip() for line in model.toDebugString.splitlines()[1:] if line.strip()]

    def node() -> Column:
        line = lines.pop(0)
        if line.startswith("Predict:"):
            return F.lit(float(line.split(":")[1]))
        number, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        lines.pop(0)
        return F.when(features[int(number)] <= float(bound), low).otherwise(node())

    total = F.lit(0.0)
    while lines:
        weight = float(re.search(r"weight ([^)]+)", lines.pop(0)).group(1))
        total = total + node() * weight
    return total


def fit_span_model(docs: DataFrame, precision: float = PRECISION):
    """Fit the trees and the threshold; returns a function from a candidate to whether it is redacted, or None.

    The candidates of all documents take part, and those with equal features are one row with their number.
    Half of the texts, chosen by their hash, fit the trees.  The other half sets
    the threshold: the lowest score from which on `precision` of the candidates are positive.
    """
    spark = docs.sparkSession
    texts = docs.select("text", F.xxhash64("text").alias("h")).where(F.col("text").rlike(_GATE))
    proposed = texts.withColumn("fixed", fixed_format_spans(F.col("text"))).withColumn("c", F.explode(candidate_spans(F.col("text"))))
    labelled = proposed.select(
        (_overlaps(F.col("c"), "fixed") | F.col("c.before").rlike(_ASSIGNED)).cast("double").alias("label"),
        F.array(*_features(F.col("c"))).alias("features"), (F.pmod(F.shiftright("h", 24), F.lit(2)) == 0).alias("fits"),
    ).groupBy("label", "features", "fits").agg(F.count("*").cast("double").alias("n"))
    folder = fresh_folder(spark, "span-candidates")
    labelled.write.parquet(folder)
    labelled = spark.read.parquet(folder)
    fitting = labelled.where("fits").select("label", "n", array_to_vector("features").alias("features"))
    if fitting.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=7, weightCol="n").fit(fitting)
    stored = [F.col("features")[k] for k in range(model.numFeatures)]
    scored = labelled.where("NOT fits").select("label", "n", _trees_as_column(model, stored).alias("score"))
    binned = scored.groupBy(F.round("score", 2).alias("score")).agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("positive"))
    threshold, n, positive = float("inf"), 0.0, 0.0
    for row in sorted(binned.collect(), key=lambda r: -r["score"]):
        n, positive = n + row["n"], positive + row["positive"]
        if positive >= precision * n:
            threshold = row["score"] - 0.005
    return lambda c: _trees_as_column(model, _features(c)) >= threshold


def find_personal_data(docs: DataFrame, **settings) -> DataFrame:
    """Per document: `fixed`, its fixed-format spans, and `spans`, those plus the chosen candidates."""
    chosen = fit_span_model(docs, **settings)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("fixed", fixed_format_spans(F.col("text")))
    if chosen is None:
        return rows.select("doc_id", "fixed", F.col("fixed").alias("spans"))
    rows = rows.withColumn("proposed", candidate_spans(F.col("text")))
    added = F.filter("proposed", lambda c: ~_overlaps(c, "fixed") & chosen(c))
    return rows.select("doc_id", "fixed", F.sort_array(F.concat("fixed", added)).alias("spans"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed formats, their digest, and all spans."""
    found = find_personal_data(read_documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in KINDS], F.sha2(_listed("fixed"), 256).alias("base_sha256"), _listed("spans").alias("spans")
    )
