"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document; the ledger stores the measurements
and one bit per failed rule.  Policies are named sets of rules, so a new policy,
or the question what one rule costs, needs only the ledger and no text.

A null text counts as empty, and an empty table gives an empty ledger.  Repeated
rows are judged one by one.  Input columns other than doc_id and text are ignored,
and `keep_documents` returns every input column unchanged whatever its name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.text_columns import BLANK_RUN, BLANKS
from tastemap.llm.corpus import read_documents

WINDOW = 8

#: Rule name to the condition under which a document fails it; a rule's bit is its position.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 AND 100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

#: Policy version to the rules it rejects by.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_phrases"),
    "strict-1": ("few_words", "repeated_phrases", "many_symbols", "repeated_lines", "short_words", "long_words"),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _measured(rows: DataFrame) -> DataFrame:
    """Add the measurements of column `text` to each row."""
    trimmed = F.btrim(F.col("text"), F.lit(BLANKS))
    rows = rows.withColumn("text", F.coalesce("text", F.lit("")))
    rows = rows.withColumn("words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN)))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""))
    rows = rows.select(
        *[c for c in rows.columns if c not in ("text", "words", "lines")],
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # The hash of each window of words; a window that occurs twice covers its words from each start.
    window = lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])
    starts = F.sequence(F.lit(0), (F.col("n_words") - WINDOW).cast("int"))
    rows = rows.withColumn(
        "windows", F.when(F.col("n_words") >= WINDOW, F.transform(starts, window)).otherwise(F.array().cast("array<bigint>"))
    )
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    same = lambda x, j: F.coalesce(x["h"] == F.get("placed", j)["h"], F.lit(False))
    repeated = F.filter("placed", lambda x, j: same(x, j - 1) | same(x, j + 1))
    rows = rows.withColumn("repeated", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    covered = F.transform("repeated", lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get("repeated", j + 1) - s, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop(
        "hashes", "windows", "placed", "repeated"
    )


def _failures() -> Column:
    bits = F.lit(0).cast("long")
    for k, condition in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << k).cast("long")).otherwise(F.lit(0).cast("long")))
    return bits


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the measurements, and `failures` with a bit per failed rule."""
    return _measured(docs.select("doc_id", "text")).withColumn("failures", _failures())


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def keep_documents(docs: DataFrame, policy: str = "strict-1") -> DataFrame:
    """The documents that pass a policy, with all their columns."""
    rows = _measured(docs.select(F.struct("*").alias("document"), "text")).withColumn("failures", _failures())
    # A filter would be pushed below the measurements and repeat their expressions; exploding judges once.
    kept = F.explode(F.when(passes(policy), F.array("document")))
    return rows.select(kept.alias("document")).select("document.*")


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and documents that only this rule rejects.

    The ledger is first counted by its bits, so the text is never read again and
    at most one row per combination of failed rules is left to compare.
    """
    mask, names = policy_mask(policy), list(RULES)
    counted = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[policy]])
    each = counted.select("bits", "n", F.explode(rules).alias("r"))
    return each.groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_by_it_alone"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality ledger of all documents with the verdicts of the base and the strict policy."""
    ledger = rule_ledger(read_documents(spark, tables_dir))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base-1")).alias("base_failed"), passes("strict-1").alias("kept"), "failures",
    )
