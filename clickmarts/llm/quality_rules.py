"""Quality rules as a ledger of failure bits, and policies applied to the ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule; a policy is a named, versioned choice of rules, so
changing it, or asking what a rule alone costs, reads the ledger and not the
texts.  Rules keep their bit for good; a changed rule gets a new bit.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickmarts.llm.text_hash import run_hashes, word_hashes

WINDOW = 5
SYMBOLS = "#*$%&|<>"

#: Rule name and the condition under which measurements ``m`` fail it; the position is its bit.
RULES = [
    ("few_words", lambda m: m["n_words"] < 10),
    ("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
    ("many_symbols", lambda m: 100 * m["n_symbols"] > 20 * m["n_words"]),
    ("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    ("long_words", lambda m: m["word_chars"] > 25 * m["n_words"]),
]

#: Rules whose failure rejects a document, by policy version.
POLICIES = {
    "base-1": ["few_words", "repeated_windows"],
    "web-1": ["few_words", "repeated_windows", "many_symbols", "repeated_lines", "long_words"],
}

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order n_words, word_chars, n_symbols,
    n_lines (with a word), n_dup_lines, n_repeat_words; all 0 for NULL."""
    text = text or ""
    words = word_hashes(text.encode("utf-8", "surrogatepass"))
    word_chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    repeated = 0
    windows = run_hashes(words, WINDOW)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        starts = np.isin(windows, twice).astype(np.int64)
        edges = np.concatenate([starts, np.zeros(WINDOW, dtype=np.int64)])
        edges[WINDOW:] -= starts
        repeated = int((np.cumsum(edges)[:len(words)] > 0).sum())
    return len(words), word_chars, sum(map(text.count, SYMBOLS)), len(lines), len(lines) - len(set(lines)), repeated


@F.pandas_udf(StructType([StructField(name, LongType()) for name in _MEASURES]))
def measurements(texts: pd.Series) -> pd.DataFrame:
    """The measurements of a column of texts, as one struct."""
    return pd.DataFrame([measure_text(text) for text in texts], columns=_MEASURES, dtype="int64")


def failed_rules(measured: Column) -> Column:
    """The bits of the rules that a struct of measurements fails."""
    bits = []
    for bit, (_, rule) in enumerate(RULES):
        bits.append(F.when(rule(measured), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return reduce(Column.bitwiseOR, bits)


def rule_ledger(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, measurements, failed_rules), one per row of ``documents``.

    Reads columns doc_id and text; others are ignored.  NULL and empty texts
    measure 0 everywhere and fail few_words.
    """
    measured = documents.select(F.col("doc_id").cast("long").alias("doc_id"), measurements("text").alias("measured"))
    return measured.select("doc_id", "measured.*", failed_rules(F.col("measured")).alias("failed_rules"))


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def accepted(policy: str, failed: Column | None = None) -> Column:
    """Whether failure bits, by default a ledger's, pass a policy."""
    failed = F.col("failed_rules") if failed is None else failed
    return failed.bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Rows (rule, failed, failed_alone): documents that fail each rule of a policy,
    and those that would pass if only this rule were dropped.

    The ledger shrinks to one row per combination of failed rules before
    anything is compared.  An empty ledger gives zero counts.
    """
    mask = policy_mask(policy)
    combined = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    names = [name for name, _ in RULES]
    counts = []
    for name in POLICIES[policy]:
        bit = 1 << names.index(name)
        counts.append(F.struct(
            F.lit(name).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(bit)) != 0, F.col("n"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == bit, F.col("n"))), F.lit(0)).alias("failed_alone")))
    return combined.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def keep_accepted(documents: DataFrame, policy: str = "web-1") -> DataFrame:
    """The rows of ``documents`` that pass a policy, with all their columns."""
    return documents.where(accepted(policy, failed_rules(measurements("text"))))


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the web policy's decision for all documents."""
    ledger = rule_ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~accepted("base-1")).alias("base_failed"), (accepted("base-1") & accepted("web-1")).alias("kept"), "failed_rules")
