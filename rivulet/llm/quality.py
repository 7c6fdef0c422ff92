"""Quality rules kept as a ledger of failure bits.

Each rule is evaluated once per document. The ledger stores the measurements and
one bit per failed rule, so that a policy is a bit mask: applying another version
of a policy, or asking what a rule costs, never reads the texts again.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.storage import small_batches
from rivulet.llm.words import SPACES, utf8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")

#: UTF-8 bytes that continue a character; without them, bytes count characters.
_INNER = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


@dataclass(frozen=True)
class Rule:
    """``fails`` is a SQL condition on the measures; null counts as not failed."""

    name: str
    fails: str


#: Bit i of the ledger belongs to rule i. Add rules at the end, and never reuse a bit.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "100 * n_symbols > 20 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("capitals", "100 * n_capitals > 50 * word_chars"),
)

#: Versions of the policy: the rules that reject a document.
POLICIES = {
    "length-and-repetition": ("few_words", "repeated_phrases"),
    "web-text-1": ("few_words", "repeated_phrases", "symbols", "repeated_lines", "word_length", "capitals"),
}


def repeated_words(words: Sequence[bytes]) -> int:
    """How many words stand in a three-word window that occurs twice or more."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    seq = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    pairs = seq[:-1] * len(ids) + seq[1:]
    if len(ids) > 2_000_000:  # three ids would not fit into 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(ids) + seq[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[starts + shift] = True
    return int(covered.sum())


def measure_text(text: bytes) -> tuple[int, ...]:
    """The measures of one UTF-8 text, in the order of ``MEASURES``."""
    words = text.split()
    lines, seen, repeated = 0, set(), 0
    for line in text.split(b"\n"):
        if line.strip():
            lines += 1
            repeated += line in seen
            seen.add(line)
    return (
        len(words),
        len(text.translate(None, SPACES + _INNER)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        lines,
        repeated,
        repeated_words(words),
        len(text) - len(text.translate(None, _CAPITALS)),
    )


def _measures(text: Column) -> Column:
    def measure(texts: pa.Array) -> pa.Array:
        rows = np.array([measure_text(t) for t in utf8(texts)], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=list(MEASURES))

    kind = T.StructType([T.StructField(m, T.LongType()) for m in MEASURES])
    measure.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(measure, kind)(text)


def rule_ledger(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with ``measures`` (a struct) and ``failures`` (bit i: rule i failed).

    Every row stays, repeated rows too. A null or empty text has no words and zero
    for every measure. Columns named ``measures`` or ``failures`` are replaced.
    """
    kept = small_batches(docs).drop("measures", "failures")
    measured = kept.withColumn("measures", _measures(docs[text]))
    names = re.compile(rf"\b({'|'.join(MEASURES)})\b")

    def condition(rule: Rule) -> Column:
        return F.coalesce(F.expr(names.sub(r"measures.\1", rule.fails)), F.lit(False))

    bits = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(condition(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failures", bits)


def mask(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The failure bits of the named rules."""
    at = {r.name: i for i, r in enumerate(rules)}
    return sum(1 << at[n] for n in set(names))


def passes(policy: str, failures: str = "failures", policies: Mapping[str, Sequence[str]] = POLICIES) -> Column:
    """True for documents that no rule of the policy rejects."""
    return F.col(failures).bitwiseAND(F.lit(mask(policies[policy])).cast("long")) == 0


def ablation(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES,
             rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of each policy costs, from the failure bits alone.

    Returns policy, rule, ``rejected`` (documents that fail the rule) and
    ``rejected_alone`` (documents that the policy would keep without it). Documents
    are first counted per combination of bits, so the rest handles a few rows.
    An empty ledger gives zeros.
    """
    spark = ledger.sparkSession
    counts = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    asked = spark.createDataFrame(
        [(p, r, mask([r], rules), mask(names, rules)) for p, names in policies.items() for r in names],
        "policy string, rule string, bit long, policy_bits long")
    failed = F.col("failures").bitwiseAND(F.col("bit")) != 0
    alone = F.col("failures").bitwiseAND(F.col("policy_bits")) == F.col("bit")
    return (asked.join(counts, failed, "left").groupBy("policy", "rule")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rejected"),
                 F.coalesce(F.sum(F.when(alone, F.col("n"))), F.lit(0)).alias("rejected_alone")))
