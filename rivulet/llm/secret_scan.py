"""Secret scans over all versions of many files, by an incremental blob ledger.

Texts are addressed by their content (SHA-256), so a version that stands at many
paths is read once. The ledger records which rule versions have seen which blob;
a later scan reads only blobs, and applies only rules, that it lacks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import hidden


@dataclass(frozen=True)
class SecretRule:
    """``group`` of a match needs ``least`` characters; shorter matches are dropped.

    Raise ``version`` with any change, so that seen blobs are scanned again.
    """

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("hub_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

#: Matches whose findings are gathered at once.
SLICE = 200

FINDING = "array<struct<start: int, place: int, end: int, rule: string>>"


def rule_spans(text: Column, rule: SecretRule, place: int) -> Column:
    """Spans of the rule's matches, leftmost first and without overlap.

    The pieces between the matches tell where each one stands, in characters. Findings
    are gathered in slices, since adding to an array copies it.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))

    def step(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        found = F.array(F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.name).alias("rule")))
        return F.struct(end.alias("at"), F.when(F.length(piece["value"]) >= rule.least, F.concat(seen["found"], found.cast(FINDING)))
                        .otherwise(seen["found"]).alias("found"))

    none = F.array().cast(FINDING)

    def add_slice(pieces: Column) -> Callable[[Column, Column], Column]:
        def add(seen: Column, first: Column) -> Column:
            begin = F.struct(seen["at"].alias("at"), none.alias("found"))
            part = F.aggregate(F.slice(pieces, first, SLICE), begin, step)
            return F.transform(F.array(part), lambda p: F.struct(p["at"].alias("at"), F.concat(seen["found"], F.array(p["found"])).alias("found")))[0]
        return add

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{FINDING}>").alias("found"))
    # Within transform, the pieces are found once and have a name.
    spans = F.transform(F.array(pieces), lambda p: F.aggregate(
        F.sequence(F.lit(1), F.size(p), F.lit(SLICE)), empty, add_slice(p), lambda seen: F.flatten(seen["found"])))[0]
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(FINDING))


def scan_blobs(versions: DataFrame, text: str = "text", ledger: DataFrame | None = None,
               rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Ledger rows for what ``ledger`` lacks: blob, rules (name@version), findings.

    Append them to the ledger. A null text counts as empty. With nothing new, no
    rows come back.
    """
    content = F.coalesce(versions[text], F.lit(""))
    blobs = versions.select(F.sha2(content, 256).alias("blob"), content.alias("content")).groupBy("blob").agg(F.first("content").alias("content"))
    every = F.array(*[F.lit(r.key) for r in rules])
    if ledger is None:
        pending = blobs.withColumn("rules", every)
    else:
        seen = ledger.groupBy(F.col("blob").alias("seen_blob")).agg(F.flatten(F.collect_set("rules")).alias("seen"))
        known = F.coalesce(F.col("seen"), F.array().cast("array<string>"))
        pending = (blobs.join(seen, F.col("blob") == F.col("seen_blob"), "left")
                   .withColumn("rules", F.array_except(every, known)).where(F.size("rules") > 0))
    found = [F.when(F.array_contains("rules", r.key), rule_spans(F.col("content"), r, i)).otherwise(F.array().cast(FINDING))
             for i, r in enumerate(rules)]
    return pending.select("blob", "rules", F.array_sort(F.concat(*found)).alias("findings"))


def findings_by_path(versions: DataFrame, ledger: DataFrame, text: str = "text",
                     rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``versions`` without its text, with ``findings`` of the current rule versions.

    Findings are sorted by start, then by the order of the rules. Every row stays;
    copies of a blob get the same findings. Findings of other rule versions, which the
    rules of their ledger row tell, are left out before the join.
    """
    current = F.array(*[F.when(F.array_contains("rules", r.key), F.lit(r.name)) for r in rules])
    placed = lambda f: F.struct(f["start"], (F.array_position("current", f["rule"]) - 1).cast("int").alias("place"), f["end"], f["rule"])
    blob, other, found = hidden(versions, "blob", "found_blob", "found")
    hits = ledger.where(F.size("findings") > 0).select("blob", "findings", current.alias("current"))
    hits = hits.withColumn("findings", F.filter(F.transform("findings", placed), lambda f: f["place"] >= 0)).where(F.size("findings") > 0)
    hits = hits.groupBy(F.col("blob").alias(other)).agg(F.array_sort(F.flatten(F.collect_list("findings"))).alias(found))
    keyed = versions.withColumn(blob, F.sha2(F.coalesce(versions[text], F.lit("")), 256)).drop(text, "findings")
    return (keyed.join(hits, F.col(blob) == F.col(other), "left")
            .withColumn("findings", F.coalesce(F.col(found), F.array().cast(FINDING))).drop(blob, other, found))


def joined_spans(findings: Column) -> Column:
    """``rule:start:end`` of each finding, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["rule"], f["start"], f["end"])), ",")
