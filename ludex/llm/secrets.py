"""Find secrets in all versions of files, scanning every distinct content once for each rule.

A version is a path and its text; a blob is a distinct text, known by its SHA-256. The ledger remembers which
blob was scanned under which version of which rule, with the findings, so that a later run reads only contents
and rules it has not met. Findings are joined back to every path that holds the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` whose `group` has at least `least` characters; `version` rises with every change."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", version=2),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
)


def scan_blobs(
    versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, text_column: str = "text"
) -> DataFrame:
    """Return new ledger rows, for all pairs of a blob and a rule version that `ledger` lacks.

    Columns: blob, rule, version, start, end; a row for each finding, or one without a place that marks the pair
    as scanned. Places count code points from 0, the end exclusive, and are those of the leftmost matches that
    don't overlap. A null text is empty.
    """
    texts = versions.select(F.coalesce(text_column, F.lit("")).alias("text"))
    blobs = texts.select(blob_of("text").alias("blob"), "text").dropDuplicates(["blob"])
    none = F.array().cast("array<string>")
    if ledger is None:
        blobs = blobs.withColumn("done", none)
    else:
        done = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws("@", "rule", "version")).alias("done"))
        blobs = blobs.join(done, "blob", "left").withColumn("done", F.coalesce("done", none))
    scans = F.array(*(
        F.when(~F.array_contains("done", f"{r.name}@{r.version}"), F.struct(
            F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"), F.lit(r.least).alias("least"),
            _matches(F.col("text"), r).alias("matches"),
        ))
        for r in rules
    ))
    scanned = blobs.select("blob", F.explode(scans).alias("s")).where("s is not null").select("blob", "s.*")
    matches = scanned.select("blob", "rule", "version", "least", F.posexplode_outer("matches").alias("at", "m"))
    before = Window.partitionBy("blob", "rule").orderBy("at")
    placed = matches.select("blob", "rule", "version", "at", (F.col("m.kept") >= F.col("least")).alias("holds"), F.sum(
        F.col("m.gap") + F.col("m.hit")).over(before).alias("end"), F.col("m.hit").alias("hit"))
    found = F.when(F.col("holds"), F.col("end"))
    return (
        placed.where("holds or coalesce(at, 0) = 0")
        .select("blob", "rule", "version", (found - F.col("hit")).alias("start"), found.alias("end"))
    )


def findings_by_path(versions: DataFrame, ledger: DataFrame, text_column: str = "text") -> DataFrame:
    """Return every version without its text, with `findings`: rule, start and end, in order of place.

    Findings are gathered for each blob and joined to all its paths; no findings give an empty array.
    """
    finding = F.struct("start", "rule", "end")
    findings = ledger.where("start is not null").groupBy("blob").agg(F.array_sort(F.collect_set(finding)).alias("findings"))
    paths = versions.withColumn("blob", blob_of(text_column)).drop(text_column)
    none = F.array().cast(findings.schema["findings"].dataType)
    return paths.join(findings, "blob", "left").withColumn("findings", F.coalesce("findings", none))


def blob_of(text_column: str) -> Column:
    """The address of a text's content."""
    return F.unhex(F.sha2(F.coalesce(text_column, F.lit("")).cast("binary"), 256))


def _matches(text: Column, rule: Rule) -> Column:
    """For each match the characters since the one before, its own, and those of the rule's group."""
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    kept = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else hits
    gaps = F.slice(F.split(text, rule.pattern, -1), 1, F.size(hits))
    lengths = [F.transform(x, F.length).alias(n) for x, n in ((gaps, "gap"), (hits, "hit"), (kept, "kept"))]
    return F.when(text.rlike(rule.pattern), F.arrays_zip(*lengths))
