"""Scan the versions of many texts for secrets, each distinct text only once.

Like a version-control store, the scanner addresses texts by content.  A ledger
holds, for each distinct text (blob), which versions of which rules have
scanned it and what they found.  A run scans only what the ledger lacks, and
findings reach every version and path of a blob by a join.  Everything is
built-in column expressions, so the text never leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.storage import read_corpus, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters.

    Matches are leftmost and don't overlap; too short ones still use up their
    text.  Raise ``version`` whenever the rule changes, and blobs known to the
    ledger are scanned again for this rule.
    """

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
LEDGER = "blob binary, rules array<string>, findings array<struct<kind: string, version: int, start: long, end: long>>"


def blob_key(text: str = "text") -> Column:
    """The content address of a text; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _scan(rule: Rule, known: Column) -> Column:
    """All matches and the text between them, or NULL if the rule has seen the blob or finds nothing."""
    exact = rule.pattern if rule.group else f"{rule.pattern[:-1]}{{{rule.least - len(rule.pattern.split('[')[0])},}}"
    found = F.regexp_extract_all("text", F.lit(exact), F.lit(0))
    unseen = ~F.array_contains(known, rule.key) & F.col("text").rlike(exact)
    return F.when(unseen, F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), found.alias("found"), F.split("text", exact, -1).alias("between")))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for the blobs and rules of ``versions`` that ``ledger`` lacks.

    ``versions`` has a text column; append the result to the ledger.  A blob
    without findings gets a row too, so it isn't scanned again.  Positions
    count characters; the end is exclusive.
    """
    blobs = versions.select(blob_key().alias("blob"), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["blob"])
    keys = F.array(*(F.lit(r.key) for r in rules))
    if ledger is None:
        blobs = blobs.withColumn("known", F.array().cast("array<string>"))
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("known"))
        blobs = blobs.join(seen, "blob", "left").withColumn("known", F.coalesce("known", F.array().cast("array<string>")))
        blobs = blobs.where(F.size(F.array_except(keys, "known")) > 0)
    scans = F.filter(F.array(*(_scan(r, F.col("known")) for r in rules)), lambda x: x.isNotNull())
    scanned = blobs.select("blob", F.array_except(keys, "known").alias("rules"), scans.alias("scans"))
    # matches and the gaps before them alternate, so running lengths give positions
    places = "partition by blob, kind order by pos"
    hits = (
        scanned.select("blob", "rules", F.explode_outer("scans").alias("s"))
        .select("blob", "rules", "s.kind", "s.version", F.posexplode_outer(F.arrays_zip("s.found", "s.between")).alias("pos", "m"))
        .select("blob", "rules", "kind", "version", "pos", "m.found", F.length("m.found").alias("n"), F.length("m.between").alias("gap"))
        .withColumn("end", F.expr(f"sum(coalesce(gap, 0) + coalesce(n, 0)) over ({places})"))
    )
    long_enough = F.lit(False)
    for rule in rules:
        part = F.regexp_extract("found", rule.pattern, rule.group)
        long_enough |= (F.col("kind") == rule.kind) & (F.length(part) >= rule.least)
    finding = F.when(F.col("found").isNotNull() & long_enough, F.struct("kind", "version", (F.col("end") - F.col("n")).alias("start"), "end"))
    return hits.groupBy("blob").agg(F.first("rules").alias("rules"), F.collect_list(finding).alias("findings"))


def join_findings(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``findings`` to every row of ``versions``: current rules' spans by start, then rule order."""
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    current = F.array(*(F.lit(r.key) for r in rules))
    found = (
        ledger.where(F.size("findings") > 0)
        .select("blob", F.explode("findings").alias("f"))
        .where(F.array_contains(current, F.concat_ws("@", "f.kind", "f.version")))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set(F.struct("f.start", F.array_position(kinds, F.col("f.kind")).alias("rank"), "f.end", "f.kind"))).alias("findings"))
    )
    none = F.array().cast(found.schema["findings"].dataType)
    # findings can be few or many; one kind of join keeps the cost in proportion at every size
    return versions.withColumn("blob", blob_key()).join(found.hint("merge"), "blob", "left").withColumn("findings", F.coalesce("findings", none))


def find_secrets(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every document: doc_id, a count per kind, spans and base_sha256.

    Takes doc_id and text; other columns are ignored.  ``spans`` lists
    kind:start:end, joined by commas.  A NULL or empty text has none; repeated
    rows and NULL ids are each returned.
    """
    docs = docs.select("doc_id", "text")
    new = stored(scan_unseen(docs, ledger, rules), "secret-ledger")
    return _report(docs, new if ledger is None else ledger.unionByName(new), rules)


def find_secrets_since(docs: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``find_secrets`` with a ledger that outlives the run, as Parquet in ``folder``.

    Only texts and rule versions that no earlier run has scanned are scanned,
    and what they give is added to the ledger.  The first run creates it.  A run
    that fails adds nothing and can be repeated; runs at the same time may scan
    a text twice, which changes no result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(folder)
    read = lambda: spark.read.schema(LEDGER).parquet(folder)
    scan_unseen(docs, read(), rules).write.mode("append").parquet(folder)
    return _report(docs, read(), rules)


def _report(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    found = join_findings(docs, ledger, rules)
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")
    counts = [F.expr(f"cast(size(filter(findings, f -> f.kind = '{r.kind}')) as long)").alias(f"n_{r.kind}") for r in rules]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Write ``mark`` over every secret in ``text``; other columns stay as they are.

    Secrets that overlap are replaced together.  Texts are shuffled twice: once
    to scan each distinct one, once to meet their findings.  A NULL or empty text
    stays as it is, and repeated rows and NULL ids are each returned.
    """
    ledger = stored(scan_unseen(docs, rules=rules), "secret-ledger")
    rows = join_findings(docs.select(F.struct(*docs.columns).alias("row"), "text"), ledger, rules)
    # each secret contributes the text since the last one, then the mark
    step = """(acc, f) -> named_struct(
        'parts', if(f.start >= acc.at, concat(acc.parts, array(substring(row.text, int(acc.at) + 1, int(f.start - acc.at)), mark)), acc.parts),
        'at', greatest(acc.at, f.end))"""
    walk = f"if(size(findings) > 0, aggregate(findings, named_struct('parts', cast(array() as array<string>), 'at', 0L), {step}), null)"
    walked = rows.select("row", F.lit(mark).alias("mark"), "findings").select("row", F.expr(walk).alias("walk"))
    clean = F.when(F.col("walk").isNull(), F.col("row.text")).otherwise(F.expr("concat(array_join(walk.parts, ''), substring(row.text, int(walk.at) + 1))"))
    return walked.select(*(clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def secret_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, access keys and long hexadecimal keys."""
    return find_secrets(read_corpus(spark, folder, "documents"))
