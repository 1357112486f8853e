"""Finding credentials in every version of every document, scanning each distinct text once.

Texts are content-addressed: a blob is the SHA-256 of a text. A ledger table records which
rule versions have scanned which blob, with the spans they found. A run scans only pairs of
blob and rule version that the ledger lacks, appends them, and joins the findings back to
every path (document, file, commit) that holds the blob. All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.tables import written


@dataclass(frozen=True)
class SecretRule:
    """A pattern (Java syntax); matches whose ``group`` is shorter than ``min_chars`` are dropped.

    Raise ``version`` whenever the pattern changes, so that known blobs are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# A private key from its BEGIN to its END line, whatever stands before each line of it (quotes,
# indents, escaped line ends). Without an END line it goes on over header fields, long runs of
# base64 and whole lines of base64. Possessive repeats keep long keys off the matcher's stack.
_GAP = r"(?:\s|\\[nr])++"
_NEW_LINE = r"(?:\\r)?(?:\\n|\r?\n)[\x20\t]*+"
PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END (?:[A-Z]+ )*PRIVATE KEY-----"
    rf"|(?:{_GAP}[A-Za-z]++-[A-Za-z-]++:[^\r\n\\]*+)*+"
    rf"(?:{_GAP}[A-Za-z0-9+/=]{{40,}}+|{_NEW_LINE}[A-Za-z0-9+/=]++(?=\s*?(?:[\r\n\\]|\z)))*+)"
)

RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_chars=20),
    # Whole runs only: the look-behind keeps a failed run from being tried again at each digit.
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
    SecretRule("private_key", PRIVATE_KEY, version=2),
    SecretRule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
)

LEDGER = (
    "blob string, rules array<string>, "
    "findings array<struct<rule: string, kind: string, start: int, end: int>>"
)
SPANS = "array<struct<rule: string, kind: string, start: int, end: int>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _fold_in_runs(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """What a fold from the left makes of each run of ``items``, as an array of states.

    ``step(at, run)`` folds one run, starting where the one before ended, and returns
    a struct with a field ``at``. Appending to an array copies it, so that one fold over all
    items would take quadratic time; with runs of about the square root of their number, both
    the arrays within a run and the array of runs stay short.
    """

    def fold(items: Column) -> Column:
        size = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(items))).cast("int"))
        firsts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(items)), size)
        return F.aggregate(
            firsts,
            F.array(start),
            lambda done, first: F.concat(done, F.array(step(F.element_at(done, -1)["at"], F.slice(items, first, size)))),
        )

    return _once(items, fold)


def _rule_findings(text: Column, rule: SecretRule) -> Column:
    """Spans (code points, end exclusive) of the leftmost non-overlapping matches of a rule.

    Spark's functions give the matches and the text between them, not positions, so the
    lengths of both are added up from the left.
    """
    gaps = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    steps = F.zip_with(
        F.slice(gaps, F.lit(1), F.size(whole)),
        F.zip_with(whole, value, lambda w, v: F.struct(F.length(w).alias("w"), F.length(v).alias("v"))),
        lambda gap, m: F.struct(F.length(gap).alias("gap"), m["w"].alias("w"), m["v"].alias("v")),
    )

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + step["w"]
        found = F.struct(
            F.lit(rule.key).alias("rule"), F.lit(rule.kind).alias("kind"), start.alias("start"), end.alias("end")
        )
        spans = F.when(step["v"] >= rule.min_chars, F.concat(done["spans"], F.array(found))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.cast(SPANS).alias("spans"))

    def state(at: Column) -> Column:
        return F.struct(at.alias("at"), F.array().cast(SPANS).alias("spans"))

    runs = _fold_in_runs(steps, state(F.lit(0)), lambda at, run: F.aggregate(run, state(at), add))
    spans = F.flatten(runs["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(SPANS))


def scan_versions(
    versions: DataFrame,
    ledger_path: str,
    key_columns: tuple[str, ...] = ("doc_id",),
    text_column: str = "text",
    rules: tuple[SecretRule, ...] = RULES,
) -> DataFrame:
    """Secrets in every row of ``versions``: the key columns, ``blob`` and ``findings``.

    ``findings`` holds (kind, start, end) by start, then in the order of ``rules``. A NULL
    text counts as empty; every input row gives one output row, repeated rows and NULL
    keys included. ``ledger_path`` names the ledger table, which is created when missing;
    give the same path again to scan only what is new. A run that stops before its append
    leaves the ledger as it was, and scanning a pair twice does no harm.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger_path)
    ledger = spark.read.schema(LEDGER).parquet(ledger_path)

    text = F.coalesce(F.col(text_column), F.lit(""))
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("content"))
    blobs = blobs.groupBy("blob").agg(F.first("content").alias("content"))
    seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("seen"))
    current = F.array(*(F.lit(r.key) for r in rules))
    pending = (
        blobs.join(seen, "blob", "left")
        .withColumn("rules", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>"))))
        .where(F.size("rules") > 0)
    )
    per_rule = [
        F.when(F.array_contains("rules", r.key), _rule_findings(F.col("content"), r)).otherwise(F.array().cast(SPANS))
        for r in rules
    ]
    scanned = pending.select("blob", "rules", F.concat(*per_rule).alias("findings"))
    scanned.write.mode("append").parquet(ledger_path)

    order = F.array(*(F.lit(r.kind) for r in rules))
    found = (
        spark.read.schema(LEDGER)
        .parquet(ledger_path)
        .where(F.size("findings") > 0)
        .groupBy("blob")
        .agg(F.flatten(F.collect_set("findings")).alias("found"))
        .select("blob", F.filter("found", lambda x: F.array_contains(current, x["rule"])).alias("found"))
    )
    placed = F.transform(
        "found",
        lambda x: F.struct(
            x["start"].alias("start"),
            F.array_position(order, x["kind"]).alias("rank"),
            x["end"].alias("end"),
            x["kind"].alias("kind"),
        ),
    )
    # Repeats are neighbours once sorted; array_distinct would compare every two structs.
    distinct = _once(
        F.array_sort(placed), lambda all_: F.filter(all_, lambda x, i: ~x.eqNullSafe(F.get(all_, i - F.lit(1))))
    )
    ordered = F.transform(distinct, lambda x: F.struct(x["kind"], x["start"], x["end"]))
    spans = "array<struct<kind: string, start: int, end: int>>"
    keys = versions.select(*key_columns, F.sha2(text, 256).alias("blob"))
    # From a written table the join reads plain shuffles, which Spark can split at a frequent blob.
    findings = written(found.select("blob", ordered.cast(spans).alias("findings")), "secret-findings")
    return keys.join(findings, "blob", "left").select(
        *key_columns, "blob", F.coalesce("findings", F.array().cast(spans)).alias("findings")
    )


def redact(text: Column, findings: Column) -> Column:
    """``text`` with every span of ``findings`` replaced by ``<kind>``; overlapping spans merge into the first."""

    def state(at: Column, origin: Column, rest: Column) -> Column:
        parts = F.array().cast("array<string>").alias("parts")
        return F.struct(at.alias("at"), origin.alias("origin"), rest.alias("rest"), parts)

    def cut(done: Column, span: Column) -> Column:
        before = done["rest"].substr(done["at"] - done["origin"] + 1, span["start"] - done["at"])
        fresh = span["start"] >= done["at"]
        new = F.array(before, F.concat(F.lit("<"), span["kind"], F.lit(">")))
        parts = F.when(fresh, F.concat(done["parts"], new)).otherwise(done["parts"])
        at = F.greatest(done["at"], span["end"])
        return F.struct(at.alias("at"), done["origin"].alias("origin"), done["rest"].alias("rest"), parts.alias("parts"))

    def cut_run(at: Column, run: Column) -> Column:
        # A run of spans is cut out of its own stretch of the text, as every cut counts characters from the start.
        stretch = text.substr(at + 1, F.greatest(F.lit(0), F.element_at(run, -1)["start"] - at))
        cut_text = F.aggregate(run, state(at, at, stretch), cut)
        return _once(cut_text, lambda done: F.struct(done["at"].alias("at"), F.array_join(done["parts"], "").alias("text")))

    def join(runs: Column) -> Column:
        rest = text.substr(F.element_at(runs, -1)["at"] + 1, F.length(text))
        return F.concat(F.array_join(runs["text"], ""), rest)

    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.when(F.size(findings) > 0, _once(_fold_in_runs(findings, nothing, cut_run), join)).otherwise(text)
