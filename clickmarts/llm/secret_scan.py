"""Finding secrets in texts, scanning every distinct text and rule only once.

Texts are addressed by the SHA-256 of their content, so copies of a text, and
versions of a file that return to earlier content, are scanned once.  A ledger
folder keeps which texts were scanned with which version of which rule, and the
findings.  A later run scans only texts or rule versions that the ledger lacks,
then joins the findings back to every place where a text occurs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmarts.session import job_folder, materialize


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose matches, left to right without overlap, are secrets if the
    text of ``group`` has at least ``least`` characters.  Raise ``version`` with
    every change, so that texts are scanned again."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: From the BEGIN line to the next END line, whatever lies between: line ends may be
#: escaped, and encrypted keys have headers.  A key cut off before its END line, or
#: before another BEGIN line, reaches as far as headers and Base64 do.  The repeats that
#: never give back (``*+``) keep long runs of line ends or headers off the matcher's stack.
_PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
                r"|(?:(?:\s|\\[rn])*+(?:Proc-Type|DEK-Info):[A-Za-z0-9, -]*+)*+[A-Za-z0-9+/=\s\\]*+)")

#: Credential assignments, cloud access keys and long hexadecimal keys, then
#: token formats that carry their own mark.
RULES = [
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 32),
    SecretRule("private_key", _PRIVATE_KEY, 40, version=3),
    SecretRule("github", r"\b(gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{60,})", 40),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", 15),
    SecretRule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 30),
]


def _matches(rule: SecretRule) -> Column:
    """Lengths of every match of a rule in ``text`` and of the gap before it, in order."""
    every = F.lit(rule.pattern)
    pieces = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"),
                          F.regexp_extract_all("text", every, F.lit(0)).alias("whole"),
                          F.regexp_extract_all("text", every, F.lit(rule.group)).alias("part"))
    return F.transform(pieces, lambda piece, at: F.struct(
        F.lit(rule.kind).alias("kind"), at.alias("at"), F.length(piece["gap"]).alias("gap"),
        F.coalesce(F.length(piece["whole"]), F.lit(0)).alias("length"), (F.length(piece["part"]) >= rule.least).alias("secret")))


def _scan(blobs: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """Rows (blob, rules, matches): the rule versions now scanned and their matches."""
    found = [F.when(F.array_contains("rules", rule.name) & F.col("text").rlike(rule.pattern), _matches(rule)) for rule in rules]
    return blobs.select("blob", "rules", F.flatten(F.array_compact(F.array(*found))).alias("matches"))


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def update_ledger(texts: DataFrame, ledger: str, rules: list[SecretRule]) -> None:
    """Scan the rows (blob, text) for rule versions that the ledger lacks, and add them to it."""
    spark = texts.sparkSession
    wanted = F.array(*[F.lit(rule.name) for rule in rules])
    blobs = texts.groupBy("blob").agg(F.first("text").alias("text"))
    if _exists(spark, f"{ledger}/scanned"):
        seen = spark.read.parquet(f"{ledger}/scanned").select("blob", F.explode("rules").alias("rule"))
        seen = seen.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        blobs = (blobs.join(seen, "blob", "left")
                 .withColumn("rules", F.when(F.col("seen").isNull(), wanted).otherwise(F.array_except(wanted, "seen")))
                 .where("size(rules) > 0"))
    else:
        blobs = blobs.withColumn("rules", wanted)
    scanned = materialize(_scan(blobs, rules), "secret_matches")
    hits = scanned.select("blob", F.inline("matches"))
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("blob", "kind").orderBy("at"))
    versions = F.create_map(*[F.lit(x) for rule in rules for x in (rule.kind, rule.name)])
    findings = (hits.withColumn("end", end.cast("long")).where("secret")
                .select("blob", F.element_at(versions, F.col("kind")).alias("rule"),
                        (F.col("end") - F.col("length")).alias("start"), "end"))
    # Findings first: texts count as scanned only once their findings are stored.
    findings.write.mode("append").parquet(f"{ledger}/findings")
    scanned.select("blob", "rules").write.mode("append").parquet(f"{ledger}/scanned")


def scan_secrets(versions: DataFrame, ledger: str, rules: list[SecretRule] = RULES) -> DataFrame:
    """Add ``findings`` to rows with a ``text``: an array of (start, rank, kind, end), sorted.

    ``versions`` may hold every historical version of every file; all its columns
    stay.  start and end count code points, end is exclusive, and rank is the
    rule's place in ``rules``.  NULL and empty texts have no findings.  ``ledger``
    is a folder that only this function writes to; one that does not exist yet is
    an empty ledger.  Runs that write to one ledger must follow each other.  A run
    that broke off leaves its texts to be scanned again; repeated findings count once.
    """
    address = F.unhex(F.sha2("text", 256))
    update_ledger(versions.where("text <> ''").select(address.alias("blob"), "text"), ledger, rules)
    place = {rule.name: rank for rank, rule in enumerate(rules)}
    listed = versions.sparkSession.createDataFrame(
        [(rule.name, place[rule.name], rule.kind) for rule in rules], "rule string, rank int, kind string")
    findings = (versions.sparkSession.read.parquet(f"{ledger}/findings").join(F.broadcast(listed), "rule")
                .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("start", "rank", "kind", "end"))).alias("found")))
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return (versions.withColumn("secret_blob", address)
            .join(findings.withColumnRenamed("blob", "secret_blob"), "secret_blob", "left")
            .withColumn("findings", F.coalesce("found", none)).drop("secret_blob", "found"))


def redact_secrets(documents: DataFrame, ledger: str, rules: list[SecretRule] = RULES, mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by a mark; n_chars follows.

    Overlapping secrets are replaced together; other texts stay as they are.
    """
    row = documents.select("text", F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("row"))
    scanned = scan_secrets(row, ledger, rules)

    def cut(done: Column, secret: Column) -> Column:
        gap = F.substring(F.col("text"), (done["upto"] + 1).cast("int"), (secret["start"] - done["upto"]).cast("int"))
        added = F.when(secret["start"] >= done["upto"], F.concat(done["parts"], F.array(gap, F.lit(mark)))).otherwise(done["parts"])
        return F.struct(added.alias("parts"), F.greatest(done["upto"], secret["end"]).alias("upto"))

    def close(done: Column) -> Column:
        rest = F.substring(F.col("text"), (done["upto"] + 1).cast("int"), F.length("text"))
        return F.array_join(F.concat(done["parts"], F.array(rest)), "")

    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).cast("long").alias("upto"))
    clean = F.when(F.size("findings") > 0, F.aggregate("findings", start, cut, close)).otherwise(F.col("text"))
    # Generating a row per text keeps the replacement from being worked out twice.
    cleaned = scanned.withColumn("clean", F.explode(F.array(clean)))
    changed = {"text": F.col("clean")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(F.size("findings") > 0, F.length("clean").cast("long")).otherwise(F.col("row.n_chars"))
    return cleaned.select(*[changed.get(name, F.col("row")[name]).alias(name) for name in documents.columns])


def _spans(findings: Column | str) -> Column:
    return F.array_join(F.transform(findings, lambda found: F.concat_ws(":", found["kind"], found["start"], found["end"])), ",")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in all documents, scanned into a new ledger."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scanned = scan_secrets(documents, job_folder(spark, "secret_ledger", fresh=True)).drop("text")
    base = ["assign", "access", "hex"]
    kinds = F.transform("findings", lambda found: found["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in base]
    counts = [(F.size("findings") - others).cast("long").alias(f"n_{kind}") for kind, others in zip(base, counts)]
    return scanned.select("doc_id", *counts,
                          F.sha2(_spans(F.filter("findings", lambda found: found["kind"].isin(base))), 256).alias("base_sha256"),
                          _spans("findings").alias("spans"))
