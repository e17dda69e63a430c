"""Secrets in texts, told from copied examples by who holds them.

Candidates are found by format.  The hash of each candidate is then counted over the whole corpus:
a value that many owners or many repositories hold is a published example, one that stays with few
looks live.
Formats that are less certain count as secrets only when they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexalign.llm import spans as sp
from lexalign.session import reliable_checkpoint

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
ASSIGNED_HINT = r"(?i)passw|secret|token|api_?key"
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
# Formats of service tokens, private keys and signed web tokens; none overlaps the kinds above.
SERVICE = (
    r"gh[pousr]_[A-Za-z0-9]{20,}+|xox[abprs]-[A-Za-z0-9-]{20,}+|sk_(?:live|test)_[A-Za-z0-9]{16,}+"
    r"|eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
)
BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "service"]
MAX_OWNERS = 2
MAX_REPOSITORIES = 20
REDACTED = "[SECRET]"


def candidates(text: Column) -> Column:
    """Every span that has the format of a secret, by start and kind."""
    text = F.coalesce(text, F.lit(""))
    found = F.concat(
        sp.find(text, ASSIGNED, "assign", lambda v: F.length(F.regexp_extract(v, ASSIGNED, 2)) >= 8, ASSIGNED_HINT),
        sp.find(text, ACCESS, "access", lambda v: F.length(v) >= 16),
        sp.find(text, HEX, "hex", lambda v: F.lit(True)),
        sp.find(text, SERVICE, "service", lambda v: F.lit(True)),
    )
    return F.when(F.size(found) > 0, sp.in_order(found, KINDS, start_first=True)).otherwise(found)


def secret_value(span: Column) -> Column:
    """The credential itself, without the name it is assigned to."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGNED, 2)).otherwise(span["value"])


def find_secrets(docs: DataFrame, keep: list[str], repository: str, owner: str, max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """The columns ``keep`` with ``found``: spans with ``owners``, ``repositories`` and ``live``.

    A candidate is live-looking when at most ``max_owners`` owners hold its value, in at most
    ``max_repositories`` repositories; null is an owner, and a repository, of its own.  Spans of the kind ``service`` stay only when they do.
    Texts that are null or empty have none.  Every row is kept, repeated rows too.
    """
    rows = reliable_checkpoint(
        docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            F.struct(*keep).alias("row"),
            F.xxhash64(repository, F.col(repository).isNull()).alias("repository"),
            F.xxhash64(owner, F.col(owner).isNull()).alias("owner"),
            candidates(F.col("text")).alias("spans"),
        )
    )
    each = rows.where(F.size("spans") > 0).select("row_no", "repository", "owner", F.explode("spans").alias("span"))
    each = each.withColumn("hash", F.sha2(secret_value(F.col("span")), 256))
    holders = (
        each.groupBy("hash", "owner", "repository").agg(F.lit(1))
        .groupBy("hash", "owner").agg(F.count("*").alias("n"))
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    )
    judged = (
        each.join(holders, "hash")
        .withColumn("live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
        .where((F.col("span.kind") != "service") | F.col("live"))
        .groupBy("row_no")
        .agg(F.collect_list(F.struct("span.*", "hash", "owners", "repositories", "live")).alias("found"))
    )
    return rows.join(judged, "row_no", "left").select(
        "row.*", F.coalesce(sp.in_order(F.col("found"), KINDS, start_first=True), F.array()).alias("found")
    )


def _redacted(text: Column, secrets: Column) -> Column:
    """``text`` with the places ``secrets`` (``start``, ``end``, by start) replaced; overlapping ones as one."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, secret: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, secret["start"] - done["at"])
        out = F.when(secret["start"] >= done["at"], F.concat(done["out"], gap, F.lit(REDACTED))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], secret["end"]).alias("at"), out.alias("out"))

    return F.aggregate(secrets, begin, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def redact_live_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """``docs`` with every live-looking credential replaced where it was found.

    The name a credential is assigned to stays, and so do copied examples, the same word elsewhere in
    the text, and clean texts.  ``n_chars``, if there, follows the text.  Columns may have any names;
    every row stays, repeated rows and null texts too.
    """
    keys = ["repository", "owner", "text_hash"]
    keyed = [F.col(repository).alias("repository"), F.col(owner).alias("owner"), F.xxhash64("text").alias("text_hash")]
    marked = find_secrets(docs.select(*keyed, "text"), keys, "repository", "owner")
    # The credential is the end of its span.
    place = F.transform(
        F.filter("found", lambda s: s["live"]), lambda s: F.struct((s["end"] - F.length(secret_value(s))).alias("start"), s["end"].alias("end"))
    )
    found = marked.select(*keys, F.array_sort(place).alias("live")).where(F.size("live") > 0).dropDuplicates(keys)
    left = docs.select(F.struct("*").alias("row"), *keyed, F.col("text").alias("content"))
    same = [left[k].eqNullSafe(found[k]) for k in keys]
    out = left.join(found, same[0] & same[1] & same[2], "left").select(
        "row", F.when(F.col("live").isNull(), F.col("content")).otherwise(_redacted(F.col("content"), F.col("live"))).alias("text"), F.col("live").isNotNull().alias("changed")
    )
    new = {"text": F.col("text"), "n_chars": F.when(F.col("changed"), F.length("text")).otherwise(F.col("row").getField("n_chars")) if "n_chars" in docs.columns else None}
    return out.select(*(new[c].alias(c) if c in new else F.col("row").getField(c).alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, places, and how many look live."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    base = F.filter("found", lambda s: s["kind"].isin(BASE_KINDS))
    return find_secrets(docs, ["doc_id"], "doc_id", "source").select(
        "doc_id",
        *(sp.count(F.col("found"), k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(sp.places(base), 256).alias("base_sha256"),
        sp.places(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("found", lambda s: ~s["live"])).cast("long").alias("n_shared"),
    )
