"""Personal data in texts: generous candidates, judged by boosted trees.

Strict formats are always found.  Looser generators propose further spans, which may overlap; trees
learn from format and context to tell personal numbers from dates, versions and amounts, and a
threshold set on rows they have not seen selects the candidates to add.
"""

from __future__ import annotations

import random

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexalign.llm import spans as sp
from lexalign.session import reliable_checkpoint

# A match starts where a run of its characters starts, or where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Mail addresses written out in words, and long digit groups of any layout.
LOOSE_EMAIL = r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+[\x20]?[\[(]at[\])][\x20]?[A-Za-z0-9.-]{1,255}+"
LOOSE_NUMBER = r"(?<![A-Za-z0-9])[(+]?[0-9](?:[\x20().-]{0,2}+[0-9]){6,30}+(?![A-Za-z0-9])"
KINDS = ["email", "ip", "card", "phone"]
ADDED = ["loose_email", "loose_number"]
FEATURES = ["digits", "groups", "length", "plus", "dots", "dashes", "spaces", "brackets", "at_sign", "first_digit", "named", "glued"]
NAMES = r"(?i)(tel|phone|call|mobile|fax|mail|contact|card|visa|address|ip)[^A-Za-z]{0,6}$"
CALLED = r"(?i)(?<![a-z])(?:tel|telephone|phone|call|mobile|fax)[^A-Za-z0-9]{0,6}$"
COUNTRY_CODE = r"^\+(?:[17]|[0-9]{2,3}(?=[\x20().-])|[0-9]{2})[\x20.-]*"
# Numbers that are surely not personal: dates and spans of years, versions, amounts, book numbers,
# and more digits than a card has.
IMPERSONAL = "|".join([
    r"^(?:19|20)[0-9]{2}[\x20.-]?(?:0[1-9]|1[0-2])[\x20.-]?(?:0[1-9]|[12][0-9]|3[01])(?:\x20[0-9]{2})?$",
    r"^[0-3]?[0-9][.-][01]?[0-9][.-](?:19|20)[0-9]{2}$",
    r"^(?:19|20)[0-9]{2}\x20?-\x20?(?:19|20)[0-9]{2}$",
    r"^(?:0|[1-9][0-9]?)\.[0-9]{1,2}\.[0-9]{3,}(?:\.[0-9]+)?$",
    r"^[1-9][0-9]?(?:[\x20.][0-9]{3}){2,}$",
    r"^[0-9]+\.[0-9]{1,2}$",
    r"^97[89]-?[0-9](?:-?[0-9]){9}$",
    r"^[^0-9]?(?:[0-9][^0-9]*){20,}$",
])
# Layouts with any digit for #, so that both labels have examples whatever the texts hold.
NATIONAL_LAYOUTS = [
    "(###) ###-####", "###-###-####", "###.###.####", "### ### ####", "0## #### ####", "0#### ######", "0### #######",
    "0###-#######", "0# ## ## ## ##", "0#.##.##.##.##",
]
IMPERSONAL_LAYOUTS = [
    "20##-0#-1#", "19##-1#-2#", "1#.0#.20##", "20##0#1#", "19##-20##", "20##-0#-1# 1#", "1#.#.#####", "1#.#.#####.####", "#.#.####",
    "#.###.###", "## ### ###", "######.##", "978-#-##-######-#", "#" * 20, "#" * 26,
]
LAYOUT_EXAMPLES = 100
MAX_TRAINING_ROWS = 20_000
MIN_PRECISION = 0.99


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` end in their right check digit."""
    digits = F.reverse(_digits(value))

    def weighed(i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + weighed(i)) % 10 == 0


def _small_parts(value: Column) -> Column:
    """Whether no part of an address is above 255; leading zeros don't count."""
    short = F.transform(F.split(value, "[.]"), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    return F.forall(short, lambda p: (F.length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255))


def strict_spans(text: Column) -> Column:
    return F.concat(
        sp.find(text, EMAIL, "email", lambda v: F.lit(True), "@"),
        sp.find(text, IP, "ip", _small_parts, r"[0-9]\.[0-9]"),
        sp.find(text, CARD, "card", lambda v: F.length(_digits(v)).between(16, 19) & passes_luhn(v), r"[0-9][\x20-]?[0-9]"),
        sp.find(text, PHONE, "phone", lambda v: F.length(_digits(v)).between(8, 15), r"\+[0-9]"),
    )


def loose_spans(text: Column) -> Column:
    return F.concat(
        sp.find(text, LOOSE_EMAIL, "loose_email", lambda v: F.lit(True), r"[\[(]at[\])]"),
        sp.find(text, LOOSE_NUMBER, "loose_number", lambda v: F.lit(True), r"[0-9][\x20().-]{0,2}[0-9]"),
    )


def _features(span: Column) -> list[Column]:
    def many(pattern: str) -> Column:
        return F.regexp_count(span["value"], F.lit(pattern))

    first = F.coalesce(F.regexp_extract(span["value"], "[0-9]", 0).try_cast("int"), F.lit(-1))
    columns = [
        many("[0-9]"), many("[0-9]+"), F.length(span["value"]), many("[+]"), many("[.]"), many("-"), many(" "),
        many("[()]"), many(r"@|[\[(]at[)\]]"), first,
        span["before"].rlike(NAMES).cast("int"), span["before"].rlike("[A-Za-z0-9_/=-]$").cast("int"),
    ]
    return [c.cast("double").alias(name) for c, name in zip(columns, FEATURES, strict=True)]


def layout_examples(spark: SparkSession) -> DataFrame:
    """``span, label`` of numbers in common layouts, the same in every run."""
    pick, rows = random.Random(7), []
    for label, layouts in ((1.0, NATIONAL_LAYOUTS), (0.0, IMPERSONAL_LAYOUTS)):
        for layout in layouts * LAYOUT_EXAMPLES:
            value = "".join(str(pick.randrange(10)) if c == "#" else c for c in layout)
            rows.append(((0, len(value), "loose_number", value, " "), label))
    return spark.createDataFrame(rows, f"span {sp.SPAN}, label double")


def labelled_spans(strict: DataFrame, loose: DataFrame) -> DataFrame:
    """``span, label`` of the spans whose label is sure; the others are only judged.

    Personal are strict spans, international numbers as they are dialled at home, and numbers after a
    word like "phone".  Addresses of machines are left out, since versions look like them.
    """
    value, before = F.col("span.value"), F.col("span.before")
    home = F.regexp_replace(value, COUNTRY_CODE, "")
    national = strict.where((F.col("span.kind") == "phone") & (F.length(_digits(home)) >= 7))
    called = before.rlike(CALLED) & F.length(_digits(value)).between(7, 15)
    impersonal = value.rlike(IMPERSONAL)
    sure = loose.where((F.col("span.kind") == "loose_number") & (called != impersonal))
    return (
        strict.where("span.kind != 'ip'").select("span", F.lit(1.0).alias("label"))
        .unionByName(national.select(F.col("span").withField("value", home).alias("span"), F.lit(1.0).alias("label")))
        .unionByName(sure.select("span", called.cast("double").alias("label")))
    )


class Judge:
    """Trees that score candidates, and the score from which they are redacted."""

    def __init__(self, examples: DataFrame) -> None:
        """``examples`` has the features and ``label``; one part in five sets the threshold.

        The threshold is the lowest score above which ``MIN_PRECISION`` of those rows are positive.
        With examples of one label only, nothing is ever selected.
        """
        self.vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
        rows = reliable_checkpoint(self.vector.transform(examples).withColumn("fold", F.pmod(F.xxhash64(*FEATURES, "pick"), F.lit(5))))
        self.model, self.threshold = None, 2.0
        if rows.where("fold > 0").select("label").distinct().count() < 2:
            return
        self.model = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(rows.where("fold > 0"))
        bins = self.score(rows.where("fold = 0")).groupBy(F.round("score", 2).alias("score")).agg(F.sum("label").alias("good"), F.count("*").alias("n"))
        good = total = 0.0
        for row in sorted(bins.collect(), key=lambda r: -r["score"]):
            good, total = good + row["good"], total + row["n"]
            if good >= MIN_PRECISION * total:
                self.threshold = row["score"]

    def score(self, rows: DataFrame) -> DataFrame:
        return self.model.transform(rows).withColumn("score", vector_to_array("probability")[1])

    def select(self, candidates: DataFrame) -> DataFrame:
        if self.model is None:
            return candidates.limit(0)
        return self.score(self.vector.transform(candidates)).where(F.round("score", 2) >= self.threshold)


def find_personal_data(docs: DataFrame, keep: list[str], max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """The columns ``keep`` with ``found``, the spans of personal data in ``text`` by kind and start.

    The trees learn from spans whose label is sure, at most about ``max_training_rows`` of each label,
    chosen by a hash, and from examples of common layouts.  All other candidates, such as mail
    addresses written out in words, have no label and are only judged.  A loose span that overlaps a strict one is dropped.  Texts that
    are null or empty have no spans.  Every row is kept, repeated rows too.
    """
    text = F.coalesce("text", F.lit(""))
    rows = reliable_checkpoint(
        docs.select(F.monotonically_increasing_id().alias("row_no"), F.struct(*keep).alias("row"), strict_spans(text).alias("strict"), loose_spans(text).alias("loose"))
    )
    loose = rows.select("row_no", F.explode(sp.apart_from(F.col("loose"), F.col("strict"))).alias("span"))
    pick = F.pmod(F.xxhash64("span.value", "span.before"), F.lit(1 << 20)).alias("pick")
    labelled = labelled_spans(rows.select(F.explode("strict").alias("span")), loose).select("*", pick)
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    share = {k: int(min(1.0, max_training_rows / n) * (1 << 20)) for k, n in counts.items()}
    chosen = labelled.where(F.col("pick") < F.when(F.col("label") > 0, share.get(1.0, 0)).otherwise(share.get(0.0, 0)))
    chosen = chosen.unionByName(layout_examples(docs.sparkSession).select("*", pick))
    judge = Judge(chosen.select("label", "pick", *_features(F.col("span"))))
    added = judge.select(loose.select("row_no", "span", *_features(F.col("span")))).groupBy("row_no").agg(F.collect_list("span").alias("added"))
    every = F.concat("strict", F.coalesce("added", sp.none_found()))
    return rows.join(added, "row_no", "left").select("row.*", sp.in_order(every, [*KINDS, *ADDED], start_first=False).alias("found"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by strict kind, and all places."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = F.col("found")
    return find_personal_data(docs, ["doc_id"]).select(
        "doc_id",
        *(sp.count(found, k).alias(f"n_{k}") for k in KINDS),
        F.sha2(sp.places(F.filter(found, lambda s: s["kind"].isin(KINDS))), 256).alias("base_sha256"),
        sp.places(found).alias("spans"),
    )
