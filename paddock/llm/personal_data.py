"""Personal data: fixed rules plus candidates that boosted trees accept.

Fixed rules find e-mail addresses, IP addresses, payment cards and phone numbers.
Wide generators propose further spans, and gradient-boosted trees score them by
format and context.  The trees learn from confirmed spans, from the same spans
written in ways that no rule matches, and from what the words before a proposal say.
A threshold for each kind, calibrated on held-out examples, selects what is added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import written
from paddock.llm.text import found, match_spans, span_list

# Possessive quantifiers and look-behinds keep every pattern linear in the text.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What every match holds; texts without it are not searched.
NEEDED = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+", "number": "[0-9]",
          "address": r"@|[(\[]at[)\]]"}

GENERATORS = {
    "address": r"(?<![^\s<>,;(\[])[^\s@<>,;(\[]++(?:@|\x20?[(\[]at[)\]]\x20?)[^\s@<>,;]+",
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().:/-]{0,2}[0-9]){6,}+(?![0-9A-Za-z])",
}
# Words before a number or address that say what it is.
CONTEXTS = {
    "says_phone": r"phone|tel\b|call|fax|mobile", "says_card": r"card|visa|credit|payment",
    "says_mail": r"mail|contact|write", "says_host": r"\bip\b|host|server|address",
}
CONTEXT_CHARS = 24
DOMAIN = r"(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
# How people write what a rule finds so that it no longer does: without the plus sign,
# without the country code too, without separators, and with the at sign spelled out.
REWRITTEN = [(r"^\+", ""), (r"^\+[0-9]{1,3}[\x20.-]*(?=[(0-9])", ""), (r"^\+|[\x20().-]", ""), ("@", "(at)"), ("@", " [at] ")]


def _confirmed(kind: str) -> Callable[[Column], Column]:
    """The check that a match of a rule must pass to count."""
    def check(span: Column) -> Column:
        digits = F.regexp_replace(span["found"], "[^0-9]", "")
        if kind == "ip":
            return F.forall(F.split(span["found"], r"\."),
                            lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
        if kind == "card":
            return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
        return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)
    return check


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda s: s["kind"] == kind


def _labelled(kind: str) -> Callable[[Column], Column]:
    return lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))


def rule_spans(docs: DataFrame) -> DataFrame:
    """Add `rules` (kind, start, end) and `proposed` (start, end, found, before) to `docs`."""
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<string>")
    hits = docs.select("*", *[
        F.when(text.rlike(NEEDED[k]), found(text, p)).otherwise(none).alias(f"hits_{k}")
        for k, p in (RULES | GENERATORS).items()])
    rules = F.concat(*[F.transform(
        F.filter(match_spans(text, p, F.col(f"hits_{k}")), _confirmed(k)), _labelled(k))
        for k, p in RULES.items()])
    proposed = F.transform(
        F.concat(*[match_spans(text, p, F.col(f"hits_{k}")) for k, p in GENERATORS.items()]),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found"),
                           F.lower(F.substring(text, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
                                               .cast("int") + 1, F.least(s["start"], F.lit(CONTEXT_CHARS))
                                               .cast("int"))).alias("before")))
    return hits.withColumns({"rules": rules, "proposed": proposed}).drop(
        *[c for c in hits.columns if c.startswith("hits_")])


def _features() -> dict[str, Column]:
    text, before = F.col("found"), F.col("before")
    digits = F.length(F.regexp_replace(text, "[^0-9]", ""))
    count = {name: F.length(text) - F.length(F.replace(text, F.lit(char)))
             for name, char in (("dots", "."), ("dashes", "-"), ("spaces", " "), ("slashes", "/"), ("colons", ":"))}
    return {
        "length": F.length(text), "digits": digits, **count,
        "plus": text.startswith("+").cast("int"), "bracket": F.contains(text, F.lit("(")).cast("int"),
        "at_sign": F.contains(text, F.lit("@")).cast("int"),
        "luhn": F.coalesce(F.call_function("luhn_check", F.regexp_replace(text, "[^0-9]", "")), F.lit(False)).cast("int"),
        "domain": text.rlike(DOMAIN).cast("int"),
        "first_group": F.length(F.regexp_extract(text, r"^\D*(\d*)", 1)),
        "last_group": F.length(F.regexp_extract(text, r"(\d*)\D*$", 1)),
        **{name: before.rlike(words).cast("int") for name, words in CONTEXTS.items()},
    }


def _kind() -> Column:
    return (F.when(F.col("at_sign") + F.expr("int(found rlike '[A-Za-z]')") > 0, "email")
            .when((F.col("dots") == 3) & (F.col("spaces") == 0), "ip")
            .when(F.col("digits") >= 13, "card").otherwise("phone"))


def _evidence() -> Column:
    """Whether an unconfirmed proposal is of its kind by signs that the rules do not use."""
    kind = F.col("kind")
    return (((kind == "email") & (F.col("domain") == 1))
            | ((kind == "phone") & (F.col("says_phone") == 1) & F.col("digits").between(7, 15))
            | ((kind == "card") & (F.col("says_card") == 1) & (F.col("luhn") == 1)))


def _examples(proposals: DataFrame) -> DataFrame:
    """Labelled examples from all proposals: those, and confirmed ones rewritten.

    Trees see features alone, so examples that agree in them become one row with their
    number `n`.  `held_out` marks those that set thresholds instead of training.
    """
    ways = F.array(F.col("found"), *[
        F.when(F.col("confirmed") & (F.col("found").startswith("+") if "+" in old else F.contains("found", F.lit("@"))),
               F.regexp_replace("found", old, new)) for old, new in REWRITTEN])
    held_out = F.pmod(F.xxhash64("found", "before", "row"), F.lit(5)) == 0
    rows = proposals.select(held_out.alias("held_out"), "before", "confirmed", F.posexplode(ways).alias("way", "found"))
    rows = rows.where("found is not null").withColumns(_features()).withColumn("kind", _kind())
    return (rows.withColumns({"missed": ~F.col("confirmed") | (F.col("way") > 0),
                              "label": (F.col("confirmed") | _evidence()).cast("double")})
            .groupBy("held_out", "kind", "missed", "label", *_features()).agg(F.count("*").alias("n")))


def accepted_spans(proposals: DataFrame, precision: float = 0.9) -> DataFrame:
    """The proposals that boosted trees take for personal data: row, kind, start, end.

    `proposals` holds row, start, end, found, before and confirmed (whether a fixed
    rule found the same place).  All of them serve as examples: four fifths, picked by
    hash, train the trees and the rest set, for each kind, the lowest score from which on
    the stated share is right.  Only examples that no rule matches count there, right and
    wrong ones with equal weight in all.  A kind without such a score, and only right or
    only wrong examples, add nothing.
    """
    names = list(_features())
    rows = proposals.withColumns(_features()).withColumn("kind", _kind())
    examples = written(_examples(proposals), "proposal-examples")
    train = examples.where("not held_out")
    sizes = {r.label: r.n for r in train.groupBy("label").agg(F.sum("n").alias("n")).collect()}     # two rows
    if len(sizes) < 2:
        return rows.where("false").select("row", "kind", "start", "end")
    train = train.withColumn("weight", F.col("n") * F.when(F.col("label") == 1, 1 / sizes[1.0]).otherwise(1 / sizes[0.0])
                             * sum(sizes.values()) / 2)
    shape = VectorAssembler(inputCols=names, outputCol="features")
    trees = GBTClassifier(maxDepth=4, maxIter=10, stepSize=0.3, seed=11, weightCol="weight").fit(shape.transform(train))

    def scored(df: DataFrame) -> DataFrame:
        return trees.transform(shape.transform(df)).withColumn(
            "score", F.floor(vector_to_array("probability")[1] * 100))

    above, kind = Window.partitionBy("kind").orderBy(F.desc("score")), Window.partitionBy("kind")
    right, wrong = [F.coalesce(F.try_divide(F.sum(n).over(above), F.sum(n).over(kind)), F.lit(0.0)) for n in ("right", "wrong")]
    cuts = (scored(examples.where("missed and held_out")).groupBy("kind", "score")
            .agg(F.sum(F.col("n") * F.col("label")).alias("right"), F.sum(F.col("n") * (1 - F.col("label"))).alias("wrong"))
            .withColumn("share", F.try_divide(right, right + wrong))
            .where((F.col("share") >= precision) & (F.col("score") >= 50)).groupBy("kind").agg(F.min("score").alias("cut")))
    return (scored(rows.where("not confirmed")).join(cuts, "kind").where("score >= cut")
            .select("row", "kind", "start", "end"))


def find_personal_data(docs: DataFrame, **options) -> DataFrame:
    """Find personal data in each row of `docs` (doc_id, text).

    Returns one row per input row: doc_id, rules (spans of the fixed rules, by kind
    and start) and added (spans that the trees accept beside them), both arrays of
    (kind, start, end) in code points, `end` exclusive.  Null and empty texts hold
    none.  Other columns of `docs` are ignored.
    """
    spans = written(rule_spans(docs.select("doc_id", "text")).drop("text")
                    .withColumn("row", F.monotonically_increasing_id()), "personal-data-spans")
    proposals = spans.select("row", "rules", F.explode("proposed").alias("p")).select(
        "row", "p.*", F.exists("rules", lambda s: (s["start"] < F.col("p.end")) & (F.col("p.start") < s["end"]))
        .alias("confirmed"))
    added = (accepted_spans(proposals, **options).groupBy("row")
             .agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("added")))
    return spans.join(added, "row", "left").select(
        "doc_id", "rules", F.coalesce("added", F.array().cast(added.schema["added"].dataType)).alias("added"))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, _of_kind(kind))).cast("long")


def all_spans(rules: Column, added: Column) -> Column:
    """Both arrays as one text: by kind in the order of `RULES`, then start."""
    return span_list(F.concat(*[F.array_sort(F.filter(F.concat(rules, added), _of_kind(k))) for k in RULES]))
