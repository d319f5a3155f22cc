"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict formats, with their check digits and limits, give the base spans.  They
miss data that is glued to its neighbours or written loosely.  So generators
with high recall propose further spans, overlapping ones included, and boosted
trees judge each by its shape and context.  A proposal must also pass its kind's
check, such as a card's check digit.

The trees learn from the corpus itself which proposals tend to pass the check,
but never see its outcome.  One in ten order numbers has a right check digit by
chance; as the others like it don't, the trees reject it too, while among card
numbers nearly all pass.  Phone numbers without a country code have no check, so
they are learnt from those within full ones.  Per kind, the least probability
that keeps held-out proposals precise is the threshold.

Everything runs as SQL functions; the trees become expressions.  Null and empty
texts have no spans.  Rows are independent, so repeated rows get equal results.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walltrace.llm.common import table, text_or_empty
from walltrace.llm.spans import find, let, listed, overlaps, written

# What every match of a pattern holds, to pass over other texts quickly.
NEEDS = {"email": ("@",), "ip": (".",), "card": (), "phone": ("+",)}
KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and look-behinds match the same as plain ones here, in time linear in the text.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_LIMITS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
PROPOSED = (
    ("email", ("(at)", "[at]"), r"[A-Za-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]++(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?)[A-Za-z0-9-]++)++"),
    ("card", (), r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    ("card", (), r"(?<![0-9])[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"),
    ("phone", ("+",), r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])"),
    ("phone", (), r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"),
)
# Words before a span, on its line, that speak for its kind, and words that speak of other numbers.
SPEAKS_FOR = {
    "email": r"(?i)(mail|contact|write|reach)[^\n]*$",
    "card": r"(?i)(card|visa|credit|debit|pay)[^\n]*$",
    "phone": r"(?i)(phone|tel|call|mobile|fax|contact|reach)[^\n]*$",
}
OTHER_NUMBERS = r"(?i)\b(order|invoice|item|id|isbn|serial|ref|ticket|tracking|version|hash)\b[^\n]*$"
PRECISION = 0.9


class Judge(NamedTuple):
    """What decides on the proposals of one kind that pass its check."""
    trees: GBTClassificationModel | None  # None: all of them count
    threshold: float


Model = dict[str, Judge]  # by kind; proposals of other kinds don't count


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit holds: every second digit from the right counts twice, less 9 above 9."""
    def counted(i: Column) -> Column:
        digit = F.substring(number, i, F.lit(1))
        return F.when((F.length(number) - i) % 2 == 0, digit).otherwise(
            F.translate(digit, "0123456789", "0246813579")).cast("int")
    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda total, i: total + counted(i)) % 10 == 0


def holds(kind: str, value: Column) -> Column:
    """Whether a strict match passes its kind's limits."""
    if kind == "ip":
        return value.rlike(IP_LIMITS)
    if kind == "card":
        return let(digits(value), lambda d: F.length(d).between(13, 19) & passes_luhn(d))
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


def passes(kind: str, value: Column) -> Column:
    """Whether a proposal is of its kind's strict format, once its loose writing is undone."""
    if kind == "email":
        plain = F.regexp_replace(F.regexp_replace(value, r" ?[(\[]at[)\]] ?", "@"), r" ?[(\[]dot[)\]] ?", ".")
        return plain.rlike(f"^{STRICT[kind]}$")
    return holds(kind, value)


def strict(text: Column) -> Column:
    """Per kind, the strict matches that pass their limits."""
    def of(kind: str) -> Column:
        return listed(F.filter(find(text, STRICT[kind], *NEEDS[kind]), lambda s: holds(kind, s["value"])), kind).alias(kind)
    return F.struct(*map(of, KINDS))


def features(span: Column, source: int) -> Column:
    """What the trees see of a proposal: its shape and the text around it, but not whether it passes its kind's check."""
    kind = PROPOSED[source][0]
    number = digits(span["value"])
    issuer = F.left(number, F.lit(2)) if kind == "card" else F.lit(0)
    flags = [span["value"].startswith("+"), span["value"].contains("("), span["before"].rlike(r"\p{L}$"), span["after"].rlike(r"^\p{L}"),
             span["before"].rlike(SPEAKS_FOR[kind]), span["before"].rlike(OTHER_NUMBERS)]
    sizes = [F.lit(source), F.length(number), F.length(span["value"]), F.length(F.regexp_replace(span["value"], "[^ .-]", "")), issuer]
    return F.array(*[c.cast("double") for c in sizes + flags])


def proposals(text: Column) -> Column:
    """All spans that the generators propose, with their features and whether they pass their kind's check."""
    def of(source: int, kind: str, needs: tuple[str, ...], pattern: str) -> Column:
        return F.transform(find(text, pattern, *needs), lambda s: F.struct(
            F.lit(kind).alias("kind"), s["first"].alias("first"), s["past"].alias("past"),
            passes(kind, s["value"]).alias("passes"), features(s, source).alias("features")))
    return F.concat(*[of(i, *source) for i, source in enumerate(PROPOSED)])


def agreement(proposal: Column, bases: Column) -> Column:
    """1 if a proposal passes its kind's check, else 0; for phone numbers, whether they lie in a full one, null if none is near."""
    inside = F.exists(bases, lambda b: (b["kind"] == "phone") & (b["first"] <= proposal["first"]) & (proposal["past"] <= b["past"]))
    phone = F.when(inside, 1.0).when(F.exists(bases, lambda b: overlaps(proposal, b)), 0.0)
    return F.when(proposal["kind"] == "phone", phone).otherwise(proposal["passes"].cast("double"))


def fit(docs: DataFrame, text: str = "text", key: str = "doc_id") -> Model:
    """Fit and calibrate each kind's trees on its proposals in all documents.

    A kind whose proposals are all positive, or that has none to learn from, needs
    no trees.  One that no threshold makes precise is left out.  Proposals that look
    alike become one row with their number as its weight.
    """
    found = docs.select(
        F.col(key).alias("_key"), strict(text_or_empty(text)).alias("_base"), proposals(text_or_empty(text)).alias("_proposed"))
    bases = F.concat(*[F.col(f"_base.{kind}") for kind in KINDS])
    rows = found.select("_key", bases.alias("_bases"), F.explode("_proposed").alias("_p")).select(
        F.col("_p.features").alias("shape"), F.col("_p.kind").alias("kind"),
        agreement(F.col("_p"), F.col("_bases")).alias("label"),
        (F.pmod(F.xxhash64(F.lit("calibrate"), "_key"), F.lit(3)) == 0).alias("calibrates")).where(F.col("label").isNotNull())
    rows = rows.groupBy("shape", "kind", "label", "calibrates").agg(F.count("*").cast("double").alias("weight")).withColumn(
        "features", array_to_vector("shape")).cache()
    labels = {r["kind"]: set(r["labels"]) for r in rows.where(~F.col("calibrates")).groupBy("kind").agg(F.collect_set("label").alias("labels")).collect()}
    judges = {kind: Judge(None, 0.0) if labels.get(kind, {1.0}) == {1.0} else fit_judge(rows.where(F.col("kind") == kind))
              for kind in dict.fromkeys(kind for kind, *_ in PROPOSED) if labels.get(kind) != {0.0}}
    rows.unpersist()
    return {kind: judge for kind, judge in judges.items() if judge}


def fit_judge(rows: DataFrame) -> Judge | None:
    """Trees fitted to labelled features, with the least threshold that is precise on the rows that calibrate; None if none is."""
    trees = GBTClassifier(maxIter=10, maxDepth=3, seed=7, weightCol="weight").fit(rows.where(~F.col("calibrates")))
    judged = trees.transform(rows.where("calibrates")).groupBy(
        F.floor(vector_to_array("probability")[1] * 100).alias("percent")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all"))
    threshold, right, every = None, 0.0, 0
    for level in judged.orderBy(F.desc("percent")).collect():
        right, every = right + level["right"], every + level["all"]
        if right >= PRECISION * every:
            threshold = max(level["percent"] / 100, 0.5)
    return threshold and Judge(trees, threshold)


def probability(trees: GBTClassificationModel, inputs: Column) -> Column:
    """The boosted trees as an expression over the array of features."""
    def branch(node) -> Column:
        if node.getClass().getSimpleName() == "LeafNode":
            return F.lit(node.prediction())
        split = node.split()
        return F.when(F.get(inputs, split.featureIndex()) <= split.threshold(), branch(node.leftChild())).otherwise(
            branch(node.rightChild()))
    margin = sum((branch(tree._call_java("rootNode")) * weight for tree, weight in zip(trees.trees, trees.treeWeights)), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * margin))


def counts(proposal: Column, model: Model) -> Column:
    """Whether a proposal is likely enough for its kind."""
    verdict = F.lit(False)
    for kind, judge in model.items():
        likely = F.lit(True) if judge.trees is None else probability(judge.trees, proposal["features"]) >= judge.threshold
        verdict = F.when(proposal["kind"] == kind, likely).otherwise(verdict)
    return verdict


def personal_data(text: str | Column, model: Model | None) -> Column:
    """Struct of ``base`` and ``added``, each with an array of spans per kind.

    Added spans overlap no base span of their kind and, of overlapping
    proposals, the longest is taken.
    """
    def added(base: Column, accepted: Column) -> Column:
        def of(kind: str) -> Column:
            mine = F.array_distinct(listed(F.filter(accepted, lambda p: p["kind"] == kind), kind))
            new = F.filter(F.array_except(mine, base[kind]), lambda p: ~F.exists(base[kind], lambda b: overlaps(p, b)))
            longer = lambda a, b: F.struct(a["past"] - a["first"], -a["first"]) > F.struct(b["past"] - b["first"], -b["first"])
            return let(new, lambda spans: F.filter(
                spans, lambda p: ~F.exists(spans, lambda q: overlaps(p, q) & longer(q, p)))).alias(kind)
        return F.struct(*[of(kind) for kind in KINDS])

    def both(base: Column) -> Column:
        if model is None:
            return F.struct(base.alias("base"), F.struct(*[F.slice(base[k], 1, 0).alias(k) for k in KINDS]).alias("added"))
        accepted = F.filter(proposals(text_or_empty(text)), lambda p: p["passes"] & counts(p, model))
        return F.struct(base.alias("base"), let(accepted, lambda a: added(base, a)).alias("added"))

    return let(strict(text_or_empty(text)), both)


def all_spans(found: Column) -> Column:
    """Base and added spans by kind, then position."""
    return F.concat(*[F.array_sort(F.concat(found["base"][kind], found["added"][kind])) for kind in KINDS])


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["first"].alias("first"), s["past"].alias("past"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        hidden = F.concat(done["out"], F.substring(text, done["at"] + 1, s["first"] - done["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.when(s["first"] < done["at"], F.struct(done["out"].alias("out"), F.greatest(done["at"], s["past"]).alias("at"))).otherwise(
            F.struct(hidden.alias("out"), s["past"].alias("at")))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        by_place, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))


def redact(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """The documents with personal data in ``text`` replaced; null texts and other columns stay as they are."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), personal_data(text, model).alias("_found"))
    clean = redacted(F.col("_row")[text], all_spans(F.col("_found")))
    return rows.select(*[clean.alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data("text", fit(docs)).alias("_found"))
    base = F.col("_found.base")
    return found.select(
        "doc_id", *[F.size(base[kind]).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(written(F.concat(*[base[kind] for kind in KINDS])), 256).alias("base_sha256"),
        written(all_spans(F.col("_found"))).alias("spans"))
