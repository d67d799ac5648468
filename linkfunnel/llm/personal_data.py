"""Personal data in texts: pattern matches, and further candidates chosen by boosted trees.

Patterns with checks find e-mail addresses, IP addresses, card numbers and
international phone numbers. Broader generators propose what those don't
cover: runs of letters and digits that may be secrets, and numbers that may be
national phone or identity numbers. Boosted trees judge the proposals by their
form and the signs around them. They learn from words that name such data,
like "token" or "phone", just before a proposal; the words themselves are kept
from the trees, which therefore also find data that nothing names. A threshold
calibrated on held-out texts selects what is added.

Everything on the documents' way is a column expression: one scan, no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Repeated groups take all they can and give nothing back, so long matches need no stack.
EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]++)++"
# A match can only begin where a run of digits begins.
IP = r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"
IP_VALID = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
# Separators that don't stand between two digits are blanked out first.
LOOSE_SEPARATOR = r"(?<![0-9])[ -]|[ -](?![0-9])"
CARD = r"[0-9][0-9 -]+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone", "secret", "number"]
GENERATORS = {"secret": r"[A-Za-z0-9+/_-]{16,}+", "number": r"(?<![A-Za-z0-9])\(?[0-9][0-9 ().-]{5,}[0-9](?![A-Za-z0-9])"}
FEATURES = ["secret", "length", "digits", "capitals", "small_letters", "beyond_hex", "separators", "brackets", "quoted", "assigned", "letter_after"]
# Words that name personal data or secrets, right before them.
NAMED = r"(?i)(token|secret|password|passwort|api.?key|phone|tel[e\u00e9]?fono?|telefon|fax|ssn|passport|iban|account)\W{0,6}$"
# Proposals of a form that words name at least this often are taken for personal data, named or not.
NAMED_SHARE = 0.5


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the digits' weighted sum is a multiple of ten, doubling every second one from the right."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 1, (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)).otherwise(d.cast("int"))
    )
    return F.aggregate(doubled, F.lit(0).cast("long"), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches as structs of start, kind number, end (in characters, exclusive) and text."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.filter(F.arrays_zip(between.alias("between"), found.alias("found")), lambda pair: pair["found"].isNotNull())

    # The text before match i is the pieces and matches before it. Starts are gathered
    # as text: a growing array of structs would be copied in full for every match.
    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        return F.struct((start + F.length(pair["found"])).alias("at"), F.concat(state["starts"], start.cast("string"), F.lit(" ")).alias("starts"))

    starts = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.lit("").alias("starts")), step, lambda state: F.split(state["starts"], " "))
    number = F.lit(KINDS.index(kind))

    def span(match: Column, start: Column) -> Column:
        at = start.try_cast("int")
        return F.struct(at.alias("start"), number.alias("kind"), (at + F.length(match)).alias("end"), match.alias("text"))

    # The starts end with an empty piece, which no match belongs to.
    return F.filter(F.zip_with(found, starts, span), lambda each: each["text"].isNotNull())


def checked(kind: str) -> Callable[[Column], Column]:
    """What a match of the kind must fulfil."""

    def test(span: Column) -> Column:
        n = F.length(digits_of(span["text"]))
        return {
            "email": F.lit(True),
            "ip": span["text"].rlike(IP_VALID),
            "card": n.between(12, 19) & luhn(digits_of(span["text"])),
            "phone": n.between(9, 15),
        }[kind]

    return test


def with_base_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text, base``: the checked pattern matches of each text, by start and kind."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    digit = F.col("text").rlike("[0-9]")
    # A cheap test spares most texts the costly patterns.
    needs = {"email": F.col("text").contains("@"), "ip": digit, "card": digit, "phone": F.col("text").rlike(r"\+[0-9]")}
    patterns = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
    none = F.array().cast("array<struct<start:int,kind:int,end:int,text:string>>")
    found = []
    for kind, pattern in patterns.items():
        source = F.regexp_replace("text", LOOSE_SEPARATOR, "_") if kind == "card" else F.col("text")
        found.append(F.when(needs[kind], F.filter(matches(source, pattern, kind), checked(kind))).otherwise(none))
    return docs.withColumn("base", F.array_sort(F.concat(*found)))


def with_proposals(docs: DataFrame) -> DataFrame:
    """Add ``proposed``: the generators' spans that no checked match overlaps, with their features and whether a word names them."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int,text:string>>")
    mixed = lambda span: span["text"].rlike("[0-9]") & span["text"].rlike("[A-Za-z]")
    secrets = F.when(F.col("text").rlike("[A-Za-z0-9+/_-]{16}"), F.filter(matches(F.col("text"), GENERATORS["secret"], "secret"), mixed)).otherwise(none)
    numbers = F.when(F.col("text").rlike("[0-9][0-9 ().-]{5}"), matches(F.col("text"), GENERATORS["number"], "number")).otherwise(none)

    def described(span: Column) -> Column:
        inner = span["text"]
        before = F.col("text").substr(F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
        count = lambda marks: F.length(F.regexp_replace(inner, f"[^{marks}]+", "")).cast("double")
        true = lambda test: F.coalesce(test, F.lit(False)).cast("double")
        values = {
            "secret": true(span["kind"] == KINDS.index("secret")),
            "length": F.length(inner).cast("double"),
            "digits": count("0-9"),
            "capitals": count("A-Z"),
            "small_letters": count("a-z"),
            "beyond_hex": count("g-zG-Z+/_"),
            "separators": count(r" .\-"),
            "brackets": count("()"),
            "quoted": true(before.rlike("[\"'`]$")),
            "assigned": true(before.rlike("[=:][ \"'`]*$")),
            "letter_after": true(F.col("text").substr(span["end"] + 1, F.lit(1)).rlike(r"\p{L}")),
        }
        named = [value.alias(name) for name, value in values.items()]
        return F.struct(*(span[x].alias(x) for x in ("start", "kind", "end")), true(before.rlike(NAMED)).alias("named"), *named)

    # Bound as a variable, the checked matches are worked out once, not for every proposal.
    def free(base: Column) -> Column:
        hit = lambda span: F.exists(base, lambda known: (known["start"] < span["end"]) & (span["start"] < known["end"]))
        return F.transform(F.filter(F.concat(secrets, numbers), lambda span: ~hit(span)), described)

    return docs.withColumn("proposed", F.transform(F.array("base"), free)[0])


def trees(model) -> list[tuple[float, object]]:
    """A fitted model's trees as nested tuples ``(feature, threshold, left, right)`` with numbers as leaves."""

    def node(n):
        if n.getClass().getSimpleName() == "LeafNode":
            return float(n.prediction())
        return n.split().featureIndex(), float(n.split().threshold()), node(n.leftChild()), node(n.rightChild())

    return [(weight, node(tree._call_java("rootNode"))) for weight, tree in zip(model.treeWeights, model.trees, strict=True)]


def margin(forest: list[tuple[float, object]], span: Column) -> Column:
    """The boosted score of a proposal as an expression over its features."""

    def value(node) -> Column:
        if isinstance(node, float):
            return F.lit(node)
        feature, threshold, left, right = node
        return F.when(span[FEATURES[feature]] <= threshold, value(left)).otherwise(value(right))

    total = F.lit(0.0)
    for weight, tree in forest:
        total = total + F.lit(float(weight)) * value(tree)
    return total


def counted_proposals(docs: DataFrame) -> DataFrame:
    """How often each form of proposal occurs in all texts: ``held, label``, the features and ``n``.

    ``held`` marks a quarter of the texts, by the hash of their ids, and
    ``label`` whether a word names the proposal.
    """
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    # Every proposal has a digit.
    found = with_proposals(with_base_spans(docs.where(F.col("text").rlike("[0-9]"))))
    rows = found.select(held.alias("held"), F.explode("proposed").alias("span"))
    return rows.groupBy("held", F.col("span.named").alias("label"), *(F.col(f"span.{name}").alias(name) for name in FEATURES)).agg(
        F.count("*").cast("double").alias("n")
    )


def learn(docs: DataFrame) -> tuple[list[tuple[float, object]], float] | None:
    """Boosted trees and the threshold, calibrated on held-out texts, from which proposals count as personal data.

    All texts are used; proposals of one form are a single row that weighs as
    often as it occurs. None when words name all of the proposals or none.
    """
    rows = counted_proposals(docs).persist()
    try:
        held = F.col("held")
        gathered = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.where(~held))
        if gathered.select("label").distinct().count() < 2:
            return None
        forest = trees(GBTClassifier(maxIter=8, maxDepth=3, seed=1, weightCol="n").fit(gathered))
        scored = rows.where(held).select("label", "n", F.round(margin(forest, F.struct(*FEATURES)), 3).alias("score"))
        steps = scored.groupBy("score").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("score")).collect()
        # The threshold above which named proposals outweigh the others most.
        gain = best = 0.0
        threshold = float("inf")
        for step in steps:
            gain += step["right"] - NAMED_SHARE * step["n"]
            if gain > best:
                best, threshold = gain, step["score"]
        return forest, threshold
    finally:
        rows.unpersist()


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def of_kind(number: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == number


def find(docs: DataFrame) -> DataFrame:
    """Find personal data in every text.

    Returns per row ``doc_id``, how many spans of each kind the checked
    patterns find, ``base`` (those spans) and ``spans`` (with those the trees
    add), both as ``kind:start:end`` in characters. A null text counts as
    empty. Repeated rows are searched each on their own; other columns are
    ignored.
    """
    known = learn(docs)
    found = with_base_spans(docs)
    spans = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    if known and known[1] < float("inf"):
        forest, threshold = known
        found = with_proposals(found)
        chosen = F.filter("proposed", lambda s: F.round(margin(forest, s), 3) >= threshold)
        added = F.transform(chosen, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
        spans = F.array_sort(F.concat(spans, added))
    counts = [
        F.size(F.filter("base", of_kind(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])
    ]
    return found.select("doc_id", *counts, listed(F.col("base")).alias("base"), listed(spans).alias("spans"))
