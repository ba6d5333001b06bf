"""Find and redact personal data with patterns and boosted trees, in Spark SQL functions only.

Strict patterns find e-mail addresses, ip addresses, card numbers (with a
valid check digit) and international phone numbers.  Loose patterns propose
more spans: obfuscated addresses, numbers in other notations or with a wrong
check digit.  Whether they count depends on their form: digits, groups and
separators.  Evidence for a proposal is a strict match, a hinting word before
it, a valid check digit, or the digit groups of a national phone number.  Each
form is judged by how many of its own proposals have evidence, so neither its
share of the corpus nor that of the strict form matters.  Gradient-boosted
trees, in which every form weighs about the same, stand in for forms that are
too rare to judge alone.

Forms are few and discrete, so the corpus is reduced to one count per form
before training, and the verdict on a form is one digit.  Everything else
happens within a row: nothing is shuffled but those counts.

A null or empty text holds nothing.  Texts count whole, with any number of
spans.  Positions are in characters, ends exclusive.  Columns other than the
text are neither read nor changed; an empty table admits no proposal.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmfunnel.llm.storage import read_table

KINDS = ["email", "ip", "card", "phone"]
# How many values each feature of a form has: kind, digits, groups, first character, separators,
# and whether letters or digits adjoin.
RADIX = {"kind": 4, "digits": 8, "groups": 8, "opening": 4, "separators": 4, "adjoined": 2}
COMBINATIONS = 4 * 8 * 8 * 4 * 4 * 2
# How many proposals the trees' opinion of a form counts for.
STRENGTH = 4
# Share of a form's proposals with evidence from which those with evidence count.  A tenth of all numbers have a
# valid check digit by chance.
EVIDENT = 0.3
# The share from which the others count too.  A missing hint says little, a wrong check digit much.
CERTAIN = {"email": 0.5, "ip": 0.5, "card": 0.9, "phone": 0.5}
# Words that announce each kind, shortly before it.
HINTS = {
    "email": r"(?i)(?:mail|contact|address)[^\n]{0,12}$",
    "ip": r"(?i)(?:\bip\b|host|server|address)[^\n]{0,12}$",
    "card": r"(?i)(?:card|karte|carte|tarjeta|visa|account|iban)[^\n]{0,12}$",
    "phone": r"(?i)(?:phone|\btel|mobil|call|fax|contact)[^\n]{0,12}$",
}
BLOCK = 256
PIECE = 1024


class Pattern(NamedTuple):
    """A regular expression and a character or class without which it cannot match."""

    regex: str
    needs: str


# Possessive repetition and look-behind keep matching linear on any text; the
# matches are those of the plain greedy patterns.
STRICT = {
    "email": Pattern(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": Pattern(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    "card": Pattern(r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]"),
    "phone": Pattern(r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}
LOOSE = {
    "email": Pattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++"
        r"(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]++)++",
        r"@|[(\[]at[)\]]",
    ),
    "ip": Pattern(r"(?<![0-9.,])[0-9]{1,3}+(?:[.,]\x20?[0-9]{1,3}+){3}(?![0-9])", r"[0-9][.,]\x20?[0-9]"),
    "card": Pattern(r"(?<![0-9])[0-9]{2,}+(?:[\x20./-]?[0-9]++)*+", r"[0-9][\x20./-]?[0-9]"),
    "phone": Pattern(r"(?<![0-9])(?:\+|\(|0)[0-9][\x20()./0-9-]{5,}[0-9]", r"[+(0][0-9]"),
}


# Digit groups of phone numbers: after a plus sign, with an area code in brackets, in pairs, or after an area code.
NATIONAL = (
    r"^(?:\+.*|\([0-9]{3}\)\x20?[0-9]{3}[\x20.-][0-9]{4}|\(0[0-9]{1,4}\)[\x20/-]?[0-9]{2,}(?:[\x20-][0-9]{2,})*"
    r"|0[0-9](?:[\x20.-][0-9]{2}){4}|0[0-9]{2,4}[\x20/-][0-9]{3,}(?:[\x20-][0-9]{2,})*)$"
)
DATE = r"^0[0-9]([./-])[0-9]{2}\1(?:19|20)[0-9]{2}(?![0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""

    def plus(total: Column, place: Column) -> Column:
        digit = F.ascii(F.substring(digits, -place, F.lit(1))) - 48
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), plus) % 10 == 0


def passes(kind: str, value: Column) -> Column:
    """The strict test of a value that the kind's strict pattern matched."""
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def strictly(kind: str, value: Column) -> Column:
    """Whether a proposed value is by itself a strict match."""
    return F.when(value.rlike(f"^(?:{STRICT[kind].regex})$"), passes(kind, value)).otherwise(False)


def running(numbers: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Totals or maxima up to each element of an array, built a block at a time so that long arrays stay cheap."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / BLOCK).cast("int")),
        lambda b: F.slice(numbers, b * BLOCK + 1, F.lit(BLOCK)),
    )

    def extend(done: Column, block: Column) -> Column:
        before = F.coalesce(F.try_element_at(F.try_element_at(done, F.lit(-1)), F.lit(-1)), F.lit(0).cast("long"))
        extended = lambda out, n: F.concat(out, F.array(join(F.coalesce(F.try_element_at(out, F.lit(-1)), before), n)))
        return F.concat(done, F.array(F.aggregate(block, F.array().cast("array<long>"), extended)))

    return F.flatten(F.aggregate(blocks, F.array().cast("array<array<long>>"), extend))


def _cut(text: Column, pattern: Pattern) -> Column:
    """The values a pattern matches and the text around them, null if there is no match."""
    values = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    cut = F.struct(values.alias("values"), F.split(text, pattern.regex, -1).alias("gaps"))
    present = F.contains(text, F.lit(pattern.needs)) if pattern.needs == "@" else text.rlike(pattern.needs)
    return F.when(present, cut)


def _located(cut: Column) -> Column:
    """Value, start and the text on both sides of each match."""
    lengths = F.zip_with(
        cut["gaps"], F.concat(F.array(F.lit("")), cut["values"]), lambda gap, value: (F.length(gap) + F.length(value)).cast("long")
    )
    located = F.arrays_zip(
        cut["values"].alias("value"),
        F.slice(running(lengths, add), F.lit(1), F.size(cut["values"])).alias("start"),
        F.slice(cut["gaps"], F.lit(1), F.size(cut["values"])).alias("before"),
        F.slice(cut["gaps"], F.lit(2), F.size(cut["values"])).alias("after"),
    )
    return F.coalesce(F.when(F.size(cut["values"]) > 0, located), F.array().cast("array<struct<value:string,start:long,before:string,after:string>>"))


def _combination(kind: str, value: Column, before: Column, after: Column) -> Column:
    """The number of a proposal's form."""
    if kind == "email":
        shape, marks = [F.lit(0)] * 3, [r"\x20", r"[(\[]"]
    else:
        least, first = {"ip": 4, "card": 13, "phone": 8}[kind], F.left(value, F.lit(1))
        shape = [
            F.least(F.length(_digits(value)) - least, F.lit(7)),
            F.least(F.size(F.split(value, "[^0-9]+(?=[0-9])")), F.lit(8)) - 1,
            F.when(first == "+", 3).when(first == "(", 2).when(first == "0", 1).otherwise(0),
        ]
        marks = ["[.,]", "/"]
    separators = value.rlike(marks[0]).cast("int") + 2 * value.rlike(marks[1]).cast("int")
    code = F.lit(KINDS.index(kind))
    for figure, size in zip([*shape, separators, _adjoined(before, after).cast("int")], list(RADIX.values())[1:]):
        code = code * size + figure.cast("int")
    return code


def _adjoined(before: Column, after: Column) -> Column:
    return before.rlike("[A-Za-z0-9_]$") | after.rlike("^[A-Za-z0-9_]")


def _plausible(kind: str, value: Column) -> Column:
    """Whether a proposal can be of its kind at all."""
    digits = F.length(_digits(value))
    if kind == "email":
        return value.rlike(r"(?:^|[^A-Za-z0-9-])[A-Za-z][A-Za-z0-9-]*$")
    if kind == "ip":
        return digits.between(4, 12) & passes("ip", F.regexp_replace(value, r"[.,]\x20?", "."))
    if kind == "card":
        return digits.between(13, 19) & value.rlike(r"^[0-9]++(?:([\x20./-])[0-9]++(?:\1[0-9]++)*+)?$")
    return digits.between(8, 15) & ~value.rlike(DATE)


def _evident(kind: str, value: Column, before: Column, after: Column) -> Column:
    """Whether a proposal has evidence besides its form."""
    known = F.right(before, F.lit(40)).rlike(HINTS[kind]) | strictly(kind, value)
    if kind == "ip":
        return known
    valid = luhn(_digits(value)) if kind == "card" else value.rlike(r"[(\[]" if kind == "email" else NATIONAL)
    return known | (valid & ~_adjoined(before, after))


def train_admission(docs: DataFrame) -> str:
    """One digit per form: ``2`` if its proposals count as personal data, ``1`` if only those with evidence do, else ``0``."""
    text = F.col("text").cast("string")
    cuts = docs.select(*[_cut(text, LOOSE[kind]).alias(kind) for kind in KINDS])
    proposals = cuts.select(
        F.explode(
            F.concat(
                *[
                    F.transform(
                        F.filter(_located(F.col(kind)), lambda s: _plausible(kind, s["value"])),
                        lambda s: F.struct(
                            _combination(kind, s["value"], s["before"], s["after"]).alias("code"),
                            _evident(kind, s["value"], s["before"], s["after"]).cast("int").alias("label"),
                        ),
                    )
                    for kind in KINDS
                ]
            )
        ).alias("p")
    )
    counts = {(r["code"], r["label"]): r["count"] for r in proposals.groupBy("p.code", "p.label").count().collect()}

    totals = [counts.get((code, 0), 0) + counts.get((code, 1), 0) for code in range(COMBINATIONS)]

    # At most one row per form and label from here on.  However often a form occurs, it weighs less than 1.1.
    spark = docs.sparkSession
    known = [(code * 2 + label, n / (totals[code] + STRENGTH)) for (code, label), n in counts.items()]
    rows = spark.range(0, 2 * COMBINATIONS, numPartitions=1).withColumn("label", (F.col("id") % 2).cast("double"))
    prior = F.when(F.col("label") == 1, 0.01).otherwise(0.09)
    known = F.create_map(*[F.lit(x) for pair in known for x in pair]) if known else None
    weight = prior if known is None else prior + F.coalesce(F.try_element_at(known, F.col("id").cast("int")), F.lit(0.0))
    rest, figures = F.floor(F.col("id") / 2), []
    for name, size in reversed(RADIX.items()):
        figures.append((rest % size).cast("double").alias(name))
        rest = F.floor(rest / size)
    kinds = [(F.floor(F.col("id") / 2 / (COMBINATIONS // 4)) == k).cast("double").alias(kind) for k, kind in enumerate(KINDS)]
    columns = [*KINDS, *[name for name in RADIX if name != "kind"]]
    table = VectorAssembler(inputCols=columns, outputCol="features").transform(
        rows.select("id", "label", weight.alias("weight"), *kinds, *figures[:-1])
    )
    trees = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.5, weightCol="weight", seed=5).fit(table)
    scored = trees.transform(table.filter("label = 0")).select((F.col("id") / 2).cast("int"), vector_to_array("probability")[1])
    scores = dict(map(tuple, scored.collect()))

    def verdict(code: int) -> str:
        share = (counts.get((code, 1), 0) + STRENGTH * scores[code]) / (totals[code] + STRENGTH)
        return "2" if share >= CERTAIN[KINDS[code * len(KINDS) // COMBINATIONS]] else "1" if share >= EVIDENT else "0"

    return "".join(map(verdict, range(COMBINATIONS)))


def _admits(admission: str, kind: str, value: Column, before: Column, after: Column) -> Column:
    code = _combination(kind, value, before, after)
    verdict = F.substring(F.lit(admission), code + 1, F.lit(1))
    wanted = (verdict == "2") | ((verdict == "1") & _evident(kind, value, before, after))
    return _plausible(kind, value) & ~strictly(kind, value) & wanted


def _spans(located: Column, chosen: Callable[[Column], Column]) -> Column:
    span = lambda s: F.struct(s["start"].alias("start"), (s["start"] + F.length(s["value"])).alias("end"))
    return F.transform(F.filter(located, chosen), span)


def _strict_spans(cut: Column, kind: str) -> Column:
    return _spans(_located(cut), lambda s: passes(kind, s["value"]))


def _further_spans(cut: Column, kind: str, admission: str) -> Column:
    return _spans(_located(cut), lambda s: _admits(admission, kind, s["value"], s["before"], s["after"]))


def find_spans(docs: DataFrame, admission: str) -> DataFrame:
    """``docs`` (doc_id, text) with the spans (start, end) of each kind: ``base_<kind>`` and ``added_<kind>``."""
    text = F.col("text").cast("string")
    cuts = docs.select(
        "doc_id",
        *[_cut(text, STRICT[kind]).alias(f"base_{kind}") for kind in KINDS],
        *[_cut(text, LOOSE[kind]).alias(f"added_{kind}") for kind in KINDS],
    )
    return cuts.select(
        "doc_id",
        *[_strict_spans(F.col(f"base_{kind}"), kind).alias(f"base_{kind}") for kind in KINDS],
        *[_further_spans(F.col(f"added_{kind}"), kind, admission).alias(f"added_{kind}") for kind in KINDS],
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _merged(spans: Column) -> Column:
    """Sorted spans (start, back, kind), ``back`` being the negative end, with overlapping ones made one.

    A merged span has the kind of its first member, the longest if several start there.
    """

    def joined(ends: Column) -> Column:
        first = lambda k: (k == 0) | (F.get(spans, k)["start"] >= F.get(ends, k - 1))
        heads = F.filter(F.sequence(F.lit(0), F.size(spans) - 1), first)
        end = lambda heads, i: F.get(ends, F.coalesce(F.get(heads, i + 1), F.size(spans)) - 1)
        whole = lambda heads: F.transform(
            heads, lambda k, i: F.struct(F.get(spans, k)["start"].alias("start"), end(heads, i).alias("end"), F.get(spans, k)["kind"].alias("kind"))
        )
        return _once(heads, whole)

    return _once(running(F.transform(spans, lambda s: -s["back"]), F.greatest), joined)


def _replaced(text: Column, spans: Column) -> Column:
    """The text with each of the sorted, separate spans replaced by its kind in brackets."""

    def rebuilt(pieces: Column) -> Column:
        # Pieces of fixed length, so that a span far into a long text is reached without counting all characters before it.
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / PIECE).cast("int")
            near = F.array_join(F.slice(pieces, first + 1, F.floor(end / PIECE).cast("int") - first + 1), "")
            return F.substring(near, (start - first * PIECE + 1).cast("int"), (end - start).cast("int"))

        def part(span: Column, i: Column) -> Column:
            start = F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(F.lit(0).cast("long"))
            return F.concat(between(start, span["start"]), F.lit("["), span["kind"], F.lit("]"))

        rest = between(F.element_at(spans, -1)["end"], F.length(text).cast("long"))
        return F.concat(F.array_join(F.transform(spans, part), ""), rest)

    return _once(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), rebuilt)


def redact(docs: DataFrame, admission: str) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets; all other columns stay.

    All spans are found before any is replaced, and overlapping ones are replaced as one.  A number directly beside
    another, which patterns take for one long number, shows only once its neighbour is gone; so texts with a
    replacement are searched once more.
    """

    def clean(text: Column) -> Column:
        def named(kind: str) -> list[Column]:
            strict = _once(_cut(text, STRICT[kind]), lambda cut: _strict_spans(cut, kind))
            further = _once(_cut(text, LOOSE[kind]), lambda cut: _further_spans(cut, kind, admission))
            entry = lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), F.lit(kind).alias("kind"))
            return [F.transform(strict, entry), F.transform(further, entry)]

        spans = F.array_sort(F.concat(*[found for kind in KINDS for found in named(kind)]))
        replaced = lambda spans: F.when(F.size(spans) > 0, _once(_merged(spans), lambda merged: _replaced(text, merged))).otherwise(text)
        return _once(spans, replaced)

    again = lambda text: F.when(text.rlike(rf"\[(?:{'|'.join(KINDS)})\]"), clean(text)).otherwise(text)
    return docs.withColumn("text", _once(_once(F.col("text").cast("string"), clean), again))


def _listed(kind: str, spans: Column) -> Column:
    return F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The personal data of every document: counts and digest of the strict matches, and all spans."""
    docs = read_table(spark, source_dir, "documents")
    found = find_spans(docs, train_admission(docs))
    base = F.concat(*[_listed(kind, F.col(f"base_{kind}")) for kind in KINDS])
    both = F.concat(*[_listed(kind, F.concat(f"base_{kind}", f"added_{kind}")) for kind in KINDS])
    return found.select(
        "doc_id",
        *[F.size(f"base_{kind}").cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(both, ",").alias("spans"),
    )
