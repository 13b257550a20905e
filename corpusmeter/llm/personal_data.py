"""Personal data in whole texts: patterns propose, checksums and context decide.

Regular expressions propose spans.  Card numbers must pass the Luhn check,
account numbers (IBAN) the mod-97 check, and addresses must have parts in range.
Words nearby raise the score of a span; telephone numbers without a country
code are reported only if such a word is near.  Everything is a DataFrame
expression.  The patterns never step back over text they have read, so long
runs of letters or digits take time in proportion to their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.sources.tables import read_table

LOCAL = "[A-Za-z0-9._%+-]"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": PHONE,
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
    # numbers with a country code are matched first, so that no part of them is; they are left out afterwards
    "local_phone": PHONE + r"|(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
}
NEEDS = {"email": "@", "phone": "+"}  # a text without this character has no such span
BASE = ("email", "ip", "card", "phone")
CONTEXT = {
    "email": "mail|contact|write",
    "ip": "address|server|host|login",
    "card": "card|visa|credit|payment",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank",
    "local_phone": "phone|call|tel|mobile|fax",
}
AT_ONCE = 256  # matches located before they are added to the others, so that time grows in proportion to their number
NEARBY = 40  # characters before a span in which context words count
CHECKED, PLAIN, NEAR = 0.9, 0.4, 0.1  # scores: passed a check, pattern only, added by context
REPORT_FROM = {"local_phone": 0.5}


def _characters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.transform(_characters(F.reverse(_digits(value))), lambda c: F.ascii(c) - 48)
    summed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9))
    return F.aggregate(summed, F.lit(0), lambda a, d: a + d) % 10 == 0


def _mod97(value: Column) -> Column:
    plain = F.regexp_replace(value, " ", "")
    turned = _characters(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))))
    codes = F.transform(turned, lambda c: F.when(F.ascii(c) >= 65, F.ascii(c) - 55).otherwise(F.ascii(c) - 48))
    return F.aggregate(codes, F.lit(0), lambda a, n: (a * F.when(n >= 10, 100).otherwise(10) + n) % 97) == 1


def _passes(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))
    checks = {"card": _luhn, "iban": _mod97, "local_phone": lambda v: ~F.startswith(v, F.lit("+")), "phone": lambda v: F.length(_digits(v)).between(9, 15)}
    return checks[kind](value) if kind in checks else F.lit(True)


def _located(kind: str) -> Column:
    """Spans of all matches of a kind, with the text before each: they lie between the pieces that a split leaves."""
    matches, pieces = F.col(f"_{kind}"), F.col(f"_{kind}_pieces")
    spans = "array<struct<start:int,end:int,value:string,before:string>>"
    part = f"struct<end:int,tail:string,spans:{spans}>"

    def add(state: Column, i: Column) -> Column:
        piece, value = F.get(pieces, i), F.get(matches, i)
        start = state["end"] + F.length(piece)
        before = F.right(F.concat(state["tail"], piece), F.lit(NEARBY))
        span = F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), before.alias("before"))
        return F.struct((start + F.length(value)).alias("end"), F.right(F.concat(state["tail"], piece, value), F.lit(NEARBY)).alias("tail"),
                        F.concat(state["spans"], F.array(span)).alias("spans")).cast(part)

    def add_part(parts: Column, first: Column) -> Column:
        last = F.element_at(parts, -1)
        begin = F.struct(last["end"].alias("end"), last["tail"].alias("tail"), F.array().cast(spans).alias("spans")).cast(part)
        numbers = F.sequence(first, F.least(first + AT_ONCE, F.size(matches)) - 1)
        return F.concat(parts, F.array(F.aggregate(numbers, begin, add))).cast(f"array<{part}>")

    nothing = F.array(F.struct(F.lit(0).alias("end"), F.lit("").alias("tail"), F.array().cast(spans).alias("spans"))).cast(f"array<{part}>")
    firsts = F.sequence(F.lit(0), F.size(matches) - 1, F.lit(AT_ONCE))
    return F.aggregate(firsts, nothing, add_part, lambda parts: F.flatten(F.transform(parts, lambda p: p["spans"])))


def _valid(kind: str) -> Column:
    return F.filter(_located(kind), lambda s: _passes(kind, s["value"]))


def _of_kind(kind: str) -> Column:
    return F.filter("personal_data", lambda s: s["kind"] == kind)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: an array of ``(kind, start, end, value, score)``.

    Spans count code points from 0, the end exclusive; they are ordered by kind
    as in ``PATTERNS`` and then by start.  Null or empty texts have none.  An
    existing column of that name is replaced."""
    names = docs.columns
    found = docs.withColumns({
        f"_{kind}": F.when(F.contains(F.col(text), F.lit(NEEDS.get(kind, ""))), F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0)))
        for kind, pattern in PATTERNS.items()
    })
    found = found.withColumns({
        f"_{kind}_pieces": F.when(F.size(f"_{kind}") > 0, F.split(F.col(text), pattern, -1)) for kind, pattern in PATTERNS.items()
    })
    found = found.withColumns({
        f"_{kind}_spans": F.when(F.size(f"_{kind}") > 0, _valid(kind))
        for kind in PATTERNS
    })

    def scored(kind: str) -> Column:
        def score(s: Column) -> Column:
            near = F.lower(s["before"]).rlike(rf"\b(?:{CONTEXT[kind]})\b").cast("int") * NEAR
            value = F.lit(PLAIN if kind == "local_phone" else CHECKED) + near
            return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), value.alias("score"))

        return F.coalesce(F.filter(F.transform(f"_{kind}_spans", score), lambda s: s["score"] >= REPORT_FROM.get(kind, 0.0)), F.array())

    every = F.concat(*[scored(kind) for kind in PATTERNS])
    return found.select(*[n for n in names if n != "personal_data"], every.alias("personal_data"))


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "personal_data")
    base = F.filter("personal_data", lambda s: s["kind"].isin(*BASE))
    counts = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("personal_data")).alias("spans"))
