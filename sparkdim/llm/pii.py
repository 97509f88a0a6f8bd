"""Personal data in texts: patterns propose spans, checksums confirm, context adjusts the score.

Each kind has a pattern, a check of the matched text (Luhn, mod 97, ranges)
and a score that rises when a word of its context stands shortly before the
match.  Spans whose score reaches the threshold are returned.  E-mail and IP
addresses, card and phone numbers pass on their pattern and check alone.  Only
Spark's own functions are used.

The patterns can't backtrack: runs are possessive and a match starts only at
the start of a run or where the last match ended, so a text of any length is
read in linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

THRESHOLD = 0.5
CONTEXT_BONUS = 0.3
#: Characters before a match in which a context word counts.
CONTEXT_CHARS = 40
#: Matches whose positions are summed together; keeps texts with very many matches cheap.
BLOCK = 256

SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of at most 19 digits has a right check digit by Luhn's rule."""
    def weighed(i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + weighed(i))
    return total % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Whether an account number without spaces leaves 1 modulo 97 once its first four characters move to the end."""
    moved = F.concat(F.substring(value, 5, 99), F.substring(value, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        v = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.substring(moved, i, F.lit(1))) - 1
        return (rest * F.when(v > 9, 100).otherwise(10) + v) % 97
    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


def _card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)


def _iban(value: Column) -> Column:
    return passes_mod97(F.replace(value, F.lit(" ")))


#: Country codes by the number of characters of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}+" for n, codes in IBAN_COUNTRIES.items())

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is a text that every match contains, a cheap first test.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    context: str
    needs: str | None = None


KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.7, "mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), 0.6, "address|host|server|login", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card, 0.6, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(8, 15),
         0.6, "phone|call|tel|mobile", "+"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", _iban,
         0.6, "iban|account|konto|compte|cuenta"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda v: F.lit(True),
         0.3, "ssn|social security|national id", "-"),
]
#: Kinds that pass without context, in the order of the digest.
BASE = ["email", "ip", "card", "phone"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def kind_spans(text: Column, kind: Kind) -> Column:
    """Array of the kind's spans in a text, in order; positions count code points, the end excluded.

    The pieces between the matches give the positions.  They are summed in
    blocks and then over the blocks.
    """
    nothing = F.array().cast(f"array<{SPAN}>")

    def in_block(parts: Column) -> Column:
        """(length of the block, its spans counted from its start)."""
        def add(acc: Column, p: Column) -> Column:
            start = acc["at"] + p["gap"]
            end = start + F.length(p["value"])
            score = F.lit(kind.score) + F.when(p["before"].rlike(f"(?i){kind.context}"), CONTEXT_BONUS).otherwise(0.0)
            span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                            F.round(score, 2).alias("score"))
            keep = kind.check(p["value"]) & (score >= THRESHOLD)
            return F.struct(end.alias("at"), F.when(keep, F.concat(acc["spans"], F.array(span)))
                            .otherwise(acc["spans"]).alias("spans"))
        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add)

    def located(found: Column) -> Column:
        parts = F.zip_with(F.split(text, kind.pattern, -1), found, lambda gap, value: F.struct(
            F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"), value.alias("value")))
        blocks = _let(parts, lambda p: F.transform(
            F.sequence(F.lit(1), F.size(found), F.lit(BLOCK)),
            lambda i: in_block(F.slice(p, i, F.least(F.lit(BLOCK), F.size(found) - i + 1)))))
        empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("spans"))

        def shift(acc: Column, b: Column) -> Column:
            moved = F.transform(b["spans"], lambda s: F.struct(
                s["kind"].alias("kind"), (s["start"] + acc["at"]).alias("start"),
                (s["end"] + acc["at"]).alias("end"), s["score"].alias("score")))
            return F.struct((acc["at"] + b["at"]).alias("at"), F.concat(acc["spans"], F.array(moved)).alias("spans"))
        return F.flatten(F.aggregate(blocks, empty, shift, lambda acc: acc["spans"]))

    found = _let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
                 lambda m: F.when(F.size(m) > 0, located(m)).otherwise(nothing))
    return F.when(F.contains(text, F.lit(kind.needs)), found).otherwise(nothing) if kind.needs else found


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       kinds: list[Kind] = KINDS) -> DataFrame:
    """One row per document: (doc_id, spans), an array of (kind, start, end, score).

    Spans are grouped by kind as listed, then in order of position; those of
    one kind don't overlap.  A null text counts as empty and has no spans.
    Repeated rows are each answered; other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).alias("doc_id"),
                       F.concat(*[kind_spans(body, k) for k in kinds]).alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts of each kind, all spans, and a digest of the base kinds."""
    found = find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(BASE))
    return found.select("doc_id", *[count(k) for k in BASE], F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))
