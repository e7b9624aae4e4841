"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind: string, start: int, end: int, value: string, score: double>"
CONTEXT_CHARS = 40
MIN_SCORE = 0.6

# Characters of an account number (IBAN) by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items())

# The patterns start only where a run of their characters starts, or where the
# last match ended, and their loops don't backtrack: both keep long runs linear.
_LOCAL, _HOST = "A-Za-z0-9._%+-", "A-Za-z0-9-"
PATTERNS = {
    "email": (rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[{_HOST}]++\.[{_HOST}]"
              rf"(?:(?!\.(?![{_HOST}]))[{_HOST}.])*+"),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])",
    "id_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
FIXED_KINDS = ("email", "ip", "card", "phone")
# Score of a confirmed match; words nearby, on either side, raise or lower it.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.7, "id_number": 0.4}
AGAINST = r"\b(?:part|serial|order|tracking|version|model)\b"
CONTEXT = {
    "email": "mail|contact|write", "ip": "ip|address|host|server", "card": "card|visa|credit|pay",
    "phone": "phone|tel|call|mobile|fax", "iban": "iban|account|bank", "id_number": "ssn|social security|id number",
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    def add(acc: Column, digit: Column) -> Column:
        doubled = digit.cast("int") * (1 + acc["place"] % 2)
        return F.struct((acc["place"] + 1).alias("place"),
                        (acc["sum"] + F.when(doubled > 9, doubled - 9).otherwise(doubled)).alias("sum"))

    start = F.struct(F.lit(0).alias("place"), F.lit(0).alias("sum"))
    return F.aggregate(F.split(F.reverse(_digits(value)), ""), start, add)["sum"] % 10 == 0


def mod97_valid(value: Column) -> Column:
    """Whether an account number leaves 1 modulo 97, letters counting from A = 10 and the first four characters last."""
    plain = F.replace(value, F.lit(" "))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(acc: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), (acc * 10 + F.ascii(c) - 48) % 97).otherwise((acc * 100 + F.ascii(c) - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


def _confirmed(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    checks = {
        "ip": lambda: F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3)
                               & (F.try_to_number(F.right(F.concat(F.lit("000"), part), F.lit(3)), F.lit("999")) <= 255)),
        "card": lambda: luhn_valid(value),
        "phone": lambda: size.between(9, 15),
        "iban": lambda: mod97_valid(value),
    }
    return checks.get(kind, lambda: F.lit(True))()


def _found(text: Column, kind: str) -> Column:
    """Matches of one kind with code-point offsets, from the gaps between matches and the matches themselves."""
    pattern = PATTERNS[kind]
    gaps = F.split(text, pattern, -1)
    parts = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.slice(gaps, F.lit(2), F.size(gaps)).alias("after"))

    def add(acc: Column, part: Column) -> Column:
        start = acc["end"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        before = F.right(F.concat(acc["before"], part["gap"]), F.lit(CONTEXT_CHARS))
        near = F.lower(F.concat(before, F.lit(" "), F.coalesce(F.left(part["after"], F.lit(CONTEXT_CHARS)), F.lit(""))))
        score = F.lit(SCORES[kind]) + F.when(near.rlike(CONTEXT[kind]), 0.2).when(near.rlike(AGAINST), -0.2).otherwise(0.0)
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["found"].alias("value"),
                        F.least(F.lit(1.0), score).alias("score")).cast(SPAN)
        spans = F.when(part["found"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(span)))
        return F.struct(end.alias("end"), F.right(part["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
                        spans.alias("spans")).cast(f"struct<end: int, before: string, spans: array<{SPAN}>>")

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("before"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    spans = F.aggregate(parts, start.cast(f"struct<end: int, before: string, spans: array<{SPAN}>>"), add)["spans"]
    kept = F.filter(spans, lambda s: _confirmed(kind, s["value"]) & (F.lit(kind in FIXED_KINDS) | (s["score"] >= MIN_SCORE)))
    return F.when(text.rlike(pattern), kept).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Append ``personal``, the spans of personal data by kind and start; none for a NULL or empty text.

    E-mail and network addresses, card and phone numbers count wherever they
    are valid. Other kinds also need a score, from their checksum and the words around them.
    """
    return documents.withColumn("personal", F.concat(*[_found(F.coalesce(text, F.lit("")), kind) for kind in PATTERNS]))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document: matches of the fixed kinds, a digest of their spans, and all spans."""
    found = find_personal_data(documents.select("doc_id", "text")).select(
        "doc_id", F.transform("personal", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])).alias("all"))

    def of(*kinds: str) -> Column:
        return F.filter("all", lambda s: F.substring_index(s, ":", 1).isin(*kinds))

    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in FIXED_KINDS],
                        F.sha2(F.array_join(of(*FIXED_KINDS), ",").cast("binary"), 256).alias("base_sha256"),
                        F.array_join("all", ",").alias("spans"))
