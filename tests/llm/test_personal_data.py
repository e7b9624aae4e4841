"""Personal-data spans against the plain patterns; all persons and numbers are made up for the tests."""

import hashlib
import re

from episcope.llm.personal_data import find_personal_data, personal_data_report

KINDS = ("email", "ip", "card", "phone")
TEXTS = [
    "é😀 write to a.b+c@x-y.example.org. or a@b.co@c.de x@y", "a@b.com_x@d.org @a.b a@b", "1.2.3.4.5.6.7.8 256.1.1.1 1.2.3",
    "0001.02.3.4 99999999999.1.1.1 010.255.0.0", "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111 1111 1111 1111 1",
    "12 4111  1111 4111111111111111 -4111111111111111-", "+49 (30) 1234-5678 +1 2 +12345678901234567 call +44 20 7946 0958.",
    None, "", "+", "9" * 20000, "1 " * 20000, "a" * 20000 + "@", "a.b" * 8000, "x@" + "a." * 9000 + "a", "+1" + "(" * 9000,
]


def luhn(digits):
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def plain(text):
    text = text or ""
    found = {
        "email": re.finditer(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+" if len(text) > 9999 else
                             r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text),
        "ip": (m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
               if all(int(p) <= 255 for p in m[0].split("."))) if "." in text else (),
        "card": (m for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                 if 13 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(d)),
        "phone": (m for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15),
    }
    return [f"{kind}:{m.start()}:{m.end()}" for kind in KINDS for m in found[kind]]


def test_fixed_kinds(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, personal string")
    for row in personal_data_report(docs).collect():
        spans = plain(TEXTS[row.doc_id])
        assert [s for s in row.spans.split(",") if s.split(":")[0] in KINDS] == spans, TEXTS[row.doc_id][:50]
        assert [row[f"n_{k}"] for k in KINDS] == [sum(s.startswith(k) for s in spans) for k in KINDS]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert personal_data_report(docs.limit(0)).count() == 0


def test_checksum_and_context(spark):
    text = "IBAN DE89 3704 0044 0532 0130 00, not DE89 3704 0044 0532 0130 01; ssn: 123-45-6789. Part 123-45-6789."
    docs = spark.createDataFrame([(1, text + " " * 50 + "part 987-65-4321")], "doc_id long, text string")
    found = find_personal_data(docs).first().personal
    assert [s.value for s in found if s.kind == "iban"] == ["DE89 3704 0044 0532 0130 00"]
    assert [s.value for s in found if s.kind == "id_number"][0] == "123-45-6789"
    assert "987-65-4321" not in [s.value for s in found]
    for text_, found_ in [("IBAN DE89370400440532013000 BIC COBADEFFXXX", 1), ("GB82 WEST 1234 5698 7654 32 AND MORE", 1),
                          ("part GB82WEST12345698765432", 0), ("part GB82WEST12345698765432, our bank account", 1),
                          ("123-45-6789 is my ssn", 1), ("FR89370400440532013000", 0)]:
        spans = find_personal_data(spark.createDataFrame([(text_,)], "text string")).first().personal
        assert len([s for s in spans if s.kind in ("iban", "id_number")]) == found_, text_
    assert all(text[s.start:s.end] == s.value for s in found)
