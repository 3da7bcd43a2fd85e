"""Spans against Python's own regular expressions. All personal data here is made up for the test."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from rarebal.llm.personal_data import find_personal_data, personal_data_report


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(n // 10 + n % 10 for n in doubled) % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


def plain_spans(text):
    return [
        (kind, m.start(), m.end())
        for kind, (pattern, valid) in PLAIN.items()
        for m in re.finditer(pattern, text or "")
        if valid(m.group())
    ]


def spans_of(docs):
    return {
        r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(docs).collect()
    }


def test_matches_plain_regular_expressions(documents):
    rng = random.Random(5)
    bits = ["a", "b@", "@", ".c", ".", "-", "_", " ", "\n", "é", "😀", "1", "255", "+4", "(0)", "4111 1111 1111 1111",
            "10.0.0.1", "300.1", "x@y.zz", "+49 30 1234567", "4111-1111-1111-1112", "55555555555544440000"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 40))) for _ in range(400)]
    texts += ["", None, "a@b.c@d.e", "a@b.c_x@d.e", "1.2.3.4.5.6.7.8", "1" * 50_000, "a." * 50_000 + "@x.y", "+1" + "(" * 20_000]
    found = spans_of(documents(texts))
    for i, text in enumerate(texts):
        base = [s for s in found[i + 1] if s[0] in PLAIN]
        if len(text or "") < 10_000:
            assert base == plain_spans(text), text
    assert found[len(texts) - 1][0] == ("email", 0, 100_004)


def test_checksums_and_context_decide_on_the_scored_kinds(documents):
    texts = ["Send it to DE89 3704 0044 0532 0130 00 today", "Send it to DE88 3704 0044 0532 0130 00 today",
             "my social security number is 078-05-1120", "part 078-05-1120 is sold out"]
    found = spans_of(documents(texts))
    assert found == {1: [("iban", 11, 38)], 2: [], 3: [("ssn", 29, 40)], 4: []}


def test_odd_rows(spark, documents):
    docs = documents(["mail a@b.co", None]).withColumn("spans", F.lit("taken")).withColumn("kind", F.lit(1))
    repeated = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    rows = find_personal_data(repeated).collect()
    assert sorted((r.doc_id or 0, len(r.spans)) for r in rows) == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 0), (2, 0)]
    assert find_personal_data(docs.limit(0)).collect() == []


def test_report_counts_every_document(spark, sf_odd):
    report = personal_data_report(spark, sf_odd)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_odd}/documents.parquet").collect()}
    for r in report.collect():
        expected = [s[0] for s in plain_spans(texts[r.doc_id])]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [expected.count(k) for k in PLAIN]


def test_a_megabyte_full_of_addresses_takes_seconds(spark, documents):
    # Made-up addresses.
    docs = documents([" ".join(f"ü a{n:06d}@example.org" for n in range(45_000))])
    began = time.monotonic()
    row = find_personal_data(docs).select(F.size("spans").alias("n"), F.element_at("spans", -1).alias("last")).first()
    assert row.n == 45_000 and (row["last"].start, row["last"].end) == (22 * 44_999 + 2, 22 * 45_000 - 1)
    assert time.monotonic() - began < 60
