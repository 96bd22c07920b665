"""Pseudonyms keep format, validity and links between documents. Every person and number here is made up for the test."""

import datetime as dt
import re

from pyspark.sql import functions as F

from subpulse.llm.pseudonyms import DAY_HALVES, feistel, feistel_text, pseudonymise

TEXTS = [
    "Write to ann.bee42@mail.example.com or call +1 (017) 555-7713 now.",
    "Card 4111 1111 1111 1111, again 4111111111111111; order 1234567890123456.",
    "Born 1984-02-29, not 2023-02-30; from 10.20.30.40 not 999.1.1.1; version 1.2.3.",
    "SSN 123-45-6789, not 000-45-6789.",
    "ann.bee42@mail.example.com wrote again",
    "Nothing personal: 42 apples, 3.5 kg, 2026.",
    "",
    None,
]


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_formats_and_links(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, kind string")
    got = {r.doc_id: r for r in pseudonymise(docs, "k").collect()}
    new = [got[i].text for i in range(len(TEXTS))]
    assert [got[i].n_replaced for i in range(len(TEXTS))] == [2, 2, 2, 1, 1, 0, 0, 0]
    mail = re.fullmatch(r"Write to ([a-z]{3}\.[a-z]{3}\d\d@mail\.example\.com) or call (\+\d \(\d{3}\) \d{3}-\d{4}) now\.", new[0])
    assert mail and mail[1] not in TEXTS[0] and mail[2] not in TEXTS[0]
    assert new[4] == f"{mail[1]} wrote again"
    cards = re.fullmatch(r"Card (\d{4} \d{4} \d{4} \d{4}), again (\d{16}); order 1234567890123456\.", new[1])
    assert luhn(cards[1]) and luhn(cards[2]) and "4111" not in cards[2]
    other = re.fullmatch(r"Born (\S+), not 2023-02-30; from (\S+) not 999\.1\.1\.1; version 1\.2\.3\.", new[2])
    assert dt.date.fromisoformat(other[1]) and other[1] != "1984-02-29"
    assert all(int(x) < 256 for x in other[2].split(".")) and other[2] != "10.20.30.40"
    assert "123-45-6789" not in new[3] and "000-45-6789" in new[3]
    assert new[5:] == TEXTS[5:]
    changed = {r.doc_id: r.text for r in pseudonymise(docs, "another key").collect()}
    assert changed[0] != new[0]
    assert pseudonymise(docs.limit(0), "k").count() == 0


def test_no_two_values_share_a_pseudonym(spark):
    days = spark.range(DAY_HALVES[0] * DAY_HALVES[1])
    moved = days.select(feistel(F.floor(F.col("id") / DAY_HALVES[1]), F.col("id") % DAY_HALVES[1], DAY_HALVES, "k").alias("p"))
    assert moved.distinct().count() == days.count()
    texts = spark.range(10_000).select(feistel_text(F.format_string("%04d", "id"), "k").alias("p"))
    assert texts.where(F.col("p").rlike("^[0-9]{4}$")).distinct().count() == 10_000


def test_separators_make_no_difference(spark):
    docs = spark.createDataFrame([(1, "4111-1111-1111-1111"), (2, "4111111111111111 x")], "doc_id long, text string")
    a, b = [r.text for r in pseudonymise(docs, "k").orderBy("doc_id").collect()]
    assert b == f"{a.replace('-', '')} x" and luhn(a)


def test_numbers_beside_a_value_change_nothing(spark):
    values = ["4111 1111 1111 1111", "4111111111111111", "3782 822463 10005", "41 11 11 11 11 11 11 11", "+1 (743) 555-3824", "(743) 555-3824", "+33 1 23 45 67 89"]
    around = [("", ""), ("", " 12/27"), ("", " 123"), ("", " 12 times"), ("20 ", ""), ("2027 ", " 2027"), ("", " 2027-01-10"), ("7 ", " and 5")]
    rows = [(i, k, a + v + b) for i, v in enumerate(values) for k, (a, b) in enumerate(around)]
    got = {(r.i, r.k): r.text for r in pseudonymise(spark.createDataFrame(rows, "i int, k int, text string"), "k").collect()}
    for i, value in enumerate(values):
        assert got[i, 0] != value
        for k, (before, after) in enumerate(around):
            if (i, k) != (3, 5):  # In pairs, with numbers on both sides, nothing tells where the card number starts.
                assert got[i, k].startswith(before + got[i, 0]), (value, around[k], got[i, k])
                assert after.endswith("-10") or got[i, k] == before + got[i, 0] + after


def test_dates_stay_linked_across_formats(spark):
    texts = ["1984-02-29", "29.02.1984", "am 29.2.1984.", "29/02/1984", "02/29/1984", "30.02.1984", "1.2.1984.5", "31/31/1984"]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = [r.text for r in pseudonymise(docs, "k").orderBy("i").collect()]
    new = dt.date.fromisoformat(got[0])
    assert got[0] != texts[0] and got[1:4] == [f"{new:%d.%m.%Y}", f"am {new:%d.%m.%Y}.", f"{new:%d/%m/%Y}"]
    assert got[4] == f"{new:%m/%d/%Y}" and got[5:] == texts[5:]


def test_social_security_numbers_stay_assigned_and_mail_case_is_no_matter(spark):
    # Numbers and addresses made up for the test.
    numbers = [f"{a:03}-{g:02}-{n:04}" for a in (1, 665, 667, 899) for g in (1, 50, 99) for n in [1, 9999, *range(100, 140)]]
    texts = [*numbers, "John.Doe@example.org", "john.doe@example.org"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in pseudonymise(docs, "key").orderBy("doc_id").collect()]
    social = new[: len(numbers)]
    assert len(set(social)) == len(numbers) and social != numbers
    assert all(re.fullmatch(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}", s) for s in social)
    assert new[-1] == new[-2] != texts[-1]
