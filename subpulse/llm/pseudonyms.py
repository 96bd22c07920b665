"""Format-preserving pseudonyms for personal data in texts.

Each value is permuted by a keyed Feistel network within the set of values of its format. So a card
number becomes another valid card number, a date another date, and the result depends on nothing but
the value and the key: equal values stay equal in all documents, different ones stay different.
Separators within a number are kept and make no difference.

Replaced are e-mail addresses (the part before the @), telephone numbers, payment card numbers that
pass the Luhn check, dates that exist (1900 to 2099), IPv4 addresses with octets up to 255, and
social security numbers in assigned ranges. Numbers that fail their check stay as they are. The case
of a mail address makes no difference; its pseudonym is in lower case.

Other numbers may stand right beside a card number, such as an expiry date. So card numbers are first
looked for in their usual groups (unbroken, 4-4-4-4, 4-6-5) at every place where a number starts. In
what is left, a run of digits in other groups is tried whole, then without what precedes or follows.
Dates are read as 1984-02-29, 29.02.1984 or 29/02/1984, and as 02/29/1984 where no other reading exists.
Equal dates get equal pseudonyms, each written in its own way.
Telephone numbers end after the digits that their country gives them. Where a country's numbers vary
in length, digits that follow after a space are taken for a part of the number.

A null text stays null. Rows are treated alone and whole. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.texts import documents

ROUNDS = 6
# 200 years have 73,049 days, which is 17 times 4297: the two halves of a date's number.
FIRST_DAY, DAY_HALVES = "1900-01-01", (17, 4297)

# Country codes by the number of digits that follow them, where it is always the same.
NATIONAL_DIGITS = {10: "1|7|44|52|91", 9: "31|33|34|41|48|61|351", 8: "45|47"}

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "address": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    "date": r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])|(?<![0-9.])[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}(?![0-9]|\.[0-9])|(?<![0-9/])[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}(?![0-9/])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "phone": "|".join(
        [
            *[rf"\+(?:{codes})(?:[ .()-]{{0,2}}[0-9]){{{n}}}(?![0-9])" for n, codes in NATIONAL_DIGITS.items()],
            r"(?<![0-9])\([0-9]{3}\)(?:[ .-]?[0-9]){7}(?![0-9])",
            r"(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})|(?<![0-9])\([0-9]{3}\))(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])",
            r"(?<![0-9-])[0-9]{3}-[0-9]{3}-[0-9]{4}(?![0-9-])",
        ]
    ),
}
WITHOUT_CARDS = "|".join(PATTERNS.values())
PATTERNS["card"] = r"[0-9](?:[ -]?[0-9]){12,18}"

# Each finds a number in its first group without consuming it, so numbers that overlap are all found.
USUAL_CARD = r"(?<![0-9])(?=([0-9]{13,19}(?![0-9])|[0-9]{4}(?:[ -][0-9]{4}){3}(?![0-9])|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}(?![0-9])))[0-9]"
# Parts of a run must start like a bank card, or many plain lists of numbers would hold one by chance.
OTHER_CARDS = [
    r"(?<![0-9])(?<![0-9][ -])(?=([0-9](?:[ -]?[0-9]){12,18})(?![ -]?[0-9]))[0-9]",
    r"(?<![0-9])(?=([2-6](?:[ -]?[0-9]){12,18})(?![ -]?[0-9]))[0-9]",
    *[rf"(?<![0-9])(?<![0-9][ -])(?=([2-6](?:[ -]?[0-9]){{{n}}})(?![0-9]))[0-9]" for n in range(18, 11, -1)],
]


def feistel(left: Column, right: Column, sizes: tuple[int, int], key: str) -> Column:
    """Permute the pairs of numbers below ``sizes``; gives a struct of left and right."""
    noise = lambda i, x, size: F.pmod(F.xxhash64(F.lit(key), i, x), F.lit(size))
    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))

    def two_rounds(pair: Column, i: Column) -> Column:
        new_left = F.pmod(pair["left"] + noise(i, pair["right"], sizes[0]), F.lit(sizes[0]))
        return F.struct(new_left.alias("left"), F.pmod(pair["right"] + noise(-i, new_left, sizes[1]), F.lit(sizes[1])).alias("right"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, two_rounds)


def shifted(half: Column, other: Column, i: Column, key: str) -> Column:
    """Move each digit and letter of ``half`` within its own kind, by amounts drawn from ``other``."""
    noise = F.sha2(F.concat_ws("|", F.lit(key), i, other), 256)

    def move(c: Column, at: Column) -> Column:
        amount = F.conv(F.substring(noise, at % 32 * 2 + 1, F.lit(2)), 16, 10).cast("int")
        code = F.ascii(c)
        within = lambda first, size: F.char((code - ord(first) + amount) % size + ord(first))
        return F.when(c.between("0", "9"), within("0", 10)).when(c.between("a", "z"), within("a", 26)).when(c.between("A", "Z"), within("A", 26)).otherwise(c)

    return F.array_join(F.transform(F.split(half, ""), move), "")


def feistel_text(value: Column, key: str) -> Column:
    """Permute the texts that have the same kind of character in each place as ``value``."""
    middle = F.ceil(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), middle).alias("left"), F.substring(value, middle + 1, F.length(value)).alias("right"))

    def two_rounds(pair: Column, i: Column) -> Column:
        left = shifted(pair["left"], pair["right"], i, key)
        return F.struct(left.alias("left"), shifted(pair["right"], left, -i, key).alias("right"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, two_rounds, lambda p: F.concat(p["left"], p["right"]))


def check_digit(digits: Column) -> Column:
    """The Luhn digit that completes ``digits``."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)).otherwise(c.cast("int")))
    return (F.pmod(-F.aggregate(places, F.lit(0), lambda total, x: total + x), F.lit(10))).cast("string")


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def written_like(value: Column, digits: Column) -> Column:
    """``digits`` with the separators of ``value``."""
    place = lambda i: F.length(only_digits(F.substring(value, F.lit(1), i + 1)))
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.between("0", "9"), F.substring(digits, place(i), F.lit(1))).otherwise(c)), "")


def new_card(value: Column, key: str) -> Column:
    """Permute all digits but the last, then complete the number."""
    moved = feistel_text(F.regexp_replace(only_digits(value), "[0-9]$", ""), key)
    return written_like(value, F.concat(moved, check_digit(moved)))


def month_first(value: Column) -> Column:
    return value.rlike("^[0-9]+/(1[3-9]|[23][0-9])/")


def read_date(value: Column) -> Column:
    parts = F.split(value, "[./]")
    day, month = [F.lpad(parts[i], 2, "0") for i in (0, 1)]
    written = F.when(value.contains("-"), value).when(month_first(value), F.concat_ws("-", parts[2], day, month)).otherwise(F.concat_ws("-", parts[2], month, day))
    return F.try_to_date(written, "yyyy-MM-dd")


def new_date(value: Column, key: str) -> Column:
    day = F.date_diff(read_date(value), F.lit(FIRST_DAY).cast("date"))
    moved = feistel(F.floor(day / DAY_HALVES[1]), day % DAY_HALVES[1], DAY_HALVES, key)
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), (moved["left"] * DAY_HALVES[1] + moved["right"]).cast("int"))
    return (
        F.when(value.contains("-"), new.cast("string"))
        .when(value.contains("."), F.date_format(new, "dd.MM.yyyy"))
        .when(month_first(value), F.date_format(new, "MM/dd/yyyy"))
        .otherwise(F.date_format(new, "dd/MM/yyyy"))
    )


def new_address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    moved = feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (65536, 65536), key)
    return F.concat_ws(".", *[F.floor(moved[half] / size) % 256 for half in ("left", "right") for size in (256, 1)])


def new_social(value: Column, key: str) -> Column:
    """Permute the assigned numbers: areas 001 to 899 but 666, groups from 01 and serials from 0001."""
    digits = only_digits(value)
    part = lambda start, length: F.substring(digits, start, length).cast("long")
    area = part(1, 3) - F.when(part(1, 3) > 666, 2).otherwise(1)
    moved = feistel(area, (part(4, 2) - 1) * 9999 + part(6, 4) - 1, (898, 99 * 9999), key)
    area = moved["left"] + F.when(moved["left"] >= 665, 2).otherwise(1)
    new = [(area, 3), (F.floor(moved["right"] / 9999) + 1, 2), (moved["right"] % 9999 + 1, 4)]
    return written_like(value, F.concat(*[F.lpad(x.cast("string"), length, "0") for x, length in new]))


def valid(kind: str, value: Column) -> Column:
    if kind == "card":
        digits = only_digits(value)
        return check_digit(F.regexp_replace(digits, "[0-9]$", "")) == F.right(digits, F.lit(1))
    if kind == "address":
        return F.forall(F.split(value, r"\."), lambda x: x.cast("int") <= 255)
    if kind == "date":
        return read_date(value).between("1900-01-01", "2099-12-31")
    if kind == "social":
        return ~value.rlike("^(000|666|9)|-00-|0000$")
    return F.lit(True)


def kind_of(value: Column) -> Column:
    """Which kind of valid value a match is; null for numbers that fail their check."""
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        # A match is judged by itself, so what stands around it needs no second look.
        kind = F.when(value.rlike(f"^(?:{pattern})$"), F.when(F.coalesce(valid(name, value), F.lit(False)), name)).otherwise(kind)
    return kind


def pseudonym(found: Column, key: str) -> Column:
    value, kind = found["value"], found["kind"]
    local = F.lower(F.substring_index(value, "@", 1))
    return (
        F.when(kind.isNull(), value)
        .when(kind == "email", F.concat(feistel_text(local, key), F.substring(value, F.length(local) + 1, F.length(value))))
        .when(kind == "address", new_address(value, key))
        .when(kind == "date", new_date(value, key))
        .when(kind == "card", new_card(value, key))
        .when(kind == "social", new_social(value, key))
        .otherwise(written_like(value, feistel_text(only_digits(value), key)))
    )


def with_cards(cards: Column) -> Column:
    """The pattern of all personal data in a text that holds the card numbers ``cards``."""
    return F.when(F.size(cards) > 0, F.concat(F.lit(f"{WITHOUT_CARDS}|(?<![0-9])(?:"), F.array_join(cards, "|"), F.lit(")(?![0-9])"))).otherwise(WITHOUT_CARDS)


def valid_cards(text: Column, patterns: Sequence[str]) -> Column:
    """Card numbers as written in ``text``, found by any of ``patterns``."""
    found = F.flatten(F.array(*[F.regexp_extract_all(text, F.lit(p), F.lit(1)) for p in patterns]))
    return F.filter(F.array_distinct(found), lambda v: valid("card", v))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` and add ``n_replaced``, the number of values replaced."""
    text, none = F.col("text"), F.array().cast("array<string>")
    long_run = text.rlike(r"[0-9](?:[ -]?[0-9]){12}")
    usual = docs.withColumn("_cards", F.when(long_run, valid_cards(text, [USUAL_CARD])).otherwise(none))
    rest = usual.withColumn("_rest", F.when(long_run, F.regexp_replace(text, with_cards(F.col("_cards")), F.lit("x"))))
    other = F.when(F.col("_rest").rlike(PATTERNS["card"]), valid_cards(F.col("_rest"), OTHER_CARDS)).otherwise(none)
    cards = rest.withColumn("_cards", F.concat("_cards", other)).drop("_rest")

    has_any = (F.size("_cards") > 0) | text.rlike(WITHOUT_CARDS)
    pattern = with_cards(F.col("_cards"))
    values = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda v: F.struct(v.alias("value"), kind_of(v).alias("kind")))
    found = cards.withColumn("_found", F.when(has_any, values))
    pieces = F.zip_with(F.split("text", pattern, -1), "_found", lambda gap, v: F.concat(gap, F.coalesce(pseudonym(v, key), F.lit(""))))
    changed = F.filter("_found", lambda v: v["kind"].isNotNull())
    return (
        found.withColumn("n_replaced", F.when(has_any, F.size(changed)).otherwise(0).cast("long"))
        .withColumn("text", F.when(F.col("n_replaced") > 0, F.array_join(pieces, "")).otherwise(F.col("text")))
        .drop("_found", "_cards")
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonymise(documents(spark, data_dir).select("doc_id", "text"), "documents")
