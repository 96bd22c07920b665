"""Secret scans that link the parts of a credential.

Some strings are secrets by themselves: a value assigned to a name such as ``password``, an access
key id with its fixed prefix, a long run of hex digits. Others are only suspicious: a bare random
token, a client id, a service address. Those weak candidates are reported only when a complementary
part stands within ``SCOPE`` characters in the same text: a secret next to an identifier or address,
or the reverse. The parts of a text are joined on overlapping intervals, each part widened by the
scope. In order of place, a part has a partner if one before it reaches near enough or the next one
after it begins near enough, so each part meets its neighbours only, and no pairs are made.

Arrays of matches are worked through in blocks: a list that grows match by match would be copied each
time, and the time for a text with many matches would grow with their square.

Spans are arrays of (start, kind, end) in code points, end exclusive, in order. A null or empty text
has none. Rows are scanned alone and whole; repeated rows get equal spans. All of it is DataFrame
expressions, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.texts import documents

ASSIGNED_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
SCOPE = 200
BLOCK = 128
SPANS = "array<struct<start:int,kind:int,end:int>>"

# Kinds in the order in which spans with the same start are listed; the first three need no partner.
KINDS = ("assign", "access", "hex", "bare", "client", "endpoint")
ASSIGN, ACCESS, HEX, BARE, CLIENT, ENDPOINT = range(len(KINDS))
SECRET_KINDS, PARTNER_KINDS = (ASSIGN, HEX, BARE), (ACCESS, CLIENT, ENDPOINT)

PATTERNS = {
    ASSIGN: ASSIGNED_NAME + "[A-Za-z0-9+/_.=-]+",
    ACCESS: "AKIA[A-Z0-9]{14,}",
    HEX: "[0-9a-f]{16,}",
    BARE: r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}",
    CLIENT: r"""(?i:(?:client|account|user|login)[_-]?(?:id|name))["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{6,}""",
    ENDPOINT: r"""(?i:https?|jdbc:[a-z]+|mongodb|redis|amqp)://[^\x00-\x20"'<>]+""",
}


def long_enough(kind: int, found: Column) -> Column:
    """What a match must hold besides its pattern."""
    if kind == ASSIGN:
        return F.length(F.regexp_replace(found, "^" + ASSIGNED_NAME, "")) >= 12
    if kind == BARE:
        return found.rlike("[0-9]") & found.rlike("[a-z]") & found.rlike("[A-Z]")
    return F.lit(True)


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def in_blocks(items: Column) -> Column:
    """The items, a column or variable, in arrays of up to ``BLOCK``."""
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.slice(items, at, F.lit(BLOCK)))


def running(items: Column, begin: Column, step: Callable[[Column, Column], Column]) -> Column:
    """What ``step(value, item)`` has made of ``begin`` before each of the items, a column or variable,
    and after the last one."""

    def along(items: Column, begin: Column, step: Callable[[Column, Column], Column]) -> Column:
        state = F.struct(begin.alias("now"), F.array(begin).alias("all"))
        return F.aggregate(items, state, lambda s, x: _next(s, step(s["now"], x)), lambda s: s["all"])

    begins = lambda blocks: along(blocks, begin, lambda value, block: F.aggregate(block, value, step))
    inner = lambda block, value: F.when(block.isNull(), F.array(value)).otherwise(F.slice(along(block, value, step), F.lit(1), F.size(block)))
    return F.flatten(given(in_blocks(items), lambda blocks: F.zip_with(blocks, begins(blocks), inner)))


def _next(state: Column, value: Column) -> Column:
    return F.struct(value.alias("now"), F.concat(state["all"], F.array(value)).alias("all"))


def matches(text: Column, kind: int) -> Column:
    """Spans of the leftmost, non-overlapping matches of a kind's pattern that hold enough."""
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    # The text before each match and the match itself give its place.
    steps = F.zip_with(F.split(text, PATTERNS[kind], -1), found, lambda gap, x: F.struct(F.length(gap).alias("gap"), F.coalesce(F.length(x), F.lit(0)).alias("length"), (x.isNotNull() & long_enough(kind, x)).alias("held")))
    ends = lambda steps: running(steps, F.lit(0), lambda at, x: at + x["gap"] + x["length"])

    def span(x: Column, at: Column) -> Column:
        start = at + x["gap"]
        return F.when(x["held"], F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + x["length"]).alias("end")))

    return F.when(text.rlike(PATTERNS[kind]), given(steps, lambda steps: F.array_compact(F.zip_with(steps, ends(steps), span)))).otherwise(F.array().cast(SPANS))


def linked(candidates: Column, partners: Column, scope: int) -> Column:
    """The candidates that lie within ``scope`` characters of a partner."""
    marked = lambda spans, partner: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(partner).alias("partner"), s.alias("span")))
    latest_end = lambda end, x: F.when(x["partner"], F.greatest(end, x["span"]["end"])).otherwise(end)
    next_start = lambda start, x: F.when(x["partner"], x["start"]).otherwise(start)

    def near(parts: Column) -> Column:
        before = running(parts, F.lit(-scope - 1), latest_end)
        # Worked out from behind: turned round, the first value belongs before the first part and is left out.
        after = given(F.reverse(parts), lambda turned: F.slice(F.reverse(running(turned, F.lit(2**31 - 1), next_start)), F.lit(2), F.size(parts)))
        ends = F.zip_with(parts, before, lambda x, end: F.struct(x.alias("part"), end.alias("before")))
        reached = lambda x, start: (x["before"] >= x["part"]["start"] - scope) | (start - scope <= x["part"]["span"]["end"])
        return F.zip_with(ends, after, lambda x, start: F.when(~x["part"]["partner"] & reached(x, start), x["part"]["span"]))

    parts = F.sort_array(F.concat(marked(candidates, False), marked(partners, True)))
    return F.when((F.size(partners) > 0) & (F.size(candidates) > 0), F.array_compact(given(parts, near))).otherwise(F.array().cast(SPANS))


def found_spans(text: Column, scope: int = SCOPE) -> Column:
    """A struct of ``base`` (secrets by themselves) and ``linked`` (weak parts with a partner)."""
    text = F.coalesce(text, F.lit(""))

    def spans(found: Column) -> Column:
        all_of = lambda kinds: F.concat(*[found[KINDS[k]] for k in kinds])
        weak_secrets = linked(found["bare"], all_of(PARTNER_KINDS), scope)
        weak_partners = linked(all_of((CLIENT, ENDPOINT)), all_of(SECRET_KINDS), scope)
        return F.struct(F.sort_array(all_of((ASSIGN, ACCESS, HEX))).alias("base"), F.sort_array(F.concat(weak_secrets, weak_partners)).alias("linked"))

    return given(F.struct(*[matches(text, k).alias(KINDS[k]) for k in range(len(KINDS))]), spans)


def with_spans(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Add ``base_spans`` (secrets by themselves) and ``linked_spans`` (weak parts with a partner)."""
    found = docs.withColumn("_found", found_spans(F.col("text"), scope))
    return found.withColumns({"base_spans": F.col("_found")["base"], "linked_spans": F.col("_found")["linked"]}).drop("_found")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(name, s["kind"] + 1), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each stretch that sorted spans cover replaced by ``mask``."""
    covered = running(spans, F.lit(0), lambda end, s: F.greatest(end, s["end"]))
    # Each gap runs from what is covered so far to the next span; the last one to the end of the text.
    gaps = F.zip_with(covered, spans, lambda at, s: F.struct(at.alias("at"), F.coalesce(s["start"], F.length(text)).alias("to")))
    gaps = F.filter(gaps, lambda g: g["to"] >= g["at"])

    def stretch(block: Column) -> Column:
        first, last = F.element_at(block, 1)["at"], F.element_at(block, -1)["to"]
        cut = lambda part: F.transform(block, lambda g: F.substring(part, g["at"] - first + 1, g["to"] - g["at"]))
        return F.array_join(given(F.substring(text, first + 1, last - first), cut), mask)

    return F.when(F.size(spans) > 0, F.array_join(given(gaps, lambda gaps: F.transform(in_blocks(gaps), stretch)), mask)).otherwise(text)


def mask_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The documents with every secret and linked part masked; other texts stay as they are."""
    added = "spans" + "_" * max(map(len, docs.columns))
    found = docs.withColumn(added, given(found_spans(F.col("text"), scope), lambda found: F.sort_array(F.concat(found["base"], found["linked"]))))
    any_found = F.size(added) > 0
    clean = found.withColumn("text", given(F.col(added), lambda spans: masked(F.col("text"), spans)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(any_found, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.drop(added)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in every document."""
    found = with_spans(documents(spark, data_dir).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(ASSIGN).alias("n_assign"),
        count(ACCESS).alias("n_access"),
        count(HEX).alias("n_hex"),
        F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("base_spans", "linked_spans"))).alias("spans"),
        F.size("linked_spans").cast("long").alias("n_linked"),
    )
