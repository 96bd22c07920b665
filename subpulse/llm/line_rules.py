"""Line-first cleaning: judge every line, remove those that fail, reject documents that lose too much.

A line fails if it
- holds no end of a sentence (punctuation); lines wrapped at a fixed width are judged together,
- is mostly symbols or separators, or has a separator between nearly all words (navigation),
- is written mostly in capitals, or
- holds a phrase that sites repeat on every page (boilerplate).

A document is kept if it passes the base limits (at least 50 words, at most half of them in repeated
three-word windows) and at least half of its words stand in lines that stay. A line is removed with
its line end; empty lines stay, as they part paragraphs. Texts are scanned as
arrays of bytes, whole and a bounded number at a time. A null or empty text has no words and fails.
Each row is judged alone, so repeated rows get equal results; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.texts import WHITE_SPACE, Words, documents, find_words, hash_words, in_chunks, lower_ascii, map_texts, mix

# Phrases of page furniture rather than of a text's own sentences.
BOILERPLATE = (
    b"all rights reserved",
    b"cookie policy",
    b"enable javascript",
    b"licensed under",
    b"privacy policy",
    b"sign up for our newsletter",
    b"terms of service",
    b"terms of use",
    b"this site uses cookies",
)
MIN_WORDS = 50
MAX_REPEATED = 50
MIN_STAYING = 50
# Texts with longer lines than this many characters are not wrapped at a fixed width.
MAX_WRAPPED = 120


def byte_table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SYMBOLS = byte_table(b"#*$%&|<>")
SENTENCE_END = byte_table(b".!?")
NOT_NEWLINE = byte_table(b"\n")
CAPITALS = byte_table(bytes(range(65, 91)))
SMALL = byte_table(bytes(range(97, 123)))


class Sums:
    """Sums of a flag or number over any ranges, from one running total."""

    def __init__(self, values: np.ndarray):
        self.total = np.append(0, np.cumsum(values, dtype=np.int64))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.total[end] - self.total[start]


def seen_before(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items of texts: whether an equal one comes earlier in the text, and whether any is equal."""
    keys = mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, twin = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    twin[order[1:]] |= same
    twin[order[:-1]] |= same
    return earlier, twin


def repeated_words(words: Words, width: int = 3) -> np.ndarray:
    """Which words lie in a window of ``width`` words that the text holds twice or more."""
    covered = np.zeros(len(words.start), bool)
    n = len(covered) - width + 1
    if n > 0:
        text, hashes = words.text, hash_words(words)
        window = hashes[:n]
        for i in range(1, width):
            window = mix(window) + hashes[i : i + n]
        inside = np.flatnonzero(text[:n] == text[width - 1 :])
        twin = inside[seen_before(text[inside], window[inside])[1]]
        for i in range(width):
            covered[twin + i] = True
    return covered


def sentence_ends(words: Words) -> np.ndarray:
    """Bytes that end a sentence: . ! ? at the end of a word, or a full-width mark anywhere."""
    data = words.data
    ends = np.zeros(len(data), bool)
    last = words.end - 1
    ends[last] = SENTENCE_END[data[last]]
    if len(data) > 2:
        wide = data[:-2].astype(np.int64) << 16 | data[1:-1].astype(np.int64) << 8 | data[2:]
        marks = [int.from_bytes(c.encode(), "big") for c in "。！？…"]
        ends[:-2] |= np.isin(wide, marks)
    return ends


def closed_sentence_ends(words: Words) -> np.ndarray:
    """``sentence_ends``, and marks that up to four closing quotes or brackets follow at the end of a word."""
    data, last = words.data, words.end - 1
    for _ in range(4):
        one, two, three = [np.where(last - i >= words.start, data[last - i], 0).astype(np.int64) for i in range(3)]
        size = np.where(np.isin(one, list(b"\"')]}")), 1, 0)
        size[np.isin(two << 8 | one, [int.from_bytes(c.encode(), "big") for c in "«»"])] = 2
        size[np.isin(three << 16 | two << 8 | one, [int.from_bytes(c.encode(), "big") for c in "“”‘’‹›"])] = 3
        last = np.maximum(last - size, words.start)
    ends = sentence_ends(words)
    ends[last] |= SENTENCE_END[data[last]]
    return ends


def wrapped_groups(words: Words, lines: Words, line_first: np.ndarray, real: np.ndarray) -> np.ndarray:
    """A number for each line, equal for lines that follow each other only because the text is wrapped.

    A line is wrapped if the first word of the next one would have made it longer than the text's longest.
    """
    characters = Sums((words.data & 0xC0) != 0x80)
    length = characters(lines.start, lines.end)
    width = np.zeros(len(lines.first) - 1, np.int64)
    np.maximum.at(width, lines.text, length)
    width = width[lines.text]
    next_word = np.zeros(len(length), np.int64)
    next_word[real] = characters(words.start, words.end)[line_first[real]]
    follows = (lines.start[1:] == lines.end[:-1] + 1) & (lines.text[1:] == lines.text[:-1]) & real[1:] & real[:-1]
    wrapped = follows & (width[:-1] <= MAX_WRAPPED) & (length[:-1] + 1 + next_word[1:] > width[:-1])
    return np.append(0, np.cumsum(~wrapped))[: len(length)]


def without_lines(texts: pa.Array, lines: Words, removed: np.ndarray) -> pa.Array:
    """The texts without the lines flagged in ``removed`` and their line ends."""
    start = lines.start[removed]
    end = np.minimum(lines.end[removed] + 1, lines.text_at[lines.text[removed] + 1])
    change = np.zeros(len(lines.data) + 1, np.int8)
    change[start] += 1
    change[end] -= 1
    stays = np.cumsum(change[:-1], dtype=np.int8) == 0
    at = Sums(stays).total[lines.text_at]
    left = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(at), pa.py_buffer(lines.data[stays]))
    return pc.if_else(texts.is_null(), None, left).cast(pa.string())


def judge(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    """Each text without its failing lines, its base figures, the number of words left, and the verdict."""
    words = find_words(texts)
    lines = find_words(texts, NOT_NEWLINE)
    data, first = words.data, words.first
    at, to = words.text_at[:-1], words.text_at[1:]
    visible = Sums(~WHITE_SPACE[data] & ((data & 0xC0) != 0x80))
    symbols = Sums(SYMBOLS[data])

    line_first = np.searchsorted(words.start, lines.start)
    line_words = np.searchsorted(words.start, lines.end) - line_first
    real = line_words > 0
    equal_earlier = np.zeros(len(real), bool)
    equal_earlier[real] = seen_before(lines.text[real], hash_words(lines)[real])[0]

    chars = visible(lines.start, lines.end)
    marked = symbols(lines.start, lines.end)
    capitals = Sums(CAPITALS[data])(lines.start, lines.end)
    small = Sums(SMALL[data])(lines.start, lines.end)
    group = wrapped_groups(words, lines, line_first, real)
    fails = np.bincount(group, Sums(closed_sentence_ends(words))(lines.start, lines.end))[group] == 0
    fails |= 10 * marked > chars
    fails |= capitals > small
    lowered = lower_ascii(data).tobytes()
    for phrase in BOILERPLATE:
        found = lowered.find(phrase)
        while found >= 0:
            line = np.searchsorted(lines.start, found, "right") - 1
            # Texts lie end to end, so a phrase can seem to run from one into the next.
            whole = found + len(phrase) <= lines.end[line]
            fails[line] |= whole
            found = lowered.find(phrase, found + (len(phrase) if whole else 1))

    per_text = lambda flags, start=lines.first: Sums(flags)(start[:-1], start[1:])
    n = words.counts
    repeated = per_text(repeated_words(words), first)
    cleaned = without_lines(texts, lines, fails & real)
    staying = find_words(cleaned).counts
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED * n)
    return {
        "n_words": n,
        "word_chars": visible(at, to),
        "n_symbols": symbols(at, to),
        "n_dup_lines": per_text(equal_earlier),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "kept": ~failed & (100 * staying >= MIN_STAYING * n),
        "staying_words": staying,
        "text": cleaned,
    }


VERDICT = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, staying_words long"
FIGURES = [column.split()[0] for column in VERDICT.split(", ")]


def judge_documents(docs: DataFrame) -> DataFrame:
    """Figures and verdict of every document, and its text without the lines that fail."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **{k: pa.array(v) for k, v in judge(batch["text"]).items()}})

    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, f"{VERDICT}, text string")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that are kept, without their failing lines; ``n_chars`` is counted anew."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            judged = judge(batch["text"])
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), judged["text"].cast(batch.schema.field(place).type)).filter(pa.array(judged["kept"]))

    cleaned = map_texts(docs, run, docs.schema)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every document of the table; gives the figures and verdicts."""
    return judge_documents(documents(spark, data_dir)).select(*FIGURES)
