"""Toxicity scores that see through disguised words.

Writers hide insults by look-alike characters (1d10t), by spacing letters out (i d i o t) and by
repeating them (idiiiot). Each such word is read as a lattice: every character stands for one or more
letters, or for none, at a price. The Viterbi algorithm finds the reading that is likeliest under a
language model of characters, which is counted over all documents. Texts are then scored by the words
they hold, plain or restored.

Spaced-out letters don't show where a word ends, so their lattice may also break between any two of them.
Long ones are read in overlapping windows. Known words of ``MIN_INSIDE`` letters or more count there
wherever they stand, even if the likeliest reading breaks elsewhere.

Which words mark a toxic text is learned from at most ``TRAINING_ROWS`` labelled documents. So are
stems, for languages that build insults by endings: a text holds a stem if two or more of its words
start with it. A word or stem counts once for each different word that it first follows, so many
copies of one text teach no more than the text itself. The score is the logistic function of the
summed evidence of what is found.

A null text counts as an empty one and gets the score of a text without such words. Repeated rows
score alike. With no toxic labels, all texts score low.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.labels import in_fold, training_labels
from subpulse.llm.line_rules import Sums, byte_table
from subpulse.llm.texts import documents, find_words, hash_words, in_chunks, lower_ascii, map_texts

TRAINING_ROWS = 8_000
MIN_CONTEXTS = 4
MIN_SHARE = 0.9
# Characters that are read at once, and how many of them the next window reads again.
WINDOW, OVERLAP = 40, 20
MIN_INSIDE = 5

# Letters that a character may stand for besides itself.
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t"}
DISGUISE_COST, DROP_COST, REPEAT_COST = 1.0, 8.0, 0.5
STEM_BYTES = range(4, 9)

LETTERS = byte_table(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
INSIDE = byte_table("".join(LOOKS_LIKE).encode())
AT_END = byte_table(b"013457$")
SPACERS = byte_table(b"._*-")
# First bytes of letters and of digits that look like one; C2 and E2 start quotes, dashes and the like.
FIRST_BYTES = byte_table(bytes({*range(65, 91), *range(97, 123), *range(0xC3, 0xF5), *b"01345789"} - {0xE2}))
OTHER_DIGITS = byte_table(b"26")

# Classes of the character model: 0 for what separates words, 1 to 26 for letters, 27 for the rest.
CLASSES = 28
CLASS_OF = np.full(256, 27, np.int64)
CLASS_OF[:128] = [ord(c) - 96 if c.isalpha() else 0 for c in map(chr, range(128)) for c in [c.lower()]]


def character_counts(docs: DataFrame) -> np.ndarray:
    """How often each three classes of characters follow each other, over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in in_chunks(batches):
            c = CLASS_OF[find_words(batch["text"]).data]
            total += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"code": pa.array(found, pa.int64()), "n": pa.array(total[found], pa.int64())})

    counts = map_texts(docs.select("text"), run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(CLASSES**3)
    total[counts["code"].to_numpy()] = counts["n"].to_numpy()
    return total


def character_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of each class after two others, smoothed by what follows the last one alone."""
    three = counts.reshape(CLASSES, CLASSES, CLASSES)
    two = three.sum(axis=0) + 0.5
    after_one = two / two.sum(axis=1, keepdims=True)
    return np.log((three + 20 * after_one) / (three.sum(axis=2, keepdims=True) + 20))


class Decoder:
    """Restores disguised words under a character model."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.restore = lru_cache(maxsize=200_000)(self._restore)

    def _restore(self, word: str, breaks: bool = False) -> str:
        """The likeliest reading of a word, or with ``breaks`` of several, by its last two letters (Viterbi)."""
        best, previous = {(0, 0): (0.0, "")}, ""
        for c in word.lower():
            readings = [(x, DISGUISE_COST) for x in LOOKS_LIKE.get(c, "")]
            if c.isalpha():
                readings.append((c, 0.0))
            drop = REPEAT_COST if c == previous else None if c.isalpha() else DROP_COST if c in LOOKS_LIKE else 0.0
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, text) in best.items():
                options = [((b, k := ord(x) - 96 if x <= "z" else 27), cost + price - self.model[a][b][k], text + x) for x, price in readings]
                if breaks and text:
                    end = cost - self.model[a][b][0]
                    options += [((0, k := ord(x) - 96 if x <= "z" else 27), end + price - self.model[b][0][k], f"{text} {x}") for x, price in readings]
                if drop is not None:
                    options.append(((a, b), cost + drop, text))
                for state, price, reading in options:
                    if state not in after or (price, reading) < after[state]:
                        after[state] = (price, reading)
            best, previous = after, c
        return min((cost - self.model[a][b][0], text) for (a, b), (cost, text) in best.items())[1] if best else ""

    def words(self, letters: str, joined: bool) -> list[str]:
        """Readings of one word, or of ``joined`` letters that may hold several."""
        found = [self.restore(letters)] if len(letters) <= WINDOW else []
        if joined:
            for at, window in windows(letters):
                pieces = self.restore(window, True).split()
                # A piece at a cut is part of a word that the next or last window holds whole.
                found += pieces[at > 0 : len(pieces) - (at + WINDOW < len(letters))]
        return list(dict.fromkeys(found))


def windows(letters: str) -> list[tuple[int, str]]:
    return [(at, letters[at : at + WINDOW]) for at in range(0, max(len(letters) - OVERLAP, 1), WINDOW - OVERLAP)]


def disguised(texts: pa.Array) -> list[tuple[int, str, bool]]:
    """What may be disguised: number of the text, characters, and whether they may hold several words."""
    words = find_words(texts)
    data = lower_ascii(words.data)
    padded = np.append(data, np.zeros(3, np.uint8))
    one, two, three = padded[1:-2], padded[2:-1], padded[3:]
    letter = LETTERS[data]
    marks = INSIDE[data] & LETTERS[one]
    marks |= letter & AT_END[one] & ~((two == one) & (three == one))
    marks |= letter & (one == data) & (two == data)
    marks |= letter & SPACERS[one] & LETTERS[two] & SPACERS[three]
    length = words.end - words.start
    doubled = Sums(letter & (one == data))(words.start, words.end - 1)
    chosen = np.flatnonzero((Sums(marks)(words.start, words.end) > 0) | (doubled > 1))
    cut = lambda i: words.data[words.start[i] : words.end[i]].tobytes().decode("utf-8")
    text, found = words.text, []
    for i in chosen.tolist():
        # More than three equal characters say no more than three.
        word = cut(i) if length[i] <= WINDOW else re.sub(r"(.)\1{3,}", r"\1\1\1", cut(i))
        found.append((int(text[i]), word, len(word) > WINDOW))
    # Runs of four or more single letters, with or without punctuation, are read together.
    alone = (Sums(FIRST_BYTES[data])(words.start, words.end) == 1) & (Sums(OTHER_DIGITS[data])(words.start, words.end) == 0)
    single = np.flatnonzero(alone | (length == 1) & INSIDE[data[words.start]]) if len(length) else np.zeros(0, np.int64)
    breaks = np.flatnonzero((np.diff(single) > 1) | (np.diff(text[single]) > 0)) + 1
    for run in np.split(single, breaks):
        if len(run) >= 4:
            letters = "".join("".join(filter(str.isalnum, w)) or w for w in map(cut, run.tolist()))
            found.append((int(text[run[0]]), letters, True))
    return found


def restored(texts: pa.Array, decoder: Decoder) -> tuple[np.ndarray, list[str]]:
    """Readings of all words that may be disguised, and the number of each one's text."""
    found = [(owner, word) for owner, letters, joined in disguised(texts) for word in decoder.words(letters, joined)]
    return np.array([owner for owner, _ in found], np.int64), [word for _, word in found]


def known_inside(letters: str, known: dict[str, bytes], decoder: Decoder) -> set[bytes]:
    """Known words of ``MIN_INSIDE`` letters or more anywhere in joined letters."""
    sizes = {len(w) for w in known if len(w) >= MIN_INSIDE}
    texts = [squeezed(decoder.restore(window)) for _, window in windows(letters)]
    return {known[part] for x in texts for size in sizes for i in range(len(x) - size + 1) if (part := x[i : i + size]) in known}


def first_contexts(words: list[bytes]) -> dict[bytes, bytes]:
    """Each word and stem (marked by ``*``) with the word before its first occurrence."""
    first, stems, before = {}, {}, b""
    for word in words:
        if word not in first:
            first[word] = before
            for size in STEM_BYTES:
                if len(word) > size:
                    stems.setdefault(word[:size], []).append(before)
        before = word
    return first | {stem + b"*": found[0] for stem, found in stems.items() if len(found) > 1}


def word_contexts(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """The words and stems of labelled documents with their first contexts (label, word, before)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model)
        for batch in in_chunks(batches, most=1 << 18):
            words = find_words(batch["text"], ~LETTERS)
            data = lower_ascii(words.data).tobytes()
            more = [{} for _ in range(batch.num_rows)]
            for owner, word in zip(*restored(batch["text"], decoder)):
                more[owner].setdefault(word.encode(), b"restored")
            rows = []
            for label, extra, a, b in zip(batch["label"].to_pylist(), more, words.first, words.first[1:]):
                found = first_contexts([data[x:y] for x, y in zip(words.start[a:b].tolist(), words.end[a:b].tolist())])
                rows += [(label, w, x) for w, x in {**extra, **found}.items()]
            label, word, before = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict({"label": pa.array(label, pa.int32()), "word": pa.array(word, pa.binary()), "before": pa.array(before, pa.binary())})

    return map_texts(docs.select("label", "text"), run, "label int, word binary, before binary")


def squeezed(word: str) -> str:
    """The word with repeated letters written once."""
    return "".join(c for c, before in zip(word, " " + word) if c != before)


def lookup(known: list[bytes], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``hashes`` belong to known words, and to which."""
    own = hash_words(find_words(pa.array(known, pa.binary()), ~LETTERS))
    order = np.argsort(own)
    place = order[np.minimum(np.searchsorted(own[order], hashes), len(known) - 1)]
    hit = np.flatnonzero(own[place] == hashes)
    return hit, place[hit]


class ToxicWords:
    """Words and stems with their evidence (log odds), and the log odds of a text that holds none."""

    def __init__(self, evidence: dict[bytes, float], base: float, model: np.ndarray):
        self.evidence, self.base, self.model = evidence, base, model

    def score(self, texts: pa.Array, decoder: Decoder) -> np.ndarray:
        words, found = find_words(texts, ~LETTERS), set()
        text, hashes = words.text, hash_words(words, lower=True)
        readings = restored(texts, decoder)
        whole = sorted(w for w in self.evidence if not w.endswith(b"*"))
        if whole:
            hit, which = lookup(whole, hashes)
            found |= {(o, whole[i]) for o, i in zip(text[hit].tolist(), which.tolist())}
            plain = {squeezed(w.decode()): w for w in whole}
            found |= {(int(o), plain[x]) for o, w in zip(*readings) if (x := squeezed(w)) in plain}
            found |= {(o, w) for o, letters, joined in disguised(texts) if joined for w in known_inside(letters, plain, decoder)}
        # Restored words count for stems like plain ones; equal words have equal hashes.
        hidden = find_words(pa.array(readings[1], pa.string()), ~LETTERS)
        sources = [(words, text, hashes), (hidden, readings[0][hidden.text], hash_words(hidden, lower=True))]
        for size in STEM_BYTES:
            stems = sorted(w[:-1] for w in self.evidence if w.endswith(b"*") and len(w) == size + 1)
            if stems:
                held = set()
                for source, owner, own in sources:
                    long = np.flatnonzero(source.end - source.start > size)
                    hit, which = lookup(stems, hash_words(replace(source, start=source.start[long], end=source.start[long] + size), lower=True))
                    held |= set(zip(owner[long[hit]].tolist(), which.tolist(), own[long[hit]].tolist()))
                held = Counter((o, i) for o, i, _ in held)
                found |= {(o, stems[i] + b"*") for (o, i), n in held.items() if n > 1}
        total = np.full(len(texts), self.base)
        for owner, word in sorted(found):
            total[owner] += self.evidence[word]
        return 1 / (1 + np.exp(-total))


def train(docs: DataFrame, labels: DataFrame) -> ToxicWords:
    """Count the character model over all documents and learn toxic words from the labelled ones."""
    model = character_model(character_counts(docs))
    labelled = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(labels), "doc_id")
    sizes = labels.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    contexts = word_contexts(labelled, model).groupBy("word", "before").agg(F.max("label").alias("toxic"), F.min("label").alias("all_toxic"))
    counts = contexts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("all_toxic")).alias("other"))
    telling = counts.where((F.col("toxic") >= MIN_CONTEXTS) & (F.col("toxic") >= MIN_SHARE * (F.col("toxic") + F.col("other"))))
    toxic, other = sizes["toxic"] + 1.0, sizes["n"] - sizes["toxic"] + 1.0
    evidence = {bytes(r.word): float(np.log((r.toxic + 0.5) / toxic) - np.log((r.other + 0.5) / other)) for r in telling.collect()}
    # A text without any telling word is less likely to be toxic than the average one.
    return ToxicWords(evidence, float(np.log(toxic / other)) - 1.0, model)


def score_documents(docs: DataFrame, words: ToxicWords) -> DataFrame:
    """The toxicity score of every document's whole text (doc_id, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(words.model)
        for batch in in_chunks(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": pa.array(words.score(batch["text"], decoder))})

    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, words: ToxicWords, least: float = 0.3) -> DataFrame:
    """The documents that score below ``least``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(words.model)
        for batch in in_chunks(batches):
            yield batch.filter(pa.array(words.score(batch["text"], decoder) < least))

    return map_texts(docs, run, docs.schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the labels of three folds of four and score all documents."""
    docs, held_out = documents(spark, data_dir), in_fold("doc_id", 4, 2)
    words = train(docs, training_labels(spark, data_dir, "toxic", held_out, TRAINING_ROWS))
    scored = score_documents(docs, words)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
