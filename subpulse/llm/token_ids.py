"""Token ids of whole texts, with each distinct piece of a word encoded once per worker.

The vocabulary's tokenizer never joins characters across white space, so a text's ids are the ids of
its words on end. In the same way it cuts each word into pieces, by a pattern that its file states,
and encodes every piece by itself. Words and pieces repeat, so a worker keeps the ids of those it has
met; when a memo is full it starts afresh, which bounds its memory and never changes a result.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from subpulse.llm.texts import find_words, free_memory, hash_words, remember

TOKENIZER_FILE = "word_bpe_49k.json"
MOST_WORDS = 1_500_000
MOST_PIECES = 100_000
GROUP = 1000
# Below this character, lower case is the same for any library and no two characters combine.
FIRST_SPECIAL = "\u0130"


def default_tokenizer() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Encodes texts and ends each with ``end_id``.

    Words are known by their 64-bit hash: ``hashes`` is sorted, and ``at`` and ``size`` say where in
    ``pool`` a word's ids lie. The first entry of the pool is the end id.
    """

    def __init__(self, path: str, end_id: int = 1, most_words: int = MOST_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        stated = json.loads(self.tokenizer.to_str())
        self.cut = regex.compile(f'(?:{stated["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]})| ').findall
        self.markers = regex.compile("|".join(regex.escape(x["content"]) for x in stated["added_tokens"]) or "(?!)").search
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spell(chr(c))[0][0] for c in range(ord(FIRST_SPECIAL))}
        self.end_id, self.most_words = end_id, most_words
        self._forget()
        # The vocabulary's text takes as much memory as the tokenizer itself.
        del stated
        free_memory()

    def _forget(self) -> None:
        self.pieces: dict[str, bytes] = {" ": b""}
        self.hashes, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        self.pool = np.array([self.end_id], np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words on end, and how many each has."""
        known, marked = self.pieces, self.markers(" ".join(words))
        special = [i for i, w in enumerate(words) if not (w.isascii() or max(w) < FIRST_SPECIAL) or marked and self.markers(w)]
        plain, whole = words.copy() if special else words, [words[i] for i in special]
        for i in special:
            plain[i] = ""
        # All other words are normalised by lower case alone, and cut at once. A blank ends each word.
        pieces = self.cut(" ".join([*plain, ""]).lower())
        merge, spelling = self.tokenizer.model.tokenize, self.spelling
        for piece in set(pieces).difference(known):
            # Only the vocabulary's merges are left to do.
            known[piece] = array("I", [t.id for t in merge(piece.translate(spelling))]).tobytes()
        ids = [known[p] for p in pieces]
        ends = np.flatnonzero(np.fromiter(map(" ".__eq__, pieces), bool, len(pieces)))
        for i, found in zip(ends[special].tolist(), self._encode_whole(whole)):
            ids[i] = found
        sizes = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)[ends]
        return np.frombuffer(b"".join(ids), "<u4"), np.diff(sizes, prepend=0)

    def _encode_whole(self, words: list[str]) -> Iterator[bytes]:
        """The ids of words that take all steps of the tokenizer."""
        groups = [words[i : i + GROUP] for i in range(0, len(words), GROUP)]
        for group, encoding in zip(groups, self.tokenizer.encode_batch(groups, is_pretokenized=True, add_special_tokens=False)):
            ids = np.array(encoding.ids, "<u4").tobytes()
            counts = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(group))
            ends = (4 * np.cumsum(counts)).tolist()
            yield from (ids[a:b] for a, b in zip([0, *ends], ends))

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words that aren't known yet; ``hashes`` are sorted."""
        ids, sizes = self._encode_words(words)
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.at = np.insert(self.at, place, len(self.pool) + np.cumsum(sizes) - sizes)
        self.size = np.insert(self.size, place, sizes)
        self.pool = np.append(self.pool, ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts on end, and how many each text has."""
        if len(self.hashes) > self.most_words:
            self._forget()
        if len(self.pieces) > MOST_PIECES:
            self.pieces = {" ": b""}
        words = find_words(texts)
        distinct, first, which = np.unique(hash_words(words), return_index=True, return_inverse=True)
        new = self._unknown(distinct)
        if len(new):
            data = words.data.tobytes()
            spans = zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())
            self._learn(distinct[new], [data[a:b].decode("utf-8") for a, b in spans])
        place = np.searchsorted(self.hashes, distinct)[which]
        # Each text's end id follows its last word.
        at, size = (np.insert(x[place].astype(np.int64), words.first[1:], end) for x, end in ((self.at, 0), (self.size, 1)))
        ends = np.cumsum(size)
        ids = self.pool[np.repeat(at - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.diff(ends[words.first[1:] + np.arange(len(texts))], prepend=0)

    def _unknown(self, hashes: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.hashes, hashes)
        return np.flatnonzero(np.append(self.hashes, 0)[place] != hashes)

    def encode_each(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        ids, sizes = self.encode(texts)
        raw, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]


@remember
def encoder(path: str, end_id: int = 1) -> WordEncoder:
    """The worker's encoder for a vocabulary file; later tasks of the same worker reuse it."""
    return WordEncoder(path, end_id)
