"""Line rules against a plain reading of each text, and verdicts on small made-up documents."""

import random
import re
import textwrap
from collections import Counter

import pyarrow as pa

from subpulse.llm.line_rules import clean_documents, judge, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n")]
    repeated = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_figures_match_plain_reading():
    rng = random.Random(4)
    parts = ["a", "b", "é", "#x", "日本。", " ", "  ", "\n", "\n", "\t", "\r\n", "\x0b", "a b c", "*", "😀", "\x1c", "\xa0"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [None, "", " ", "\n\n", "same\nsame\n same", "x " * 3000]
    got = judge(pa.array(texts))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(int(got[n][i]) for n in names) for i in range(len(texts))] == [plain(t) for t in texts]


def test_verdicts(spark):
    rng = random.Random(1)
    sentence = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(9)).capitalize() + "."
    clean = "\n".join(sentence() for _ in range(9))
    menu = "\n".join(sentence().replace(".", "").replace(" ", " | ") for _ in range(9))
    rows = [(1, clean, 0), (2, menu, 0), (3, clean.upper(), 0), (4, clean + "\nAll rights reserved.", 0), (5, menu + "\n" + sentence(), 0)]
    rows += [(6, None, 0), (7, "Too short.", 0), (8, (sentence() + "\n") * 9, 0), (None, clean, None), (1, clean, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    got = [(r.doc_id, r.kept) for r in judge_documents(docs).collect()]
    kept = {1, 4, None}
    assert sorted(got, key=str) == sorted(((r[0], r[0] in kept) for r in rows), key=str)
    assert judge_documents(docs.limit(0)).count() == 0


def test_failing_lines_are_removed(spark):
    texts = ["Home | News | About\nIt rained.\n\nÜber uns\nWe left.\n", "Menu", "We left.\nAll rights reserved.", None, "", "Café. Oui.\n"]
    cleaned = ["It rained.\n\nWe left.\n", "", "We left.\n", None, "", "Café. Oui.\n"]
    for skip in range(3):
        got = judge(pa.array(texts)[skip:])
        assert got["text"].to_pylist() == cleaned[skip:] and got["staying_words"].tolist() == [4, 0, 2, 0, 0, 2][skip:]
    body = "\n".join(f"Word{i} stands in line {i} of text{i} here." for i in range(12))
    rows = [(1, f"Home | News\n{body}\nPrivacy policy", "en", 0), (2, "Home | News", "de", 0), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, n_chars int")
    assert [tuple(r) for r in clean_documents(docs).collect()] == [(1, f"{body}\n", "en", len(body) + 1)]


def test_speech_and_wrapped_lines_stay():
    speech = '"I will go."\n(So he went.)\n„Ja.“\n»Nein!«\n“She said ‘no.’”\n'
    wrapped = textwrap.fill("This long sentence goes on over several lines, " * 6 + "and ends here.", 60)
    texts = [speech, wrapped, f"Contact us\n\n{wrapped}\n\nHome", "“Menu”\n(Home)", "\"')", ""]
    assert judge(pa.array(texts))["text"].to_pylist() == [speech, wrapped, f"\n{wrapped}\n\n", "", "", ""]


def test_a_text_is_judged_alone_and_beside_others():
    """Made-up texts; the first ends and the second begins like one phrase of boilerplate."""
    texts = ["He knew the way home well. " * 12 + "They spoke of the terms of ", "use of tools was new to them. " * 12]
    both = judge(pa.array(texts))
    for i, text in enumerate(texts):
        alone = judge(pa.array([text]))
        assert alone["kept"][0] == both["kept"][i] and alone["text"][0].as_py() == both["text"][i].as_py()
