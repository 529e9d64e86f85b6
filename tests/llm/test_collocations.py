"""Phrase mining against plain counting over small made-up texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerspark.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def mined(rows, listed):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    for lang, f in counts.items():
        candidates = {p for p, n in f.items() if len(p) > 1 and n >= 30}
        found = []
        for p in candidates:
            a = f[p]
            parts = [(f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, k = min((2000000 * a // sum(part), k) for k, part in enumerate(parts))
            inside = [f[q] for q in candidates if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * longer >= 80 * a for longer in inside):
                found.append((-score, -a, " ".join(p).encode(), *parts[k]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:listed], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: few words, so that they meet often, repeated passages, and odd rows."""
    rng = np.random.default_rng(2)
    common = [f"w{k}" for k in range(12)] + ["Été", "naïve", "\U0001f389"]
    out = []
    for k in range(400):
        words = rng.choice(common, rng.integers(1, 60), p=np.r_[0.3, 0.2, np.full(13, 0.5 / 13)])
        gaps = rng.choice([" ", "  ", "\t", ". ", ",", "\n", "!?"], len(words), p=[0.8, 0.04, 0.04, 0.04, 0.04, 0.02, 0.02])
        out.append(("en" if k % 3 else None, "".join(f"{w}{g}" for w, g in zip(words, gaps))))
    passage = "A passage of many words that stands in many texts without any change to it at all and goes on for a while"
    out += [("de", f"own{k} {passage} {passage.upper()}") for k in range(35)]
    return out + [("fr", None), ("fr", ""), ("en", " . "), ("es", "one word"), ("en", "w0 w1 " * 3000)]


@pytest.mark.parametrize("listed", [2000, 7])
def test_phrases_match_plain_counting(spark, rows, listed):
    frame = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, phrase string")
    found = sorted(tuple(r) for r in collocations.collocations(frame, listed).collect())
    assert found == sorted(mined(rows, listed))


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
