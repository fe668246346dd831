"""Periodic runs against a comparison of every word with every earlier one."""

import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from logscope.llm import periodic_runs
from logscope.llm.queries import periodic_runs as run_digests


def plain_runs(words):
    """``(start, length, period)`` of all runs, by trying every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - i >= max(12, 2 * period) and end > i:
                found.setdefault((i, end + period - i), period)
            i = max(end, i + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def texts():
    draw = random.Random(3)
    for i in range(60):
        words = draw.choices("abc" if i % 2 else "abcdefghij", k=draw.randrange(120))
        for _ in range(draw.randrange(3)):
            start = draw.randrange(len(words) + 1)
            words[start:start] = draw.choices("abcxyz", k=draw.randrange(1, 15)) * draw.randrange(2, 7)
        yield " \n".join(words)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(0, 60), st.integers(1, 30))
def test_runs_of_few_different_words(words, start, period):
    words = [words[i] if i < start else words[start + (i - start) % period] for i in range(len(words))
             if i < start or start + (i - start) % period < len(words)]
    assert list(map(tuple, periodic_runs.find_runs(np.array(words, dtype=np.int64)).tolist())) == plain_runs(words)


def test_runs_of_documents(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_TOGETHER", 500)
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").unionByName(
        odd_docs.where("doc_id <> 8 or doc_id is null").select("doc_id", "text"))
    expected = []
    for doc_id, text in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        expected.append((doc_id, len(runs), *longest, 1000 * longest[1] // longest[2] if runs else None,
                         hashlib.sha256(listed.encode()).hexdigest(),
                         hashlib.sha256(collapsed(words, runs).encode()).hexdigest()))
    assert sum(row[1] for row in expected) > 50
    assert sorted(map(tuple, run_digests(docs).collect()), key=str) == sorted(expected, key=str)
    assert periodic_runs.collapse_runs(no_docs).count() == 0


def test_one_word_again_and_again(odd_docs):
    row = periodic_runs.collapse_runs(odd_docs.where("doc_id = 8")).first()
    assert ([tuple(r) for r in row.runs], row.collapsed) == ([(0, 9000, 1)], "word")
