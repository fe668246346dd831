"""Ranked search against a plain scan of all documents."""

import math
import random
import re
from collections import Counter

from logscope.llm import ranked_search
from logscope.llm.queries import ranked_items


def terms(text):
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked(docs, items, top=10):
    """``(item_id, rank, doc_id, score)`` of every item, from every document."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    holding = [c for _, c in counts if c]
    n_docs, all_terms = len(holding), sum(sum(c.values()) for c in holding)
    df = Counter(t for c in holding for t in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // all_terms if c else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:top])]
    return sorted(rows)


def check(spark, docs, items, **options):
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string"), **options).collect()
    assert sorted(map(tuple, found)) == ranked(docs, items)


def test_ranking_equals_a_plain_scan(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_CELLS", 500)  # several blocks of documents in each task
    draw = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["Ünï", "東京", "x9"]

    def text(longest):
        return " ".join(draw.choices(words, weights=[1 + 200 // (i + 1) for i in range(len(words))], k=draw.randrange(longest)))
    docs = [(i, text(60)) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(30)] + [(500, None), (501, ""), (502, "--"), (None, "w1 w2")]
    items = [(i, text(25)) for i in range(12)] + [(20, None), (21, "nowhere seen"), (22, "W1, w1")]
    check(spark, docs, items, block_terms=30)  # and several blocks of items


def test_odd_tables(spark, odd_docs, no_docs, benchmark):
    assert ranked_search.search(no_docs, benchmark).count() == 0
    assert ranked_search.search(odd_docs, benchmark.limit(0)).count() == 0
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    found = ranked_search.search(odd_docs, benchmark).collect()
    expected = ranked(docs, [(r.item_id, r.text) for r in benchmark.where("item_id is not null").collect()])
    # The item without an id only matches the document without one.
    assert sorted(map(tuple, found)) == expected


def test_items_of_a_folder(spark, tmp_path):
    docs, items = [(i, "a b " * i + "c") for i in range(9)], [(1, "a c"), (2, "c")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = ranked_items(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(docs, items)
