"""Operators over whole corpora, against brute force and exact round trips."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from logscope.llm import packing, repeats, sharding, simhash, token_counts, warc
from logscope.llm.common import run_folder


def definition(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return (Path(folder) / name).read_text(encoding="utf-8")


def test_near_duplicate_groups_match_brute_force(odd_docs, no_docs, spark):
    base = [f"w{i}" for i in range(400)]
    # Made up for the test: copies of one text with a growing number of changed words.
    edited = [(100 + k, " ".join(base[:k] + ["changed"] * (k % 3) + base[k:])) for k in range(60)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(edited, "doc_id long, text string"))
    rows = [r for r in docs.collect() if r.doc_id is not None]
    marks = [simhash.fingerprint(r.text or "", 3) for r in rows]
    group = {r.doc_id: r.doc_id for r in rows}
    changed = True
    while changed:
        changed = False
        for a, x in zip(rows, marks):
            for b, y in zip(rows, marks):
                if (x ^ y).bit_count() <= 2 and group[b.doc_id] < group[a.doc_id]:
                    group[a.doc_id], changed = group[b.doc_id], True
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert all(r.component_id == group[r.doc_id] for r in found if r.doc_id is not None)
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted(set(group.values()))
    assert simhash.drop_near_duplicates(odd_docs).columns == odd_docs.columns
    assert simhash.near_duplicates(no_docs).count() == 0


def test_fingerprint_index_is_never_sent_whole_through_the_driver(spark):
    nodes = spark.range(1000).select(F.xxhash64("id").alias("fp"), F.col("id").alias("node"))
    plan = simhash.similar_fingerprints(nodes, 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicate_groups_are_never_sent_whole_through_the_driver(odd_docs):
    plan = simhash.near_duplicates(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_repeated_runs_are_removed_from_later_documents(spark, odd_docs, no_docs):
    shared = [f"s{i}" for i in range(90)]
    # Made up for the test: passages over and under the window, at odd places.
    docs = spark.createDataFrame(
        [(50 + k, " ".join([f"d{k}_{i}" for i in range(k)] + shared[k % 7:49 + k] + [f"e{k}"] * (k % 5))) for k in range(30)],
        "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    words = {r.doc_id: (r.text or "").encode().split() for r in docs.collect() if r.doc_id is not None}
    first = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - 49):
            first.setdefault(tuple(words[doc][i:i + 50]), doc)
    found = repeats.remove_repeats(docs).collect()
    assert len(found) == docs.count()
    for row in (r for r in found if r.doc_id is not None):
        keep = [True] * len(words[row.doc_id])
        for i in range(len(keep) - 49):
            if first[tuple(words[row.doc_id][i:i + 50])] < row.doc_id:
                keep[i:i + 50] = [False] * 50
        assert row.kept.encode().split() == [w for w, k in zip(words[row.doc_id], keep) if k]
        assert row.n_removed == keep.count(False)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_token_counts_equal_the_library_and_fill_the_cache_once(spark, odd_docs, no_docs):
    text = definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(text)
    cache = run_folder(spark)
    expected = sorted(len(library.encode(r.text or "", add_special_tokens=False).ids) for r in odd_docs.collect())
    for _ in range(2):
        assert sorted(r.n_tokens for r in token_counts.count_tokens(odd_docs, text, cache).collect()) == expected
        assert spark.read.parquet(cache).count() == odd_docs.selectExpr("coalesce(text, '')").distinct().count()
    assert token_counts.count_tokens(no_docs, text, run_folder(spark)).count() == 0


def test_packed_sequences_hold_every_token_once(odd_docs, no_docs):
    text = definition("word_bpe_49k.json")
    library = Tokenizer.from_str(text)
    pieces = packing.pack(odd_docs, text, capacity=512, with_ids=True).collect()
    places = defaultdict(list)
    for p in pieces:
        places[p.sequence_id].append((p.offset, p.length))
        assert zlib.crc32(np.array(p.ids, dtype="<u4").tobytes()) == p.ids_crc32
    for placed in places.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 512
    for row in (r for r in odd_docs.collect() if r.doc_id not in (None, 9)):
        ids = [i for p in sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start) for i in p.ids]
        assert ids == library.encode(row.text or "", add_special_tokens=False).ids + [2]
    assert packing.pack(no_docs, text).count() == 0


@pytest.mark.parametrize("words, capacity, filled", [
    (range(5, 40), 4096, 0.97), ([0], 4096, 0.97), (range(250, 300), 4096, 0.97), (range(1, 900), 1000, 0.95)])
def test_little_padding_whatever_the_length_of_texts(spark, words, capacity, filled):
    texts = [(i, "a " * words[i % len(words)]) for i in range(40_000 if len(words) < 40 else 6_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    fills = packing.pack(docs, definition("word_bpe_49k.json"), capacity=capacity).groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert max(r[1] for r in fills) <= capacity
    # The last sequence may stay open.
    assert sum(r[1] for r in fills) >= filled * capacity * (len(fills) - 1)


def test_the_pipeline_packs_token_ids(spark, odd_docs):
    definition("word_bpe_49k.json")
    pieces = corpus_pipeline.pack_sequences(spark, odd_docs, "").collect()
    assert pieces and all(len(p.ids) == p.length for p in pieces)


def test_shards_fit_their_limit_and_hold_each_row_once(odd_docs, no_docs, spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('x', cast(id % 50 as int)) as text")
    rows = sharding.assign_shards(docs, 4000).collect()
    size = defaultdict(int)
    for r in rows:
        size[r.shard] += r.n_bytes
    assert len(rows) == 3000 and max(size.values()) <= 4000
    names = sorted(size)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert all(size[r.shard] == r.shard_bytes for r in rows)
    assert sharding.assign_shards(odd_docs, 1000).count() == odd_docs.count()
    assert sharding.assign_shards(no_docs, 1000).count() == 0


@pytest.mark.parametrize("tasks", [1, 7])
def test_parts_of_equal_rows_fit_the_limit(spark, tasks):
    docs = spark.range(0, 1000, 1, tasks).selectExpr(
        "if(id < 700, -1, id) as doc_id", "repeat('x', if(id < 700, 101, 90)) as text", "3 as part")
    rows = sharding.assign_shards(docs, 10_000).collect()
    size = defaultdict(int)
    for r in rows:
        size[r.shard, r.part] += r.n_bytes
    assert len(rows) == 1000 and max(size.values()) <= 10_000
    assert len({r.part for r in rows if r.doc_id == -1}) == 8


def test_ranges_of_pages_hold_about_equal_bytes(spark, monkeypatch):
    pages = spark.range(0, 20_000, 1, 9).selectExpr(
        "id * id as page_id", "'u' as url", "concat(id, repeat('y', 95)) as html")
    monkeypatch.setattr(warc, "_SAMPLED_PER_RANGE", 400)
    bounds = warc._ranges(pages, 100_000)
    assert bounds == warc._ranges(pages.repartition(3), 100_000)
    edges = np.array([0, *np.sqrt(bounds), 20_000])
    assert len(bounds) in (19, 20) and np.diff(edges).max() < 1.3 * 20_000 / len(edges[1:])


def test_archives_return_every_page_and_are_deterministic(spark):
    # Made up for the test: equal pages, a null page, an address with blanks and no id.
    pages = spark.createDataFrame(
        [(i, f"http://e.org/{i} a%20", f"<p>{i // 2}</p>" * 50) for i in range(200)]
        + [(300, None, None), (301, "u", ""), (None, "v", "<p>only</p>")], "page_id long, url string, html string")

    def written(table):
        return warc.write_archives(table, run_folder(spark), max_file_bytes=3000, range_bytes=20_000)
    manifest = written(pages)
    found = warc.read_archives(manifest, with_payload=True).collect()
    assert len(found) == 203
    html = {r.page_id: r.html for r in found if r.record_type == "response"}
    for page in pages.collect():
        row = next(r for r in found if r.page_id == page.page_id)
        assert row.url == page.url and html[row.refers_to if row.record_type == "revisit" else row.page_id] == (page.html or "")
    again = written(pages.repartition(5))
    facts = [sorted((r.file.rsplit("/", 1)[1], r.n_records, r.n_bytes) for r in m.collect()) for m in (manifest, again)]
    assert facts[0] == facts[1] and len(facts[0]) > 3
    assert warc.read_archives(written(pages.limit(0))).count() == 0
