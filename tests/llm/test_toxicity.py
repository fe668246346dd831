"""Toxicity scores on made-up texts, including misspellings that the training texts lack."""

import random

from logscope.llm import toxicity
from logscope.llm.queries import toxicity_scores


def made_up(count, seed):
    """Texts of harmless words; a fifth hold one made-up insult, spelt in ever new ways."""
    draw = random.Random(seed)
    plain = "the old river runs past green hills and quiet towns while people walk home after work".split()
    for i in range(count):
        words = draw.choices(plain, k=draw.choice([5, 30, 800]))
        if i % 5 == 0:
            insult = draw.choice(["grobnok", "flimwort", "zudderhead"])
            at = draw.randrange(1, len(insult))
            words.insert(draw.randrange(len(words)), insult[:at] + draw.choice("xyq1-") + insult[at:])
        yield seed * count + i, " ".join(words), int(i % 5 == 0)


def test_new_misspellings_in_short_and_long_texts(spark):
    schema = "doc_id long, text string, toxic int"
    known = spark.createDataFrame(list(made_up(600, 1)), schema)
    new = spark.createDataFrame(list(made_up(300, 2)), schema)
    scores = toxicity.score(new, toxicity.fit(known, known)).join(new, "doc_id").collect()
    assert sum((r.score >= 0.5) == r.toxic for r in scores) >= 0.97 * len(scores)
    assert sum(r.score >= 0.5 for r in scores if r.toxic) >= 0.9 * sum(r.toxic for r in scores)


def test_odd_rows_and_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (6, 0), (7, 0), (8, None), (3, 0), (None, 1), (99, 1)], "doc_id long, toxic int")
    model = toxicity.fit(odd_docs, labels)
    scores = toxicity.score(odd_docs, model).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert len({r.score for r in scores if r.doc_id in (3, 4, 5)}) == 1  # null, empty and blank texts
    assert toxicity.score(no_docs, model).count() == 0
    for none in (labels.limit(0), labels.where("doc_id = 99")):
        assert {r.score for r in toxicity.score(odd_docs, toxicity.fit(odd_docs, none)).collect()} == {0.5}


def test_text_limit_keeps_whole_texts(spark):
    docs = spark.createDataFrame([(i, f"word{i} " * 1000, i % 2) for i in range(8)], "doc_id long, text string, toxic int")
    limited = toxicity.fit(docs, docs, toxicity.TrainingLimits(documents=8, text_bytes=1))
    assert limited.parts.any()


def test_held_out_documents_of_a_folder(spark, tmp_path):
    rows = list(made_up(500, 1))
    spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([r[::2] for r in rows], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    toxic = {r[0]: r[2] for r in rows}
    found = toxicity_scores(spark, str(tmp_path)).collect()
    held = [r for r in found if r.held_out]
    assert len(found) == 500 and 50 < len(held) < 150
    assert all(r.predicted == (r.score >= 0.5) for r in found)
    assert sum(r.predicted == toxic[r.doc_id] for r in held) >= 0.95 * len(held)
