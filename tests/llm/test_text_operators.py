"""Operators that judge one text at a time, against plain Python versions."""

import re
from collections import Counter
from time import monotonic

import pytest

from logscope.llm import contamination, pii, quality_model, quality_rules

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def measure(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_ledger_matches_plain_measurements(odd_docs):
    rows = quality_rules.rule_ledger(odd_docs, "text").collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measure(r.text or "")


def test_different_words_of_a_very_long_text_are_no_repeats(spark):
    numbers = "transform(sequence(1, 4500000), i -> cast(i as string))"
    docs = spark.range(2).selectExpr("id as doc_id", f"concat(array_join({numbers}, ' '), if(id = 1, ' 7 8 9 10', '')) as text")
    found = {r.doc_id: (r.n_words, r.n_repeat_words) for r in quality_rules.rule_ledger(docs).collect()}
    assert found == {0: (4_500_000, 0), 1: (4_500_004, 8)}


def test_policies_and_ablations_read_the_ledger(odd_docs, no_docs):
    ledger = quality_rules.rule_ledger(odd_docs)
    effects = {r.rule: r for r in quality_rules.ablations(ledger, quality_rules.BASE).collect()}
    rows = ledger.collect()
    short = [r for r in rows if r.n_words < 50]
    assert effects["too_few_words"].failed == len(short)
    assert effects["too_few_words"].only == sum(2 * r.n_repeat_words <= r.n_words for r in short)
    assert quality_rules.keep_good(odd_docs).columns == odd_docs.columns
    assert quality_rules.rule_ledger(no_docs).count() == 0


#: Made up for the test: neighbouring, overlapping and failing identifiers.
PERSONAL = [
    "a@b.cd_x@e.fg 1.2.3.4.5.6.7.8 999.1.1.1", "é +1 (23) 456-7890. 4111 1111 1111 1111 4111111111111112",
    "1." * 3000 + "a" * 20_000 + "@" + "a." * 3000, "+" + "1" * 3000, None, "",
]


def test_identifiers_match_plain_patterns(spark):
    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        checks = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
                "card": 13 <= len(digits) <= 19 and sum(c - 9 * (c > 9) for c in checks) % 10 == 0,
                "phone": 9 <= len(digits) <= 15}[kind]
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    for row in pii.sanitise(docs).collect():
        text = PERSONAL[row.doc_id]
        for kind, pattern in PATTERNS.items():
            expected = [(m.start(), m.end()) for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
            assert [(s.start, s.end) for s in row[kind]] == expected
        assert (row.clean is None) == (text is None)


def test_terms_that_give_an_entity_away_are_removed(spark):
    # Made up for the test: one nickname appears only beside one address.
    others = ["plain words about the weather"] * 40
    telling = [f"filler{'abcdef'[i]} zorblax wrote from who@example.org in season {i}" for i in range(6)]
    docs = spark.createDataFrame(list(enumerate(others + telling)), "doc_id long, text string")
    rows = {r.doc_id: r for r in pii.sanitise(docs).collect()}
    assert all("zorblax" not in rows[i].clean and "[EMAIL]" in rows[i].clean for i in range(40, 46))
    assert all(rows[i].clean == others[0] for i in range(40))


@pytest.mark.parametrize("name", ["王明", "राहुल", "Bo", "zorb42"])
def test_names_of_any_script_and_length(spark, name):
    # Made up for the test: a name stands in every text with one address.
    letters = [f"season{i} note{'abcdef'[i]} {name} wrote from who@example.org" for i in range(6)]
    docs = spark.createDataFrame(list(enumerate([*letters, *["plain words wrote from the weather"] * 40])), "doc_id long, text string")
    clean = [r.clean for r in pii.sanitise(docs).collect() if r.doc_id < 6]
    assert len(clean) == 6 and not any(name in text for text in clean)


def test_many_identifiers_in_one_text(spark):
    def seconds(count):
        # Made up for the test: a text of short numbers and addresses.
        docs = spark.createDataFrame([(1, " ".join(f"{i} 10.0.{i % 256}.1" for i in range(count)))], "doc_id long, text string")
        start = monotonic()
        assert len(pii.sanitise(docs).first().ip) == count
        return monotonic() - start
    seconds(1000)
    assert seconds(12_000) < 3 * seconds(6_000) + 2


def test_terms_far_from_the_entity_are_removed(spark):
    # Made up for the test: a name opens each letter and the address closes it, in one fixed signature.
    def letter(name, sign, i):
        return f"{name} {' '.join(f'{w}{chr(97 + i)}' for w in ('spring', 'summer', 'autumn') * 20)} {sign}"
    sign = "with the very best regards and wishes from everybody here at the old harbour office near town who@example.org"
    others = ["plain words about the weather with the very best regards and wishes from everybody here at "
              "the old harbour office near town"] * 40
    letters = [letter("Zorblax", sign, i) for i in range(6)]
    chinese = [f"{'春夏秋冬东西'[i] * 90}。王小明，{'山水风云雨雪'[i] * 90}，王小明wang@example.org" for i in range(6)]
    copies = ["Quimby " + "same passage " * 20 + "copy@example.org"] * 6
    docs = spark.createDataFrame(list(enumerate(others + letters + chinese + copies)), "doc_id long, text string")
    clean = [r.clean for r in sorted(pii.sanitise(docs).collect(), key=lambda r: r.doc_id)]
    assert all("Zorblax" not in text and "harbour office" in text for text in clean[40:46])
    assert all("王小明" not in text and "[EMAIL]" in text for text in clean[46:52])
    assert clean[:40] == others and all("Quimby" in text for text in clean[52:])


def test_sanitised_documents_keep_their_columns(odd_docs, no_docs):
    clean = pii.sanitised_documents(odd_docs)
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count()
    assert pii.sanitised_documents(no_docs).count() == 0


def test_contamination_matches_a_plain_search(odd_docs, no_docs, benchmark):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    windows = {}
    for item in benchmark.collect():
        words = split(item.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item.item_id)
    found = contamination.find_contamination(odd_docs, benchmark, keep=("text",)).collect()
    assert len(found) == odd_docs.count()
    for row in found:
        words, hit, items = split(row.text), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= owners
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(str(i) for i in items if i))
    assert contamination.drop_contaminated(odd_docs, benchmark).columns == odd_docs.columns
    assert contamination.find_contamination(no_docs, benchmark).count() == 0
    assert contamination.find_contamination(odd_docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_quality_model_learns_from_long_texts_alone(spark):
    # Made up for the test: texts of 20,000 words from one of two vocabularies.
    word = "transform(sequence(1, 20000), i -> concat(if(id % 2 = 1, 'good', 'bad'), pmod(xxhash64(id, i), 3000)))"
    docs = spark.range(60).selectExpr("id as doc_id", f"array_join({word}, ' ') as text")
    model = quality_model.fit(docs.where("doc_id < 40"), docs.selectExpr("doc_id", "doc_id % 2 as quality"))
    assert min(len(model.good), len(model.bad)) > 50_000
    scores = quality_model.score(docs.where("doc_id >= 40"), model).collect()
    assert len(scores) == 20 and all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in scores)


def test_quality_model_separates_held_out_text(spark, odd_docs):
    # Made up for the test: prose against lists of symbols.
    good = [(i, f"the {i} cats sat on a warm mat and slept for {i * 7} hours before they went home", 1) for i in range(300)]
    bad = [(i, f"$$$ {i} ### buy now %%% {i * 3} *** click *** here &&& win", 0) for i in range(300, 600)]
    labelled = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality_model.fit(labelled, labelled.where("doc_id % 5 != 0"))
    held = quality_model.score(labelled.where("doc_id % 5 = 0"), model).join(labelled, "doc_id").collect()
    assert sum((r.score >= 0.5) == r.quality for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in quality_model.score(odd_docs, model).collect())
    unlabelled = quality_model.fit(labelled, labelled.limit(0))
    assert {r.score for r in quality_model.score(odd_docs, unlabelled).collect()} == {0.5}
