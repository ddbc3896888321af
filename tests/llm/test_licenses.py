import re

import pytest

from footfall.llm import license_texts as L
from footfall.llm.licenses import PHRASES, TEMPLATES, compiled, find_licenses
from footfall.llm.queries import license_statements


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def expected(text):
    w = words(text)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(w))
              if w[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(w), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_in_all_documents(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    rows = license_statements(spark, f"{data_dir}/sf0.01").collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: expected(t) for i, t in texts.items()}
    assert all(set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1 for r in rows)


def labels_of(spark, rows, schema="doc_id long, text string"):
    found = find_licenses(spark.createDataFrame(rows, schema), PHRASES | TEMPLATES).collect()
    return {r.doc_id: (r.n_words, [(m.label, m.first, m.last) for m in r.licenses if m.template in TEMPLATES]) for r in found}


def test_optional_and_replaceable_parts(spark):
    got = labels_of(spark, [
        (1, "It is released UNDER the terms of the MIT-License."), (2, "under the old MIT license"),
        (3, "the GNU General Public License as published by the foundation, version 3, or later"),
        (4, "GNU General Public License one two three four five six seven eight nine version 3"),
        (5, "CC-BY-NC-SA 4.0"), (6, None), (7, ""), (8, "word " * 100_000 + "Apache License, Version 2.0 " * 3), (9, "license"),
    ])
    assert got[1] == (10, [("mit", 2, 9)])
    assert got[2] == (5, []) and got[4][1] == [] and got[9] == (1, [])
    assert got[3][1] == [("gpl-3", 0, 11)]
    assert ("cc-by-nc-sa", 0, 5) in got[5][1]
    assert got[6] == got[7] == (0, [])
    assert got[8] == (100_015, [("apache-2", 100_000 + 5 * i, 100_004 + 5 * i) for i in range(3)])


def test_automata_accept_what_a_pattern_accepts():
    from footfall.llm.text_batches import word_hashes

    automaton = compiled("a [b [c]] <2> d", "x")
    pattern = re.compile(r"a(b(c)?)?.{0,2}d")
    for n in range(5 ** 5):
        text = "".join("abcde"[n // 5 ** k % 5] for k in range(5))
        ends = [e for e in range(1, 6) if pattern.fullmatch(text[:e])]
        assert automaton.longest(word_hashes(list(text)).tolist(), 0, 5) == max(ends, default=-1)


def test_empty_table_and_clashing_columns(spark):
    assert labels_of(spark, []) == {}
    assert labels_of(spark, [(1, "a b", "x")], "doc_id long, text string, licenses string") == {1: (2, [])}


def whole_text(template):
    """A licence as its template has it: first alternatives, optional words kept, a made-up name for each gap."""
    return re.sub(r"<\d+>", "Example Authors", re.sub(r"\|[^\s,.;:()]+", "", template)).replace("[", "").replace("]", "")


def whole_labels(spark, texts):
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), L.WHOLE_TEXTS)
    return [[m.label for m in r.licenses] for r in found.orderBy("doc_id").collect()]


def test_whole_licences_are_told_apart(spark):
    texts = [f"Copyright 2020\n{whole_text(t)}\nEnd" for t in L.WHOLE_TEXTS]
    assert whole_labels(spark, texts) == [[label] for label in L.WHOLE_TEXTS.values()]
    assert sorted(whole_labels(spark, ["\n".join(texts)])[0]) == sorted(L.WHOLE_TEXTS.values())


def test_any_changed_missing_or_added_term_is_refused(spark):
    for template, label in L.WHOLE_TEXTS.items():
        words = whole_text(template.replace("[", " ").replace("]", " ")).split()
        fixed = [i for i, w in enumerate(words) if w.isalpha() and len(w) > 6 and w not in ("Example", "Authors", "including")]
        some = fixed[::max(1, len(fixed) // 10)]
        changed = [" ".join(words[:i] + new + words[i + 1:]) for i in some for new in ([], ["research"])]
        assert whole_labels(spark, changed) == [[]] * len(changed), label


@pytest.mark.parametrize("licence, before, term", [
    (L.MIT, "THE SOFTWARE IS PROVIDED", "The Software shall be used for Good, not Evil."),
    (L.BSD_CONDITIONS + L.BSD_DISCLAIMER, "are permitted provided", "for research purposes only"),
])
def test_restricted_licence_is_not_the_free_one(spark, licence, before, term):
    text = whole_text(licence)
    assert before in text
    assert whole_labels(spark, [text, text.replace(before, f"{term} {before}")])[1] == []
