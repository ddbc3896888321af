"""All credentials here are made up for the tests."""
import hashlib
import itertools
import re

import numpy as np
import pytest

from footfall.llm.queries import secret_spans
from footfall.llm.secrets import BEGIN, INSIDE, OUT, Field, find_secrets, fit_field, mask_secrets


def by_patterns(text):
    """The spans of the fixed patterns, each read off with a plain scan."""
    out = []
    rules = [(0, r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
             (1, r"AKIA[A-Z0-9]+", 0, 16), (2, r"[0-9a-f]+", 0, 32)]
    for kind, rule, group, least in rules:
        at = 0
        while m := re.compile(rule).search(text, at):
            at = m.end()
            if len(m.group(group)) >= least:
                out.append((m.start(), kind, m.end()))
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(out)]


def test_all_documents(spark, data_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    for r in secret_spans(spark, f"{data_dir}/sf0.01").collect():
        want = by_patterns(texts[r.doc_id])
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == x for x, *_ in want) for k in ("assign", "access", "hex"))
        spans = [":".join(map(str, s)) for s in want]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("tagged")] == spans


@pytest.fixture(scope="module")
def field(spark, data_dir):
    return fit_field(spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet"))


def spans_of(spark, texts, field, schema="doc_id long, text string"):
    rows = find_secrets(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], schema), field).collect()
    return [[tuple(s) for s in r.secrets] for r in sorted(rows, key=lambda r: r.doc_id)]


def test_odd_texts(spark, field):
    texts = [None, "", "é" * 50 + " Password : 'abcdefgh' ", "token=abc token=secret:12345678", "ſecret=abcdefgh1",
             "toKen=abcdefgh1", "a" * 32, "f" * 31 + " AKIA" + "B" * 11, "word " * 100_000 + "api_key=\"A1b2C3d4E5\"",
             "AKIA" + "B" * 12 + " secret = " + "0123456789abcdef" * 2, "passwd=x\npasswd=longenough"]
    for text, spans in zip(texts, spans_of(spark, texts, field), strict=True):
        assert [s for s in spans if s[0] != "tagged"] == by_patterns(text or "")
    assert spans_of(spark, [], field) == []


def test_neighbouring_texts_hide_no_keys(spark):
    keys = [hashlib.md5(str(i).encode()).hexdigest() for i in range(50)]
    texts = [*keys, "", "a secre", "token=abcdefgh", "pass", "AKIA" + "B" * 12, "x" * 9, "", "f" * 32]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(docs, Field()).collect()}
    assert got == {i: by_patterns(t) for i, t in enumerate(texts)}
    assert {r.text for r in mask_secrets(docs.filter("doc_id < 50"), Field(), "*").collect()} == {"*"}


def test_tags_values_under_other_names_and_no_plain_text(spark, field):
    hidden = 'pwd = "e3b3ed3cc8548923d6a1" and on it goes, in plain words.'
    plain = ["Call +1 (743) 555-3824 or 4041894974608795, write to some.one.42@mail8.example.com",
             "from 227.5.221.1 in 1999/12/31, licensed under version 2.0 for everybody", "x" * 90_000]
    found, *others = spans_of(spark, [hidden, *plain], field)
    assert found == [("tagged", hidden.index("e3b3"), hidden.index('" and'))]
    assert others == [[], [], []]


def test_tags_values_without_digits(spark, field):
    values = ["kXbTqRwZ", "correct-horse-battery-staple", "correct horse battery staple", "QmZrTbWkPsLd", "qzkvjwpthgmbnrax"]
    texts = [f'{name} {sign} "{value}" and on it goes, in plain words.'
             for name in ("pwd", "auth", "private_key") for sign in "=:" for value in values]
    plain = ["The key: understanding what the authors wrote", "node.appendChild(documentFragment) calls getElementById",
             "Donaudampfschifffahrtsgesellschaft and uncopyrightable words"]
    found = spans_of(spark, [*texts, *plain], field)
    assert found == [[("tagged", t.index('"') + 1, t.rindex('"'))] for t in texts] + [[]] * len(plain)


def test_masking(spark, field):
    texts = ["token = \"0123456789abcdef0123456789abcdef01234567\" stays", None, "", "AKIA" + "B" * 16 + ", é",
             'pwd = "e3b3ed3cc8548923d6a1" too', "plain"]
    rows = mask_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), field, "*").collect()
    assert [r.text for r in sorted(rows)] == ['token = "*" stays', None, "", "*, é", 'pwd = "*" too', "plain"]


def test_viterbi_and_slopes_against_all_paths():
    r = np.random.default_rng(7)
    own = Field()
    own.state, own.step = r.normal(size=own.state.shape), r.normal(size=(3, 3))
    features = r.integers(0, 4096, (4, 5)).tolist()
    scores = own.scores(features)

    def worth(path):
        if any((a, b) == (OUT, INSIDE) for a, b in zip((OUT, *path), path)):
            return -1e9
        steps = zip((OUT, *path), (*path, OUT))
        return sum(scores[i, t] for i, t in enumerate(path)) + sum(own.step[a, b] for a, b in steps)

    paths = list(itertools.product((OUT, BEGIN, INSIDE), repeat=4))
    assert tuple(own.decode(features)) == max(paths, key=worth)
    weight = np.exp([worth(p) for p in paths])
    expected = sum(w * np.eye(3)[list(p)] for w, p in zip(weight / weight.sum(), paths))
    tags = np.array([[BEGIN, INSIDE, OUT, OUT]])
    slope, moved = own._slope(scores[None], tags)
    assert np.allclose(np.eye(3)[tags[0]] - slope[0], expected) and abs(moved.sum()) < 1e-9
