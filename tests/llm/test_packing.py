import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from footfall.llm.packing import pack_documents


@pytest.fixture(scope="module")
def library(bpe_path):
    return Tokenizer.from_file(bpe_path)


def check(rows, texts, library, length):
    """Every id in one piece, sequences gapless and not too long; returns the share of padding."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        docs[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert docs.keys() == texts.keys()
    for doc, pieces in docs.items():
        pieces.sort()
        ids = np.frombuffer(b"".join(p[1] for p in pieces), "<u4").tolist()
        assert ids == [*library.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        assert [p[0] for p in pieces] == np.cumsum([0, *(len(p[1]) // 4 for p in pieces)])[:-1].tolist()
        assert {p[2] for p in pieces} == {len(ids)}
    used = 0
    for pieces in sequences.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        assert 0 < at <= length
        used += at
    return 1 - used / (length * len(sequences))


@pytest.mark.parametrize("windows", [1, 4, 64])
def test_every_id_is_packed_once(spark, bpe_path, library, windows):
    r = random.Random(windows)
    texts = {i: "word " * r.choice([0, 1, 7, 15, 16, 17, 31, 100, 1000]) for i in range(300)}
    texts |= {300: None, 301: "a", 302: "a", -5: " long" * 5000}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = pack_documents(df, bpe_path, length=16, open_windows=windows).collect()
    check(rows, texts, library, 16)


def test_little_padding_on_documents(spark, bpe_path, library, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = pack_documents(docs, bpe_path).collect()
    assert check(rows, texts, library, 1024) < 0.01


def test_empty_table_and_other_names(spark, bpe_path):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), bpe_path).collect() == []
    df = spark.createDataFrame([("a", "Hi", 1), ("b", "Hi", 2)], "name string, body string, start int")
    rows = pack_documents(df, bpe_path, id_col="name", text_col="body", with_ids=False).collect()
    assert sorted((r.doc_id, r.start, r.length, r.ids) for r in rows) == [("a", 0, 2, None), ("b", 0, 2, None)]
