import hashlib
import random

import pytest
from tokenizers import Tokenizer

from footfall.llm.bpe import decode_ids, encode_texts, round_trip
from footfall.llm.queries import token_round_trip


@pytest.fixture(scope="module")
def library(bpe_path):
    return Tokenizer.from_file(bpe_path)


def made_up_texts():
    r = random.Random(4)
    parts = ["a", "Bc", " ", "  ", "\n", "\t", "é", "ß", "'s", "'", "1", "٣", " ", " ", "日本", "!!", "\U0001f642",
             "<|endoftext|>", "<|endoftext", "common words of many texts, "]
    texts = ["".join(r.choices(parts, k=r.randint(0, 80))) for _ in range(300)]
    return [*texts, None, "", " ", " " * 300_000 + "a", "x" * 100_000, "shared passage " * 3000, "shared passage " * 2999]


def test_ids_and_texts_equal_the_library(spark, bpe_path, library):
    texts = made_up_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = round_trip(df, bpe_path).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_ids_that_make_no_character(spark, bpe_path, library):
    lists = [[198, 244], None, [], [220, 127], [50256, 0]]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "n int, ids array<int>")
    got = [r.decoded for r in decode_ids(df, bpe_path).orderBy("n").collect()]
    assert got == [None if x is None else library.decode(x, skip_special_tokens=False) for x in lists]


def test_empty_table_and_clashing_columns(spark, bpe_path):
    assert encode_texts(spark.createDataFrame([], "text string"), bpe_path).collect() == []
    row = encode_texts(spark.createDataFrame([("old", "Hi", 3)], "ids string, text string, decoded int"), bpe_path).first()
    assert row.ids == [17250] and row.decoded == 3


def test_digests_of_all_documents(spark, data_dir, library):
    got = {r.doc_id: tuple(r)[1:] for r in token_round_trip(spark, f"{data_dir}/sf0.001").collect()}
    for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        digest = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), r.text or "")]
        assert got[r.doc_id] == (len(ids), *digest)
