import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from footfall.llm.pieces import Pieces, decode_pieces, default_model, encode_pieces, round_trip
from footfall.llm.queries import piece_round_trip


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model())


def made_up_texts(library):
    r = random.Random(4)
    parts = ["a", "Bc", " ", "  ", "\n", "\t", "é", "'s", "1", "٣", "日本", "!!", "\U0001f642", "▁", "\0", "</s>", "<0x41>"]
    parts += [library.id_to_piece(r.randrange(259, 32000)) for _ in range(200)]
    texts = ["".join(r.choices(parts, k=r.randint(0, 40))) for _ in range(2000)]
    return [*texts, None, "", " ", " " * 30_000 + "a", "x" * 100_000, "日本" * 50_000, "words and words " * 20_000]


def test_ids_and_texts_equal_the_library(spark, library):
    texts = made_up_texts(library)
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    rows = round_trip(df).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == library.encode(text or "")
        assert row.decoded == library.decode(row.ids)


def test_any_ids_decode_like_the_library(spark, library):
    r = random.Random(5)
    ids = [*range(40), 195, 196, 230, 255, 259, library.piece_to_id("▁"), library.piece_to_id("▁the"), library.piece_to_id("é")]
    lists = [None, [], *(r.choices(ids, k=r.randint(1, 6)) for _ in range(3000))]
    df = spark.createDataFrame(list(enumerate(lists)), "n int, ids array<int>")
    got = [r.decoded for r in decode_pieces(df).orderBy("n").collect()]
    assert got == [None if x is None else library.decode(x) if x else "" for x in lists]


def test_only_one_piece_can_follow(library):
    with open(default_model(), "rb") as f:
        pieces = Pieces(f.read())
    for word in (" unbelievable", " internationalization", "   ", " aaaa"):
        last = [pieces.none]
        for end in range(1, len(word) + 1):
            ending = [p for i, p in pieces.pieces.items() if word.endswith(p.name, 0, end) and last[end - len(p.name)][i]]
            assert len(ending) == 1
            last.append(ending[0])
        assert last[-1].name.replace(" ", "▁") == library.encode(word[1:], out_type=str)[-1]


def test_no_rows(spark):
    assert encode_pieces(spark.createDataFrame([], "text string")).collect() == []


def test_digests_of_all_documents(spark, data_dir, library):
    got = {r.doc_id: tuple(r)[1:] for r in piece_round_trip(spark, f"{data_dir}/sf0.001").collect()}
    for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect():
        ids = library.encode(r.text or "")
        digest = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))]
        assert got[r.doc_id] == (len(ids), *digest)
