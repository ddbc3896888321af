"""Byte-level BPE encoding and decoding that encodes text shared by documents once.

Each text is cut into chunks where a rolling hash of its last bytes hits a fixed value, so
that equal passages give equal chunks wherever they stand. The cuts are moved to the nearest
places where the tokenizer always splits (a blank after a visible character), and the stretch
between two such places around a cut is a piece of its own. So pieces are encoded apart, and
their tokens are those of the whole text. A piece's encoding is kept and used again by the
documents that follow in the same task.

The result equals that of the `tokenizers` library for the same file, without truncation
and padding and with no special tokens added; strings of special tokens in a text become
those tokens. A null text is encoded like an empty one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from footfall.llm.text_batches import Texts, extended_schema, text_slices, with_column

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 2048
KEPT_BYTES = 32 << 20
LONG_PIECE = 1 << 16


#: A new token always begins where a blank follows a visible ASCII character.
SURE_BREAK, BLANK = np.zeros(256, bool), np.zeros(256, bool)
SURE_BREAK[0x21:0x7F] = BLANK[[0x0A, 0x20]] = True


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encodes and decodes by the vocabulary of a `tokenizers` file, given as its text."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        order = [vocab[m] for m in merged]
        if spec.get("normalizer") or spec["pre_tokenizer"]["type"] != "ByteLevel" or order != sorted(order):
            raise ValueError("not a byte-level BPE file whose ids follow its merges")
        ranks = {bytes(letters[c] for c in piece): i for piece, i in vocab.items() if piece.encode() not in self.special}
        self.bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks,
                                     special_tokens={k.decode(): v for k, v in self.special.items()})
        tokens = {i: t for t, i in [*ranks.items(), *self.special.items()]}
        tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.slow = tokenizers.Tokenizer.from_str(text)
        self.slow.no_truncation()
        self.slow.no_padding()
        self.kept: dict[bytes, bytes] = {}
        self.size = 0

    def piece(self, text: bytes) -> bytes:
        """The ids of a stretch of text as little-endian 32-bit numbers."""
        ids = self.kept.get(text)
        if ids is None:
            if len(text) > LONG_PIECE:  # no blank in all that text, or nothing else: too deep for the fast encoder
                ids = np.array(self.slow.encode(text.decode(), add_special_tokens=False).ids, "<u4")
            elif any(s in text for s in self.special):
                ids = self.bpe.encode_to_numpy(text.decode(), allowed_special="all")
            else:
                ids = self.bpe.encode_to_numpy(text.decode(), disallowed_special=())
            ids = ids.astype("<u4", copy=False).tobytes()
            self.size += len(text) + len(ids) + 150
            if self.size > KEPT_BYTES:
                self.kept.clear()
                self.size = len(text) + len(ids) + 150
            self.kept[text] = ids
        return ids

    def encode(self, texts: Texts) -> list[bytes]:
        data, cuts = texts.data.tobytes(), piece_bounds(texts)
        first = np.searchsorted(cuts, texts.offsets).tolist()
        cuts, piece = cuts.tolist(), self.piece
        return [b"".join([piece(data[cuts[k]:cuts[k + 1]]) for k in range(a, b)]) for a, b in zip(first, first[1:])]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The text of each run of ids; bytes that are no UTF-8 become U+FFFD."""
        length = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(length)])
        data = self.bytes[np.repeat(self.begins[ids] - ends[:-1], length) + np.arange(ends[-1])]
        bounds = ends[offsets]
        inner = bounds[bounds < len(data)]
        whole = data.tobytes()
        try:
            if ((data[inner] & 0xC0) == 0x80).any():
                raise ValueError("a text ends within a character")
            whole.decode()
        except ValueError:
            return pa.array([whole[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])], pa.large_string())
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(whole))


def piece_bounds(texts: Texts, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Where the pieces to encode begin and end: chunks, and the stretches around their joins."""
    data, n = texts.data, len(texts.data)
    if n < 16:
        return np.unique(texts.offsets)
    window = np.ndarray(n - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    hit = (window * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40) < np.uint64(2**24 // chunk_bytes)
    joins = np.flatnonzero(hit) + 8
    sure = np.zeros(n + 1, bool)
    sure[1:-1] = SURE_BREAK[data[:-1]] & BLANK[data[1:]]
    sure[texts.offsets] = True
    sure = np.flatnonzero(sure)
    at = np.searchsorted(sure, joins)
    return np.unique(np.concatenate([texts.offsets, sure[np.minimum(at, len(sure) - 1)], sure[np.maximum(at - 1, 0)]]))


_codecs: dict[int, Codec] = {}


def codec_source(spark: SparkSession, tokenizer: str | None) -> Callable[[], Codec]:
    """What tasks call for a codec; the file (a few MB) is read here and sent to them."""
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())

    def codec() -> Codec:
        text = spec.value
        key = hash(text)
        if key not in _codecs:
            _codecs[key] = Codec(text)
        return _codecs[key]

    return codec


def id_lists(encoded: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def encode_batches(batches: Iterator[pa.RecordBatch], codec: Codec, text_col: str, ids_col: str) -> Iterator[pa.RecordBatch]:
    for texts in text_slices(batches, text_col):
        yield with_column(texts.rows, ids_col, id_lists(codec.encode(texts)))


def decode_batches(batches: Iterator[pa.RecordBatch], codec: Codec, ids_col: str, out_col: str) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        lists = rows.column(ids_col)
        offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0))])
        texts = codec.decode(np.asarray(lists.flatten()), offsets)
        if lists.null_count:
            texts = pc.if_else(lists.is_valid(), texts, None)
        yield with_column(rows, out_col, texts.cast(pa.string()))


def encode_texts(docs: DataFrame, tokenizer: str | None = None, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """`docs` with the token ids of each whole text."""
    codec = codec_source(docs.sparkSession, tokenizer)
    return docs.mapInArrow(lambda b: encode_batches(b, codec(), text_col, ids_col),
                           extended_schema(docs, **{ids_col: "array<int>"}))


def decode_ids(df: DataFrame, tokenizer: str | None = None, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """`df` with the text that each list of ids stands for; null stays null."""
    codec = codec_source(df.sparkSession, tokenizer)
    return df.mapInArrow(lambda b: decode_batches(b, codec(), ids_col, out_col), extended_schema(df, **{out_col: "string"}))


def round_trip(docs: DataFrame, tokenizer: str | None = None, text_col: str = "text") -> DataFrame:
    """`docs` with `ids` of each text and `decoded`, the text made from those ids, in one pass over the rows."""
    codec = codec_source(docs.sparkSession, tokenizer)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from decode_batches(encode_batches(batches, codec(), text_col, "ids"), codec(), "ids", "decoded")

    return docs.mapInArrow(both, extended_schema(docs, ids="array<int>", decoded="string"))
