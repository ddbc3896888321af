"""SentencePiece encoding and decoding of BPE models by a table of each prefix's last piece.

BPE joins neighbours by score, the leftmost first among equals. So the pieces of a text's prefix
are those of a shorter prefix and one more, and only one piece can be the last. An automaton
lists the pieces that end at each character; the one that may follow the last piece of the prefix
before it goes into the table. Whether two pieces may stand side by side is found once, by joining
the characters of both. From the end of the text the table gives all pieces, backwards. The time
is linear in the text, whatever it holds.

Where no piece holds a blank behind another character, words are encoded apart and kept for the
next texts of the task. Characters that are in no piece become one piece per byte. The result
equals that of the `sentencepiece` library without begin or end ids and without sampling, for
models that change nothing but blanks; others are refused. A null text is encoded like an empty one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from footfall.llm.bpe import id_lists
from footfall.llm.text_batches import extended_schema, text_slices, with_column

MARK = "▁"  # how models write a blank
PROBE = "Some  text, with 12 numbers;\nwörter und 日本\U0001f642 \t" + MARK + "x" + " " * 21
KEPT_BYTES = 64 << 20
KEPT_PAIRS = 1 << 20
LONG_WORD = 256
NEVER = float("-inf")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Words(dict):
    """The ids of words (little-endian 32-bit numbers), found when first asked for."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        super().__init__()
        self.find, self.size = find, 0

    def __missing__(self, word: str) -> bytes:
        ids = self.find(word)
        if len(word) <= LONG_WORD:
            self.size += len(word) + len(ids) + 150
            if self.size > KEPT_BYTES:
                self.clear()
                self.size = len(word) + len(ids) + 150
            self[word] = ids
        return ids


class Piece(dict):
    """A piece, and by id whether others may follow it, found when first asked for.

    Joining the characters of the piece alone goes through some steps. `ends` has each step's
    score and the part that then ends the piece, `begins` the part that then begins it.
    """

    def __init__(self, name: str, code: bytes, vocabulary: Pieces) -> None:
        super().__init__()
        self.name, self.code, self.vocabulary, self.ends = name, code, vocabulary, None

    def join(self) -> None:
        scores, parts = self.vocabulary.scores, list(self.name)
        self.ends, self.begins = [(NEVER, parts[-1:])], [(NEVER, parts[:1])]
        while len(parts) > 1:
            found = [scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(found)
            if best == NEVER:
                break
            i = found.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.ends.append((best, parts[-1:]))
            self.begins.append((best, parts[:1]))
        self.whole = len(parts) < 2

    def __missing__(self, other: int) -> bool:
        right = self.vocabulary.pieces[other]
        for piece in (self, right):
            if piece.ends is None:
                piece.join()
        self.vocabulary.note_pair()
        self[other] = right.whole and not self.meets(right)
        return self[other]

    def meets(self, right: Piece) -> bool:
        """Whether joining the characters of both pieces joins parts of one with parts of the other."""
        left, right, i, j = self.ends, right.begins, 0, 0
        scores = self.vocabulary.scores
        while True:
            across = scores.get("".join(left[i][1] + right[j][1]), NEVER) if left[i][1] else NEVER
            next_left = left[i + 1][0] if i + 1 < len(left) else NEVER
            next_right = right[j + 1][0] if j + 1 < len(right) else NEVER
            if across > next_left and across >= next_right:
                return True
            if next_left == next_right == NEVER:
                return False
            if next_left >= next_right:
                i += 1
            else:
                j += 1


class Pieces:
    """Encodes and decodes by a serialized model."""

    def __init__(self, model: bytes) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        is_byte = [library.is_byte(i) for i in range(len(names))]
        control = [library.is_control(i) for i in range(len(names))]
        plain = [not (is_byte[i] or control[i] or library.is_unknown(i) or library.is_unused(i)) for i in range(len(names))]
        self.ids = {name.replace(MARK, " "): i for i, name in enumerate(names) if plain[i]}
        self.scores = {name: library.get_score(i) for name, i in self.ids.items()}
        self.byte_codes = [library.piece_to_id(f"<0x{b:02X}>").to_bytes(4, "little") for b in range(256)]
        self.pieces = {i: Piece(name, i.to_bytes(4, "little"), self) for name, i in self.ids.items()}
        self.none, self.n_pairs = Piece("", b"", self), 0
        self.automaton = ahocorasick.Automaton()
        for i, piece in self.pieces.items():
            self.automaton.add_word(piece.name, (len(piece.name), i, piece))
        self.automaton.make_automaton()
        split = not any(re.search("[^ ] ", name) for name in self.ids)
        self.word = re.compile(" +[^ ]*" if split else "(?s:.+)")
        self.words = Words(self.find)

        texts = [bytes([int(name[3:5], 16)]) if is_byte[i] else b"" if control[i] else name.replace(MARK, " ").encode()
                 for i, name in enumerate(names)]
        texts[library.unk_id()] = library.decode([library.unk_id()]).encode()
        self.texts, self.silent, self.plain = texts, np.array(control), np.array(plain)
        self.from_byte, self.lengths = np.array(is_byte), np.array([len(t) for t in texts])
        self.bytes, self.begins = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(self.lengths) - self.lengths
        if np.frombuffer(self.encode(PROBE), "<u4").tolist() != library.encode(PROBE):
            raise ValueError("not a BPE model that changes nothing but blanks")

    def note_pair(self) -> None:
        """Count the pairs looked at, and forget all when there are too many."""
        self.n_pairs += 1
        if self.n_pairs > KEPT_PAIRS:
            self.n_pairs = 1
            for piece in (self.none, *self.pieces.values()):
                piece.clear()

    def find(self, word: str) -> bytes:
        """The ids of a text in which blanks are already marked."""
        none = self.none
        last = [none] * (len(word) + 1)  # the last piece of each prefix; none: it ends with a character of no piece
        for at, (size, i, piece) in self.automaton.iter(word):
            if last[at + 1] is none and last[at + 1 - size][i]:
                last[at + 1] = piece
        ids, end = [], len(word)
        while end:
            piece = last[end]
            if piece is none:
                end -= 1
                ids.extend([self.byte_codes[b] for b in reversed(word[end].encode())])
            else:
                end -= len(piece.name)
                ids.append(piece.code)
        return b"".join(reversed(ids))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian 32-bit numbers."""
        if not text:
            return b""
        words = self.words
        return b"".join([words[w] for w in self.word.findall(" " + text.replace(MARK, " "))])

    def decode_one(self, ids: list[int]) -> str:
        """A text by its pieces: runs of byte pieces are read as UTF-8, where each wrong byte becomes U+FFFD."""
        out, run, begun = [], b"", False
        for i in [*ids, None]:
            if i is not None and self.from_byte[i]:
                run += self.texts[i]
                continue
            while run:
                size = next((n for n in (1, 2, 3, 4) if is_character(run[:n])), 0)
                out.append(run[:size].decode() if size else "�")
                run, begun = run[size or 1:], True
            if i is not None and not self.silent[i]:
                text = self.texts[i].decode()
                out.append(text[1:] if not begun and text.startswith(" ") and self.plain[i] else text)
                begun = True
        return "".join(out)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The text of each run of ids. The blank before a text's first word is not part of it."""
        length = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(length)])
        data = self.bytes[np.repeat(self.begins[ids] - ends[:-1], length) + np.arange(ends[-1])]
        bounds = ends[offsets]
        some = bounds[:-1] < bounds[1:]
        first = bounds[:-1][some]
        try:
            if self.silent[ids].any() or not self.plain[ids[offsets[:-1][some]]].all() or (data[first] != 0x20).any():
                raise ValueError("not as encoded")
            data.tobytes().decode()
        except ValueError:
            return pa.array([self.decode_one(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:])], pa.large_string())
        own = np.concatenate([[0], np.cumsum(np.diff(bounds) - some)])
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(own.astype(np.int64)),
                                                pa.py_buffer(np.delete(data, first).tobytes()))


def is_character(data: bytes) -> bool:
    try:
        return len(data.decode()) == 1
    except UnicodeDecodeError:
        return False


_models: dict[int, Pieces] = {}


def pieces_of(model: bytes) -> Pieces:
    """The pieces of a model, built once for all tasks of a worker process."""
    key = hash(model)
    if key not in _models:
        _models[key] = Pieces(model)
    return _models[key]


def pieces_source(spark: SparkSession, model: str | None) -> Callable[[], Pieces]:
    """What tasks call for the pieces; the model file (under a few MB) is read here and sent to them."""
    with open(model or default_model(), "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())
    return lambda: pieces_of(shared.value)


def encode_batches(batches: Iterator[pa.RecordBatch], pieces: Pieces, text_col: str, ids_col: str) -> Iterator[pa.RecordBatch]:
    for texts in text_slices(batches, text_col):
        data, bounds = texts.data.tobytes(), texts.offsets.tolist()
        encoded = [pieces.encode(data[a:b].decode()) for a, b in zip(bounds, bounds[1:])]
        yield with_column(texts.rows, ids_col, id_lists(encoded))


def decode_batches(batches: Iterator[pa.RecordBatch], pieces: Pieces, ids_col: str, out_col: str) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        lists = rows.column(ids_col)
        offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0))])
        texts = pieces.decode(np.asarray(lists.flatten()), offsets)
        if lists.null_count:
            texts = pc.if_else(lists.is_valid(), texts, None)
        yield with_column(rows, out_col, texts.cast(pa.string()))


def encode_pieces(docs: DataFrame, model: str | None = None, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """`docs` with the piece ids of each whole text."""
    pieces = pieces_source(docs.sparkSession, model)
    return docs.mapInArrow(lambda b: encode_batches(b, pieces(), text_col, ids_col),
                           extended_schema(docs, **{ids_col: "array<int>"}))


def decode_pieces(df: DataFrame, model: str | None = None, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """`df` with the text that each list of ids stands for; null stays null."""
    pieces = pieces_source(df.sparkSession, model)
    return df.mapInArrow(lambda b: decode_batches(b, pieces(), ids_col, out_col), extended_schema(df, **{out_col: "string"}))


def round_trip(docs: DataFrame, model: str | None = None, text_col: str = "text") -> DataFrame:
    """`docs` with `ids` of each text and `decoded`, the text made from those ids, in one pass over the rows."""
    pieces = pieces_source(docs.sparkSession, model)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from decode_batches(encode_batches(batches, pieces(), text_col, "ids"), pieces(), "ids", "decoded")

    return docs.mapInArrow(both, extended_schema(docs, ids="array<int>", decoded="string"))
