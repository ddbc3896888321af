"""Pack tokenized documents into training sequences of a fixed length with little padding.

Each task keeps a fixed number of open windows. A document's ids, with a separator behind
them, fill whole sequences first; what is left over goes where it fits best. If it fits
nowhere, the fullest window is closed and padded, and a new one is opened. At the end the
windows still open are merged across tasks: their pieces are laid end to end, in groups of
bounded size, and cut at sequence bounds, so that only one sequence of a group is padded.

Every id lies in exactly one piece. A null text is packed like an empty one, as its
separator alone. Sequence ids are unique but not consecutive.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.bpe import codec_source
from footfall.llm.text_batches import text_slices
from footfall.sources.staging import run_folder

OPEN_WINDOWS = 256
MERGED_WINDOWS = 4096
ROWS_OUT = 4096
PIECE_COLUMNS = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass
class Window:
    """An open sequence: the ids in it so far and its pieces (doc, start, ids, doc_tokens)."""

    used: int = 0
    pieces: list[tuple] = field(default_factory=list)


def piece_row(piece: tuple, sequence: int, offset: int, with_ids: bool) -> tuple:
    doc, start, ids, total = piece
    return doc, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset, ids if with_ids else None


def closed(pieces: list[tuple], sequence: int, with_ids: bool) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        yield piece_row(piece, sequence, offset, with_ids)
        offset += len(piece[2]) // 4


class Packer:
    """The open windows of one task, ordered by free room, and the rows of the closed ones."""

    def __init__(self, length: int, windows: int, first_sequence: int, with_ids: bool) -> None:
        self.length, self.windows, self.sequence, self.with_ids = length, windows, first_sequence, with_ids
        self.room: list[tuple[int, int]] = []
        self.open: dict[int, Window] = {}
        self.opened = 0

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        yield from closed(pieces, self.sequence, self.with_ids)
        self.sequence += 1

    def add(self, doc: object, ids: bytes) -> Iterator[tuple]:
        total = len(ids) // 4
        whole = total - total % self.length
        for start in range(0, whole, self.length):
            yield from self.close([(doc, start, ids[4 * start:4 * (start + self.length)], total)])
        if whole == total:
            return
        rest = (doc, whole, ids[4 * whole:], total)
        need = total - whole
        at = bisect.bisect_left(self.room, (need, -1))
        if at < len(self.room):
            _, key = self.room.pop(at)
        else:
            if len(self.room) == self.windows:
                yield from self.close(self.open.pop(self.room.pop(0)[1]).pieces)
            self.opened += 1
            key = self.opened
            self.open[key] = Window()
        window = self.open[key]
        window.pieces.append(rest)
        window.used += need
        if window.used == self.length:
            yield from self.close(self.open.pop(key).pieces)
        else:
            bisect.insort(self.room, (self.length - window.used, key))


def _table(rows: list[tuple], types: list[pa.Field]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types)], schema=pa.schema(types))


def _fields(doc: pa.DataType) -> list[pa.Field]:
    numbers = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return [pa.field("doc_id", doc), *(pa.field(n, pa.int64()) for n in numbers), pa.field("ids", pa.binary())]


def merge_windows(pieces: pa.Table, length: int, with_ids: bool) -> pa.Table:
    """The pieces of some open windows, laid end to end and cut every `length` ids."""
    pieces = pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    sequence, current, used, rows = pieces["sequence_id"][0].as_py(), [], 0, []
    for r in pieces.select(["doc_id", "start", "ids", "doc_tokens"]).to_pylist():
        ids, start = r["ids"], r["start"]
        while ids:
            part = ids[:4 * (length - used)]
            current.append((r["doc_id"], start, part, r["doc_tokens"]))
            used, start, ids = used + len(part) // 4, start + len(part) // 4, ids[len(part):]
            if used == length:
                rows += closed(current, sequence, with_ids)
                sequence, current, used = sequence + 1, [], 0
    rows += closed(current, sequence, with_ids)
    return pa.Table.from_batches([_table(rows, _fields(pieces.schema.field("doc_id").type))])


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 1024, separator: int = 0,
                   open_windows: int = OPEN_WINDOWS, with_ids: bool = True, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The pieces of all sequences.

    A piece holds ids `start` to before `start + length` of its document, and stands at
    `offset` in sequence `sequence_id`. `ids` are little-endian 32-bit numbers, null without
    `with_ids`; `ids_crc32` is their checksum; `doc_tokens` counts the document's ids with
    its separator.
    """
    spark = docs.sparkSession
    codec = codec_source(spark, tokenizer)
    end = np.array([separator], "<u4").tobytes()
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # 2**32 sequence ids for each task; sequences of merged windows take those of an open one.
        packer = Packer(length, open_windows, TaskContext.get().partitionId() << 32, with_ids)
        rows: list[tuple] = []
        types: list[pa.Field] = []
        for texts in text_slices(batches, "text"):
            types = types or _fields(texts.rows.schema.field("doc_id").type)
            for doc, ids in zip(texts.rows.column("doc_id").to_pylist(), codec().encode(texts)):
                rows += packer.add(doc, ids + end)
            if len(rows) >= ROWS_OUT:
                yield _table([(*r, False) for r in rows], [*types, pa.field("open", pa.bool_())])
                rows = []
        rows = [(*r, False) for r in rows]
        for window in packer.open.values():
            rows += [(*r, True) for r in closed(window.pieces, packer.sequence, True)]
            packer.sequence += 1
        if types:
            yield _table(rows, [*types, pa.field("open", pa.bool_())])

    path = run_folder(spark, "packed_windows")
    docs.mapInArrow(pack, f"doc_id {id_type}, {PIECE_COLUMNS}, open boolean").write.parquet(path)
    packed = spark.read.parquet(path)
    windows = packed.filter("open").drop("open")
    tasks_merged = max(1, MERGED_WINDOWS // open_windows)  # so a group has at most MERGED_WINDOWS windows
    merged = (windows.groupBy(F.expr(f"shiftright(sequence_id, 32) div {tasks_merged}"))
              .applyInArrow(lambda t: merge_windows(t, length, with_ids), windows.schema))
    return packed.filter("NOT open").drop("open").unionByName(merged)
