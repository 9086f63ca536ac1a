"""Packing documents into training sequences along a space-filling curve.

Each document's hashed token counts are projected to a few dimensions, and the point's
place on a Hilbert curve orders the documents, so neighbours on the curve have similar
words. Whole sequences' worth of a long document stands alone; what is left over of every
document is range-sorted by the curve and packed end to end with its neighbours.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import new_shared_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
DIMENSIONS, BITS = 4, 10
HASHED = 1024
REST_BYTES_PER_TASK = 32 << 20
# Words as the byte-level vocabulary splits them before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space that long is one word; the splitting pattern can't get past it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])
PIECES_DDL = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long")


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings by id, and special strings, of a byte-level BPE ``tokenizers`` file.

    In such a file each byte is written as one printable character: itself where it is
    printable, else the next free character from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(value): value for value in printable}
    others = (value for value in range(256) if value not in printable)
    letters.update((chr(256 + place), value) for place, value in enumerate(others))
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(letters[sign] for sign in token): number
             for token, number in content["model"]["vocab"].items() if token not in special}
    return ranks, special


def build_encoding(vocabulary: tuple[dict[bytes, int], dict[str, int]]) -> tiktoken.Encoding:
    """An encoder whose ids equal those of the ``tokenizers`` library, at several times its speed."""
    ranks, special = vocabulary
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text; the last of many white-space signs belongs to the word behind them."""
    parts, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                  encoding._encode_single_piece(text[run.start():end])]
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], allowed_special="all")]).astype(np.uint32)


def id_type(vocabulary: tuple[dict[bytes, int], dict[str, int]]) -> str:
    """The smallest unsigned type that holds every id."""
    return "<u2" if max(*vocabulary[0].values(), *vocabulary[1].values(), 0) < 1 << 16 else "<u4"


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of points with whole coordinates below ``2**bits``.

    The coordinates' bits are turned into the curve's transposed index (Skilling's
    construction), which is then read bit plane by bit plane.
    """
    axes = [points[:, axis].astype(np.int64) for axis in range(points.shape[1])]
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for axis in range(len(axes)):
            high = (axes[axis] & level) != 0
            swap = np.where(high, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] = np.where(high, axes[0] ^ below, axes[0] ^ swap)
            if axis:
                axes[axis] = axes[axis] ^ swap
        level >>= 1
    for axis in range(1, len(axes)):
        axes[axis] = axes[axis] ^ axes[axis - 1]
    flip = np.zeros_like(axes[0])
    level = 1 << (bits - 1)
    while level > 1:
        flip = np.where((axes[-1] & level) != 0, flip ^ (level - 1), flip)
        level >>= 1
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ flip) >> bit) & 1)
    return key


def _projection() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((HASHED, DIMENSIONS)).astype(np.float32)


def curve_point(ids: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Grid point of one document: its hashed token frequencies, projected."""
    counts = np.sqrt(np.bincount(ids * np.uint32(2654435761) >> np.uint32(22), minlength=HASHED))
    place = (counts / np.linalg.norm(counts)) @ projection  # about standard normal
    return np.clip((place / 6 + 0.5) * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def encode_documents(documents: DataFrame, tokenizer_file: str,
                     sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of each document: one row per full sequence, and one for what is left over.

    Full sequences are final pieces (``ids`` is null); left-overs carry their ids and the
    document's ``curve`` key.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    stored = id_type(vocabulary)
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, projection = build_encoding(shared.value), _projection()
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows, points, rests = [], [], []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.append(token_ids(encoding, text or ""), np.uint32(END_OF_DOCUMENT))
                    full = len(ids) - len(ids) % sequence_tokens
                    point = curve_point(ids, projection)
                    for start in range(0, full, sequence_tokens):
                        piece = ids[start:start + sequence_tokens]
                        rows.append((doc_id, start, sequence_tokens, _crc(piece), len(ids), sequence, 0))
                        points.append(point)
                        rests.append(None)
                        sequence += 1
                    if full < len(ids):
                        rows.append((doc_id, full, len(ids) - full, None, len(ids), None, None))
                        points.append(point)
                        rests.append(ids[full:].astype(stored).tobytes())
                columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(hilbert_keys(np.array(points)), pa.int64()),
                     pa.array(rests, pa.binary())],
                    names=[*PIECES.names, "curve", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, f"{PIECES_DDL}, curve long, ids binary")


def pack_documents(documents: DataFrame, tokenizer_file: str,
                   sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Lay all documents out in sequences of at most ``sequence_tokens`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens`` (with the closing id), ``sequence_id`` and ``offset`` there. Every token
    lies in exactly one piece, offsets have no gaps, and only the last sequence of each task
    is short. A null or empty text is the closing id alone; an empty table gives no rows;
    repeated rows are packed each on its own; columns other than doc_id and text are ignored.
    """
    spark = documents.sparkSession
    # Written once, so that sorting by range does not tokenise a second time.
    path = new_shared_path(spark, "tokens")
    encode_documents(documents, tokenizer_file, sequence_tokens).write.parquet(path)
    encoded = spark.read.parquet(path)
    stored = id_type(read_vocabulary(tokenizer_file))
    rests = encoded.where(F.col("ids").isNotNull())
    size = rests.agg(F.sum(F.octet_length("ids").cast("long"))).first()[0] or 0
    tasks = max(1, -(-size // REST_BYTES_PER_TASK))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, filled = (1 << 62) + (TaskContext.get().partitionId() << 40), 0
        for batch in batches:
            rows = []
            for doc_id, start, doc_tokens, packed in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.frombuffer(packed, dtype=stored)
                at = 0
                while at < len(ids):
                    piece = ids[at:at + sequence_tokens - filled]
                    rows.append((doc_id, start + at, len(piece), _crc(piece), doc_tokens, sequence, filled))
                    at += len(piece)
                    filled += len(piece)
                    if filled == sequence_tokens:
                        sequence, filled = sequence + 1, 0
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)]
                                             or [pa.array([], pa.int64())] * len(PIECES), schema=PIECES)

    packed = (rests.select("doc_id", "start", "doc_tokens", "ids", "curve")
              .repartitionByRange(tasks, "curve", "doc_id").sortWithinPartitions("curve", "doc_id")
              .select("doc_id", "start", "doc_tokens", "ids").mapInArrow(pack, PIECES_DDL))
    return encoded.where(F.col("ids").isNull()).select(PIECES.names).unionByName(packed)
