"""Token files of compressed bit planes.

Documents are encoded, each followed by an end id, and written in ascending
order of their ids.  A file is a Parquet part file; each of its rows is a chunk
of whole documents.  The ids of a chunk are cut into blocks of fixed size.  A
block is transposed, so that bit i of all its ids lies together in plane i, and
each plane is compressed with zstandard: high planes are nearly constant and
shrink to almost nothing.  Planes above the highest id's top bit are not
stored.  The chunk's index columns hold its place, the documents' ids and
lengths and the size of every plane, so a reader finds a document without
decoding what lies before it.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railpulse.llm.texts import kept_for_stage
from railpulse.llm.word_bpe import CACHED_WORDS, LATIN, SEPARATORS, WordCache, byte_letters, tokenizer_definition

CHUNKS = """part int, chunk int, chunk_start long, n_ids long, block_ids int, doc_ids array<long>, lengths array<int>,
    planes array<int>, plane_bytes array<int>, data binary"""
#: Ids are stored as unsigned integers of so many bits at most.
ID_BITS = 32


class LibraryEncoder:
    """Encodes whole texts with the tokenizers library, each distinct word once.

    The tokenizer never joins characters across white space, so the ids of a
    text are those of its words.  Nor does it join the pieces into which it cuts
    a word, such as letters and the full stop after them, so the library's
    model merges each distinct piece once.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.letters = self.tokenizer.model, byte_letters()
        settings = json.loads(definition)
        self.cut = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.added = regex.compile("|".join(regex.escape(token["content"]) for token in settings["added_tokens"]) or "(?!)")
        self.words = WordCache(self.encode_word, 2 * CACHED_WORDS)
        self.pieces = WordCache(self.encode_piece)

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_word(self, word: str) -> bytes:
        """The ids of text without white space."""
        if self.added.search(word) or not LATIN.fullmatch(word):
            # which other characters are letters depends on the library's own Unicode tables
            return self.encode_whole(word)
        if word.isascii() and word.isalpha():
            return self.pieces[word.lower()]
        return b"".join(map(self.pieces.__getitem__, self.cut(word.lower())))

    def encode_piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = "".join([self.letters[byte] for byte in piece.encode()])
        ids = [token.id for token in self.model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if SEPARATORS.search(text):
            return self.encode_whole(text)
        return b"".join(map(self.words.__getitem__, text.split()))


def pack_planes(ids: np.ndarray, compressor: zstandard.ZstdCompressor) -> list[bytes]:
    """The compressed bit planes of one block, lowest bit first."""
    used = int(ids.max()).bit_length() if len(ids) else 0
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    bits = np.unpackbits(octets[:, :-(-used // 8)], axis=1, bitorder="little")[:, :used]
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def unpack_planes(planes: Iterable[bytes], count: int, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    """The ``count`` ids whose bit planes these are."""
    rows = [np.frombuffer(decompressor.decompress(plane), np.uint8) for plane in planes]
    bits = np.zeros((count, ID_BITS), np.uint8)
    if rows:
        bits[:, :len(rows)] = np.unpackbits(np.array(rows), axis=1, count=count).T
    return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()


def pack_chunk(place: tuple[int, int, int], doc_ids: list, encoded: list[bytes], block_ids: int) -> dict:
    """One chunk row from whole documents' ids."""
    ids = np.frombuffer(b"".join(encoded), "<u4")
    compressor = zstandard.ZstdCompressor(level=3)
    blocks = [pack_planes(ids[i:i + block_ids], compressor) for i in range(0, len(ids), block_ids)]
    part, chunk, start = place
    return {"part": part, "chunk": chunk, "chunk_start": start, "n_ids": len(ids), "block_ids": block_ids,
            "doc_ids": doc_ids,
            "lengths": [len(document) // 4 for document in encoded], "planes": list(map(len, blocks)),
            "plane_bytes": [len(plane) for block in blocks for plane in block],
            "data": b"".join(plane for block in blocks for plane in block)}


def unpack_chunk(row: dict) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(doc_id, start in the part, ids)`` of each document of a chunk."""
    decompressor, data, at, blocks = zstandard.ZstdDecompressor(), row["data"], 0, []
    sizes = iter(row["plane_bytes"])
    for number, used in enumerate(row["planes"]):
        planes = []
        for _ in range(used):
            size = next(sizes)
            planes.append(data[at:at + size])
            at += size
        count = min(row["block_ids"], row["n_ids"] - number * row["block_ids"])
        blocks.append(unpack_planes(planes, count, decompressor))
    ids, at = np.concatenate(blocks) if blocks else np.zeros(0, "<u4"), 0
    for doc_id, length in zip(row["doc_ids"], row["lengths"]):
        yield doc_id, row["chunk_start"] + at, ids[at:at + length]
        at += length


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1,
                      chunk_ids: int = 1 << 20, block_ids: int = 1 << 16) -> None:
    """Write the ids of every whole text to token files at ``path``, in ascending ``doc_id`` order.

    A chunk ends with the document that brings it to ``chunk_ids``.  A NULL or
    empty text has the end id alone; a NULL ``doc_id`` comes first.
    """
    definition = tokenizer_definition(tokenizer)
    schema = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("chunk_start", pa.int64()),
                        ("n_ids", pa.int64()), ("block_ids", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int32())), ("planes", pa.list_(pa.int32())),
                        ("plane_bytes", pa.list_(pa.int32())), ("data", pa.binary())])
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = kept_for_stage(LibraryEncoder, definition), TaskContext.get().partitionId()
        chunk, start, held, doc_ids, encoded = 0, 0, 0, [], []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [pack_chunk((part, chunk, start), doc_ids, encoded, block_ids)], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                encoded.append(encoder.encode(text.as_py()) + end)
                held += len(encoded[-1]) // 4
                if held >= chunk_ids:
                    yield packed()
                    chunk, start, held, doc_ids, encoded = chunk + 1, start + held, 0, [], []
        if doc_ids:
            yield packed()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(pack, CHUNKS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, decoded from the files at ``path``.

    ``start`` counts the ids of all documents before it.
    """
    chunks = spark.read.schema(CHUNKS).parquet(path)
    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("start_in_part", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                rows = [(row["part"], doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
                        for doc_id, start, ids in unpack_chunk(row)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    documents = chunks.mapInArrow(unpack, "part int, doc_id long, start_in_part long, n_tokens long, ids_crc32 long")
    # one row per part file: as many as the write had tasks
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (chunks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
             .select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start")))
    return documents.join(parts, "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")
