"""Token sequences in a global training order, laid out in shards of fixed stride.

Texts are encoded and packed into sequences of equal length. A keyed Feistel permutation gives
every sequence its slot in the training order, and each shard holds one run of slots, so a reader
can go on from any slot by its number alone.

Until they are written, sequences are compressed with a dictionary of sample texts: on their own
they are too short to compress well.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlens.llm.common import small_side, stored, work_dir

#: The pattern that the rank files' vocabularies were built with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 6
#: The compression dictionary is made of so many texts, and of so many characters of each.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 200, 2000


def load_ranks(path: str) -> dict[bytes, int]:
    """A tokenizer's ranks from a file with one base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of ``range(size)``, applied to some of its numbers.

    A balanced Feistel network permutes the next even power of two; a value that falls outside
    the range is put through it again until it falls inside (cycle-walking).
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = _mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for k in keys:
            left, right = right, left ^ (_mix(right + k) & mask)
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def slot_of(number: Column, size: int, key: int) -> Column:
    """The slot of a sequence number, as a column."""
    @F.arrow_udf("long")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), size, key))
    return slot(number)


def encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def sample_dictionary(docs: DataFrame, ranks: dict[bytes, int], end_id: int, text: str = "text") -> bytes:
    """A dictionary for compressed sequences, from the ids of a few texts; any texts will do."""
    encode = encoder(ranks)
    some = docs.select(F.substring(text, 1, SAMPLE_CHARACTERS)).where(F.length(text) > 0).limit(SAMPLE_TEXTS).collect()
    ids = np.array([i for row in some for i in encode(row[0])] or [end_id] * 8, id_type(ranks, end_id))
    return ids.tobytes()


def as_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def pack_sequences(docs: DataFrame, ranks: dict[bytes, int], end_id: int, length: int, dictionary: bytes,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encoded texts of each input partition, end to end, cut into sequences of ``length`` ids.

    Every text is followed by ``end_id``; a null or empty text is that one id. The last sequence
    of a partition is filled up with ``end_id``. Columns: ``part`` and ``number`` (position within
    the part), ``tokens`` (little-endian ids, 2 bytes each up to 65,536 ids, else 4, compressed with ``dictionary``),
    ``n_tokens`` (without filling) and ``docs`` (the texts' ids with their first position and count here).
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema[doc_id].dataType.simpleString()
    width = id_type(ranks, end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        common = as_dictionary(dictionary)
        common.precompute_compress(level=3)
        pack = zstandard.ZstdCompressor(level=3, dict_data=common).compress
        part, number = TaskContext.get().partitionId(), 0
        held, spans, filled = np.empty(0, width), [], 0
        rows: list[tuple] = []

        def cut(last: bool = False) -> None:
            nonlocal held, spans, filled, number
            at, span = 0, 0
            start = 0  # ids of spans[span] already written
            while len(held) - at >= length or (last and at < len(held)):
                ids, inside, used = held[at:at + length], [], 0
                while used < len(ids):
                    doc, n = spans[span]
                    take = min(n - start, len(ids) - used)
                    inside.append({"doc": doc, "start": used, "count": take})
                    used, start = used + take, start + take
                    if start == n:
                        span, start = span + 1, 0
                full = np.pad(ids, (0, length - len(ids)), constant_values=end_id)
                rows.append((part, number, pack(full.tobytes()), len(ids), inside))
                number, at = number + 1, at + length
            held = held[at:]
            spans = [(spans[span][0], spans[span][1] - start), *spans[span + 1:]] if span < len(spans) else []

        for batch in batches:
            new = [held]
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(value.as_py() or ""), end_id], width)
                new.append(ids)
                spans.append((doc, len(ids)))
                filled += len(ids)
                if filled >= 1 << 20:  # long texts do not pile up
                    held, filled = np.concatenate(new), 0
                    cut()
                    new = [held]
                    yield _batch(rows, out)
                    rows.clear()
            held, filled = np.concatenate(new), 0
        cut(last=True)
        yield _batch(rows, out)

    out = _schema(docs.select(doc_id).schema[0])
    return docs.select(doc_id, text).mapInArrow(
        run, f"part int, number long, tokens binary, n_tokens int, docs array<struct<doc: {kind}, start: int, count: int>>")


def _schema(field) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_type
    span = pa.struct([("doc", to_arrow_type(field.dataType)), ("start", pa.int32()), ("count", pa.int32())])
    return pa.schema([("part", pa.int32()), ("number", pa.int64()), ("tokens", pa.binary()),
                      ("n_tokens", pa.int32()), ("docs", pa.list_(span))])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def id_type(ranks: dict[bytes, int], end_id: int) -> str:
    """The numpy type that holds every id."""
    return "<u2" if max(end_id, *ranks.values()) < 1 << 16 else "<u4"


def training_order(docs: DataFrame, ranks: dict[bytes, int], end_id: int, length: int = 2048,
                   shard_sequences: int = 4096, key: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All texts as token sequences in their training order, one partition for each shard.

    Columns: ``slot`` (0 to the number of sequences less one), ``shard`` (``slot`` over
    ``shard_sequences``), ``tokens`` (``length`` little-endian ids), ``n_tokens`` and ``docs`` (see
    :func:`pack_sequences`). Repeated rows are kept, other columns are ignored, and an empty
    table gives no sequences. The same ``key`` over the same packed sequences gives the same order.

    The packed sequences are stored first: their count sets the range of the permutation, and
    their numbers must not change when a task runs again.
    """
    dictionary = sample_dictionary(docs, ranks, end_id, text)
    packed = stored(pack_sequences(docs, ranks, end_id, length, dictionary, doc_id, text), "sequences")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task of the packing step.
    parts = packed.groupBy("part").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    total = packed.count()
    shards = max(1, -(-total // shard_sequences))

    @F.arrow_udf("binary")
    def unpack(tokens: pa.Array) -> pa.Array:
        opener = zstandard.ZstdDecompressor(dict_data=as_dictionary(dictionary))
        return pa.array([opener.decompress(t.as_py()) for t in tokens], pa.binary())

    placed = (packed.join(small_side(parts.select("part", "_before")), "part")
              .withColumn("slot", slot_of(F.col("_before") + F.col("number"), max(1, total), key))
              .withColumn("shard", F.floor(F.col("slot") / shard_sequences).cast("int"))
              .select("slot", "shard", "tokens", "n_tokens", "docs"))
    return (placed.repartitionById(shards, F.col("shard")).sortWithinPartitions("slot")
            .withColumn("tokens", unpack("tokens")))


def write_shards(sequences: DataFrame, path: str) -> None:
    """Writes the result of :func:`training_order` as flat binary files, one folder ``shard=<n>`` with one file for each shard.

    Every sequence takes its ids and one closing line feed, so slot ``s`` begins at byte
    ``(s % shard_sequences) * (bytes of ids + 1)`` of its shard. Behind the last sequence, an Arrow stream holds the
    sequences' other columns; its size in 8 bytes and a line feed end the file. The files are written by Spark
    and so reach any store that Spark can write.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := [b for b in batches if len(b)]) else None
        for shard in rows["shard"].unique() if rows else []:
            own = rows.filter(pc.equal(rows["shard"], shard))
            index = pa.BufferOutputStream()
            with pa.ipc.new_stream(index, (others := own.drop_columns("tokens")).schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(others)
            index = index.getvalue().to_pybytes()
            content = b"\n".join([*own["tokens"].to_pylist(), index + len(index).to_bytes(8, "little")])
            yield pa.RecordBatch.from_arrays([pa.array([shard.as_py()], pa.int32()), pa.array([content], pa.binary())], ["shard", "value"])

    (sequences.mapInArrow(join, "shard int, value binary").select("shard", F.col("value").cast("string"))
     .write.partitionBy("shard").option("lineSep", "\n").text(path))


def _split(content: bytes) -> tuple[memoryview, memoryview]:
    """The sequences of a shard's file, and the Arrow stream of their other columns."""
    end = len(content) - 9
    begin = end - int.from_bytes(content[end:end + 8], "little")
    return memoryview(content)[:begin], memoryview(content)[begin:end]


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that :func:`write_shards` was given, from its files; ``schema`` is theirs.

    The rows of a shard are together and in order; the shards may come in any order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                sequences, index = _split(content.as_py())
                rows = pa.ipc.open_stream(index).read_all()
                ids = np.frombuffer(sequences, np.uint8).reshape(len(rows), -1)[:, :-1]
                ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(ids.shape[1])
                tokens = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(ids.tobytes())])
                yield from rows.append_column("tokens", tokens).select(schema.names).to_batches(1024)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)


def token_shards(docs: DataFrame, ranks: dict[bytes, int], end_id: int, path: str | None = None, **options) -> DataFrame:
    """Writes all texts as shards of token sequences and returns the written rows, as read from the files.

    The shards go below ``path``, or else to a new folder in the session's shared one; ``inputFiles()`` of the
    result names them. For columns and ``options`` see :func:`training_order`, for the files :func:`write_shards`.
    """
    sequences = training_order(docs, ranks, end_id, **options)
    path = path or work_dir(docs.sparkSession, "token-shards")
    write_shards(sequences, path)
    return read_shards(docs.sparkSession, path, sequences.schema)


def read_shard(spark: SparkSession, path: str, shard: int, length: int, first: int = 0, dtype: str = "<u2") -> np.ndarray:
    """The sequences of one shard from position ``first`` on, as rows of ids."""
    content = spark.read.format("binaryFile").load(f"{path}/shard={shard}/").select("content").first()[0]
    record = np.dtype([("ids", dtype, (length,)), ("end", "u1")])
    return np.frombuffer(_split(content)[0], record, offset=first * record.itemsize)["ids"]
