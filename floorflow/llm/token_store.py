"""Token ids in flat binary files, with constant-time access by document id.

A store is a folder of shards and index parts.  Shards hold nothing but token ids, each
document followed by an end id, in ascending order of document ids; a training job can
map them into memory and read on.  The index is split by document id into parts of a
bounded size.  Each part has a minimal perfect hash function, which gives every document
of the part a slot of its own without storing ids, and per slot a fingerprint of the id,
the shard, the place in it and the number of ids.  ``store.json`` is written last and
names the files that count, so files of tasks that failed or ran twice do no harm.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorflow.llm import tokens
from floorflow.llm.words import mix

END_ID = 2
DOCUMENTS_PER_PART = 1 << 15
#: Stands for a document id that is null.
NULL_ID = -(1 << 63)
READ_AHEAD = 8 << 20


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all executors share, and the path in it."""
    if urlparse(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), urlparse(path).path
    return fs.FileSystem.from_uri(path)


def _key_hashes(ids: np.ndarray, repeats: np.ndarray, level: int) -> np.ndarray:
    seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return mix(mix(ids.view(np.uint64) ^ seed) + repeats.astype(np.uint64))


class PerfectHash:
    """Numbers distinct keys from 0 without gaps and without keeping them.

    Each level is a bit table in which a key owns its bit if no other key of the level
    falls on it; the others go on to the next level.  A key's number is the count of
    owned bits before its own.
    """

    def __init__(self, sizes: np.ndarray, owned: np.ndarray):
        self.sizes, self.owned = sizes, owned
        self.first = np.cumsum(sizes) - sizes
        self.rank = np.cumsum(owned) - owned

    @classmethod
    def of(cls, ids: np.ndarray, repeats: np.ndarray) -> PerfectHash:
        sizes, tables = [], []
        while len(ids):
            size = max(8, 2 * len(ids))
            at = (_key_hashes(ids, repeats, len(sizes)) % np.uint64(size)).astype(np.int64)
            counts = np.bincount(at, minlength=size)
            sizes.append(size)
            tables.append(counts == 1)
            ids, repeats = ids[counts[at] > 1], repeats[counts[at] > 1]
        return cls(np.array(sizes, np.int64), np.concatenate([np.zeros(0, bool), *tables]))

    def slots(self, ids: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """The number of each key; -1, or that of another key, for unknown ones."""
        out = np.full(len(ids), -1)
        left = np.arange(len(ids))
        for level, (size, first) in enumerate(zip(self.sizes, self.first)):
            at = first + (_key_hashes(ids[left], repeats[left], level) % np.uint64(size)).astype(np.int64)
            found = self.owned[at]
            out[left[found]] = self.rank[at[found]]
            left = left[~found]
        return out


class IndexPart:
    """The places of one part's documents, looked up by id."""

    def __init__(self, data: bytes):
        with np.load(io.BytesIO(data)) as arrays:
            self.places = {k: arrays[k] for k in ("fingerprint", "shard", "offset", "size")}
            owned = np.unpackbits(arrays["owned"])[: int(arrays["sizes"].sum())].astype(bool)
            self.hash = PerfectHash(arrays["sizes"], owned)

    @staticmethod
    def encode(ids: np.ndarray, repeats: np.ndarray, shard: np.ndarray, offset: np.ndarray, size: np.ndarray) -> bytes:
        function = PerfectHash.of(ids, repeats)
        order = np.argsort(function.slots(ids, repeats))
        marks = (_key_hashes(ids, repeats, 99) >> np.uint64(32)).astype(np.uint32)
        out = io.BytesIO()
        np.savez(
            out, sizes=function.sizes, owned=np.packbits(function.owned), fingerprint=marks[order],
            shard=shard[order].astype(np.uint32), offset=offset[order].astype(np.uint64), size=size[order].astype(np.uint64),
        )
        return out.getvalue()

    def find(self, ids: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, ...]:
        """Which keys are known, and their shards, offsets and sizes."""
        slots = self.hash.slots(ids, repeats)
        known = np.flatnonzero(slots >= 0)
        marks = (_key_hashes(ids, repeats, 99) >> np.uint64(32)).astype(np.uint32)
        known = known[self.places["fingerprint"][slots[known]] == marks[known]]
        return known, *(self.places[k][slots[known]].astype(np.int64) for k in ("shard", "offset", "size"))


def _prime_from(n: int) -> int:
    """The least prime of at least ``n``, so that regular ids spread over all parts."""
    while n < 2 or any(n % k == 0 for k in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def write_store(
    documents: DataFrame, path: str, vocabulary: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode whole documents and write them as a store to the shared folder ``path``.

    A null or empty text is stored as the end id alone.  Rows that repeat an id are all
    stored, in the order of their texts, and are told apart by their number.  A null id
    counts as the least one.
    """
    spark = documents.sparkSession
    shared = tokens.share_vocabulary(spark, vocabulary)
    files, root = _open_folder(path)
    files.create_dir(root, recursive=True)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        files, root = _open_folder(path)
        encoder = tokens.encoder(shared)
        kind = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        file, total, last, repeat = None, 0, None, 0
        for batch in batches:
            file = file or files.open_output_stream(f"{root}/{shard:06d}-{attempt}.ids")
            names = batch.column(0).to_pylist()
            for first, ids, offsets in encoder.encode(batch.column(1)):
                ended = np.insert(ids, offsets[1:], END_ID).astype(kind)
                starts = offsets + np.arange(len(offsets))
                repeats = []
                for name in names[first : first + len(offsets) - 1]:
                    repeat = repeat + 1 if name == last else 0
                    last = name
                    repeats.append(repeat)
                file.write(ended.tobytes())
                rows = len(repeats)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, rows), pa.array(repeats, pa.int64()), pa.array([shard] * rows, pa.int32()),
                        pa.array([attempt] * rows, pa.string()), pa.array(total + starts[:-1]), pa.array(np.diff(starts)),
                        pa.array([ended.itemsize] * rows, pa.int32()),
                    ],
                    ["id", "repeat", "shard", "attempt", "offset", "size", "width"],
                )
                total += len(ended)
        if file:
            file.close()

    def write_part(part: tuple, table: pa.Table) -> pa.Table:
        files, root = _open_folder(path)
        name = f"{part[0].as_py():06d}-{uuid.uuid4().hex}.index"
        with files.open_output_stream(f"{root}/{name}") as file:
            file.write(IndexPart.encode(*(table[c].to_numpy() for c in ("id", "repeat", "shard", "offset", "size"))))
        return pa.table({"part": pa.array([part[0].as_py()], pa.int64()), "name": pa.array([name])})

    texts = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_ID)).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")
    )
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    places = ordered.mapInArrow(
        write_shard, "id long, repeat long, shard int, attempt string, offset long, size long, width int"
    ).checkpoint()
    shards = places.groupBy("shard", "attempt", "width").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).orderBy("shard").collect()
    parts = _prime_from(-(-sum(s["rows"] for s in shards) // DOCUMENTS_PER_PART))
    written = places.withColumn("part", F.pmod("id", F.lit(parts))).groupBy("part").applyInArrow(write_part, "part long, name string").checkpoint()
    start, listed = 0, {}
    for s in shards:
        listed[s["shard"]] = {"name": f"{s['shard']:06d}-{s['attempt']}.ids", "start": start, "ids": s["size"]}
        start += s["size"]
    about = {
        "end_id": END_ID,
        "bytes_per_id": shards[0]["width"] if shards else 2,
        "shards": listed,
        "parts": parts,
        "index": {r["part"]: r["name"] for r in written.collect()},
    }
    with files.open_output_stream(f"{root}/store.json") as file:
        file.write(json.dumps(about).encode())


class TokenStore:
    """Reads single documents of a store."""

    def __init__(self, path: str):
        self.files, self.root = _open_folder(path)
        self.about = json.loads(self.read("store.json"))
        self.kind = f"<u{self.about['bytes_per_id']}"
        self.part_number, self.part = None, None

    def read(self, name: str) -> bytes:
        with self.files.open_input_stream(f"{self.root}/{name}") as file:
            return file.read()

    def index_part(self, number: int) -> IndexPart | None:
        """A part of the index, or None if no document falls in it; the last one read is kept."""
        if number != self.part_number:
            name = self.about["index"].get(str(number))
            self.part_number, self.part = number, IndexPart(self.read(name)) if name else None
        return self.part

    def get(self, doc_id: int | None, repeat: int = 0) -> np.ndarray | None:
        """The ids of a document with its end id, or None if the store has no such document."""
        key = NULL_ID if doc_id is None else doc_id
        part = self.index_part(key % self.about["parts"])
        known, shard, offset, size = part.find(np.array([key]), np.array([repeat])) if part else ([],) * 4
        if not len(known):
            return None
        width = self.about["bytes_per_id"]
        with self.files.open_input_file(f"{self.root}/{self.about['shards'][str(shard[0])]['name']}") as file:
            return np.frombuffer(file.read_at(int(size[0]) * width, int(offset[0]) * width), self.kind).astype(np.uint32)


def read_documents(spark: SparkSession, path: str, keys: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Look up many documents of a store: ``id_column, start, ids`` for those it has.

    ``keys`` has a column ``id_column``; a key given several times stands for so many of
    the rows stored under it.  ``start`` counts the ids of all documents before this one,
    and ``ids`` holds unsigned 32-bit little-endian ids with the end id.
    """

    def locate(part: tuple, table: pa.Table) -> pa.Table:
        ids, repeats = table["id"].to_numpy(), table["repeat"].to_numpy()
        index = TokenStore(path).index_part(part[0].as_py())
        known, *places = index.find(ids, repeats) if index else (np.zeros(0, np.int64),) * 4
        return pa.table(dict(zip(("id", "shard", "offset", "size"), (pa.array(x) for x in (ids[known], *places)))))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = TokenStore(path)
        width, opened, file = store.about["bytes_per_id"], None, None
        begin, data = 0, b""
        for batch in batches:
            ids, shards, offsets, sizes = (c.to_numpy() for c in batch.columns)
            starts, found = [], []
            for k, (shard, offset, size) in enumerate(zip(shards.tolist(), offsets.tolist(), sizes.tolist())):
                about = store.about["shards"][str(shard)]
                if shard != opened:
                    opened, file, begin, data = shard, store.files.open_input_file(f"{store.root}/{about['name']}"), 0, b""
                if offset < begin or (offset + size) * width > begin * width + len(data):
                    begin, data = offset, file.read_at(min(max(size * width, READ_AHEAD), (about["ids"] - offset) * width), offset * width)
                at = (offset - begin) * width
                starts.append(about["start"] + offset)
                found.append(np.frombuffer(data, store.kind, size, at).astype("<u4").tobytes())
                if sum(map(len, found[-1:])) > READ_AHEAD or len(found) == 2000 or k == len(ids) - 1:
                    rows = pa.array(ids[k + 1 - len(found) : k + 1])
                    yield pa.RecordBatch.from_arrays([rows, pa.array(starts, pa.int64()), pa.array(found, pa.binary())], ["id", "start", "ids"])
                    starts, found = [], []

    parts = TokenStore(path).about["parts"]
    wanted = keys.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_ID)).alias("id")).groupBy("id").count()
    wanted = wanted.select("id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1)).alias("repeat"))
    places = wanted.withColumn("part", F.pmod("id", F.lit(parts))).groupBy("part").applyInArrow(locate, "id long, shard long, offset long, size long")
    in_order = places.repartition("shard").sortWithinPartitions("shard", "offset")
    rows = in_order.mapInArrow(fetch, "id long, start long, ids binary")
    return rows.select(F.nullif("id", F.lit(NULL_ID)).alias(id_column), "start", "ids")
