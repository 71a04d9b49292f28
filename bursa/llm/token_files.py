"""Token ids of a corpus in binary files that training jobs read at any document.

A file holds some documents in ascending order of ``doc_id``: their token ids end to end (two bytes each where
all ids of the file are below 65,536, else four), and where each document ends and which ``doc_id`` it has as
Elias-Fano codes, which take a few bits a document and still give any one of them at once. A table beside the
files lists those that belong to the corpus, in order.

Null and empty texts have no ids but the end id. Rows without ``doc_id`` come first. Repeated rows and rows
that share a ``doc_id`` all stay, next to each other. An empty table gives no file. Other columns are ignored.
A task holds one file's ids and one text at a time, however long.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursa.llm.corpus import read_table
from bursa.llm.monotone import MonotoneNumbers, encode
from bursa.llm.text_arrays import slices
from bursa.session import new_job_folder

#: Ids in a file, at most, unless a single document has more.
FILE_IDS = 1 << 23
PARTITION_BYTES = 1 << 26
#: Words whose ids a task remembers.
KNOWN_WORDS = 1 << 20

_MAGIC = b"TOKENS01"
_HEAD = struct.Struct("<8sBQqQQQ")
LISTED = "part int, piece int, path string, documents long, tokens long"


class WordEncoder:
    """Encodes texts word by word, for tokenizers whose tokens never cross white space or go on from a letter
    to a punctuation mark.

    Most words of a corpus recur, so each is encoded once and then looked up.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}

    def _ids(self, words: list[str]) -> list[bytes]:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, words
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        return [self.known[w] for w in words]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` end to end, ``end_id`` after each, and the number of ids of each."""
        apart = pc.replace_substring_regex(texts.cast(pa.large_string()), r"(\pL)([,.;:!?#$%&*])", r"\1 \2")
        split = pc.ascii_split_whitespace(pc.fill_null(apart, ""))
        per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        coded = split.flatten().dictionary_encode()
        found = [*self._ids(coded.dictionary.to_pylist()), np.array([end_id], "<u4").tobytes()]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        # Each text's words, then the end id, which stands last in ``found``.
        order = np.insert(coded.indices.to_numpy().astype(np.int64), np.cumsum(per_text), len(found) - 1)
        lengths = sizes[order]
        ends = np.cumsum(lengths)
        at = np.repeat(starts[order] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        last = np.cumsum(per_text + 1) - 1
        return np.frombuffer(b"".join(found), "<u4")[at], np.diff(ends[last], prepend=0)


def file_bytes(doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """One file of documents in ascending order, those without an id first."""
    known = doc_ids.drop_null().to_numpy().astype(np.int64)
    first = int(known[0]) if len(known) else 0
    ends, keys = encode(np.cumsum(lengths)), encode(known.view(np.uint64) - np.array(first).astype(np.uint64))
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    head = _HEAD.pack(_MAGIC, width, len(ids), first, doc_ids.null_count, len(ends), len(keys))
    return head + ids.astype(f"<u{width}").tobytes() + ends + keys


class TokenFile:
    """The documents of one file."""

    def __init__(self, data: bytes | memoryview):
        magic, width, n_ids, self.first, self.without_id, ends, keys = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a file of token ids")
        at = _HEAD.size + width * n_ids
        view = memoryview(data)
        self.ids = np.frombuffer(data, f"<u{width}", n_ids, _HEAD.size)
        self.ends, self.keys = MonotoneNumbers(view[at : at + ends]), MonotoneNumbers(view[at + ends : at + ends + keys])

    def __len__(self) -> int:
        return len(self.ends)

    def document(self, i: int) -> np.ndarray:
        """The token ids of the ``i``-th document."""
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]

    def doc_id(self, i: int) -> int | None:
        return None if i < self.without_id else self.keys[i - self.without_id] + self.first

    def doc_ids(self) -> pa.Array:
        known = (self.keys.all() + np.array(self.first).astype(np.uint64)).view(np.int64)
        return pa.concat_arrays([pa.nulls(self.without_id, pa.int64()), pa.array(known, pa.int64())])


def open_file(path: str) -> TokenFile:
    store, inside = pafs.FileSystem.from_uri(path)
    with store.open_input_file(inside) as file:
        return TokenFile(file.read())


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Encode every text, write the files to ``folder`` and return the list of them.

    A task that runs again writes files of new names, and only those of finished tasks are listed.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # The hash and the number only order documents of one id, so that many of them still spread over tasks.
    placed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_hash"), F.monotonically_increasing_id().alias("_row"))
    order = ["doc_id", "_hash", "_row"]
    placed = placed.repartitionByRange(-(-size // PARTITION_BYTES) or 1, *order).sortWithinPartitions(*order).select("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root)
        encoder, part = WordEncoder(tokenizer_json), TaskContext.get().partitionId()
        waiting, held, piece = [], 0, 0

        def flush() -> pa.RecordBatch:
            keys, ids, lengths = zip(*waiting)
            name = f"{part:06d}-{piece:04d}-{uuid.uuid4().hex[:12]}.tokens"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(file_bytes(pa.concat_arrays(keys), np.concatenate(ids), np.concatenate(lengths)))
            row = {"part": part, "piece": piece, "path": f"{folder}/{name}", "documents": sum(map(len, lengths)), "tokens": held}
            return pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("piece", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))

        for batch in batches:
            start = 0
            for texts in slices(batch.column(1), 1 << 22):
                ids, lengths = encoder.encode(texts, end_id)
                if waiting and held + len(ids) > FILE_IDS:
                    yield flush()
                    waiting, held, piece = [], 0, piece + 1
                waiting.append((batch.column(0).slice(start, len(texts)), ids, lengths))
                held, start = held + len(ids), start + len(texts)
        if waiting:
            yield flush()

    placed.mapInArrow(write, LISTED).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.schema(LISTED).parquet(f"{folder}/files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the listed files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, in all files. There is one row per file to add up.
    """
    before = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = open_file(path)
                ends = file.ends.all().astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                ids = file.ids.astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [file.doc_ids(), pa.array(starts + base), pa.array(ends - starts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = placed.repartition(max(files.sparkSession.sparkContext.defaultParallelism, files.rdd.getNumPartitions()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_spans(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, end_id: int = 1) -> DataFrame:
    """Write all documents as token files and return where each one lies in them."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    files = write_token_files(read_table(spark, tables_dir, "documents"), new_job_folder(spark, "token_files"), tokenizer_json, end_id)
    return read_token_files(files)
