"""Removing passages that stand earlier in the corpus, byte by byte.

A byte goes if a 100-byte string over it also starts earlier, in a smaller doc_id or further up in the
same text. Each such window has a marker: the 50-byte gram with the smallest hash in it. Equal windows
have equal markers, so windows only need comparing with those of the same marker. Markers that
occur once are left out before any text is sent, and so are the bytes of the marker itself. Texts
without a repeated passage stay where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bursa.llm.corpus import ROW, numbered, read_table, stored
from bursa.llm.text_arrays import Texts, slices

WINDOW = 100
GRAM = 50
#: Bits in a filter for each value it holds, and the most it has in all, as a power of two (128 megabytes).
#: What it lets through by chance is compared all the same.
BITS_PER_VALUE = 8
MOST_BITS = 30
#: A marker with more than this share of all occurrences is split over several tasks first.
HOT_SHARE = 1e-4
HOT_PARTS = 64
SPANS = f"{ROW} long, start long, end long"


def marked_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same marker: its hash and start, and the starts of the first and the last window."""
    count = len(texts.data) - GRAM + 1
    if count <= WINDOW - GRAM:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    at = np.arange(count)
    grams = texts.stretches().hashes(at, at + GRAM)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    wide, width = 1, WINDOW - GRAM + 1
    while wide < width:
        step = min(wide, width - wide)
        least = np.minimum(least[:-step], least[step:])
        wide += step
    marker = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lengths = np.diff(texts.bounds)
    long = lengths >= WINDOW
    change = np.zeros(len(texts.data) + 1, np.int64)
    change[texts.bounds[:-1][long]] += 1
    change[texts.bounds[1:][long] - WINDOW + 1] -= 1
    starts = np.flatnonzero(np.cumsum(change)[: len(marker)])
    marker = marker[starts]
    first = np.flatnonzero(np.concatenate([[True], marker[1:] != marker[:-1]])) if len(marker) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(marker))[: len(first)] - 1
    return grams[marker[first]], marker[first], starts[first], starts[last]


def marker_counts(docs: DataFrame) -> DataFrame:
    """(marker, times) over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [marked_windows(Texts(part))[0] for part in slices(batch.column(0))]
            if found:
                markers, times = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(markers.view(np.int64)), pa.array(times)], ["marker", "times"])

    return docs.select("text").mapInArrow(count, "marker long, times long").groupBy("marker").agg(F.sum("times").alias("times"))


def value_filter(values: DataFrame, column: str) -> np.ndarray:
    """A bit for each possible end of a 64-bit value, set if ``column`` has it. Its size follows the number of values.

    Tasks send the eight-byte words that they set, and no word is sent twice.
    """
    size = 1 << min(MOST_BITS, max(6, (BITS_PER_VALUE * values.count()).bit_length()))
    place = F.col(column).bitwiseAND(F.lit(size - 1))
    bit = F.expr(f"shiftleft(1L, cast({column} & 63 as int))")
    words = values.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    found = np.zeros(size // 64, np.uint64)
    found[words.column(0).to_numpy()] = words.column(1).to_numpy().view(np.uint64)
    return found


def passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value may be one of those that the filter ``bits`` was made from."""
    place = values & np.uint64(64 * len(bits) - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def marked_slices(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """(marker, _row, doc_id, start, gram, slice) for each run of windows whose marker passes the filter.

    ``slice`` holds the bytes under the run without the marker's own, which began ``gram`` bytes into it.
    """
    known = docs.sparkSession.sparkContext.broadcast(bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(2)):
                here, texts = batch.slice(at, len(part)), Texts(part)
                at += len(part)
                found = marked_windows(texts)
                there = passes(known.value, found[0])
                markers, gram, first, last = (x[there] for x in found)
                owner = np.searchsorted(texts.bounds, first, "right") - 1
                lengths = last - first + WINDOW - GRAM
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                source = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], lengths)
                source += GRAM * (source >= np.repeat(gram, lengths))
                buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(texts.data[source])]
                rows = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(markers.view(np.int64)),
                        here.column(0).take(rows),
                        here.column(1).take(rows),
                        pa.array(first - texts.bounds[owner]),
                        pa.array((gram - first).astype(np.int32)),
                        pa.Array.from_buffers(pa.binary(), len(markers), buffers),
                    ],
                    ["marker", ROW, "doc_id", "start", "gram", "slice"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    kinds = f"marker long, {ROW} long, doc_id {id_type}, start long, gram int, slice binary"
    return docs.select(ROW, "doc_id", "text").mapInArrow(cut, kinds)


def _later_windows(group: np.ndarray, gram: np.ndarray, slices_: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For whole groups in corpus order: each window's slice, and whether an earlier slice of its group has it.

    Windows of a group are equal if the marker stands at the same place in them and the other bytes are equal.
    """
    texts = Texts(slices_)
    counts = np.diff(texts.bounds) - (WINDOW - GRAM) + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    begins = np.concatenate([[0], np.cumsum(counts)])
    within = np.arange(len(owner)) - begins[owner]
    at = texts.bounds[owner] + within
    keys = texts.stretches().hashes(at, at + WINDOW - GRAM)
    keys += (group[owner] * (WINDOW + 1) + gram[owner] - within).astype(np.uint64) * np.uint64(0xA24BAED4963EE407)
    order = np.argsort(keys, kind="stable")
    later = np.zeros(len(keys), bool)
    later[order[1:][keys[order[1:]] == keys[order[:-1]]]] = True
    return owner, later


def repeated_spans(marked: DataFrame, survivors: bool) -> DataFrame:
    """Spans (_row, start, end) of windows that occur earlier in their group (marker, part).

    With ``survivors``, slices of split groups that hold a window's first occurrence in their part come
    too, to be compared across parts. Groups are read in corpus order, one after another.
    """

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def compared(table: pa.Table) -> pa.RecordBatch:
            marker, part, row, start, gram = (table.column(c).to_numpy() for c in ("marker", "part", ROW, "start", "gram"))
            new = np.concatenate([[False], (marker[1:] != marker[:-1]) | (part[1:] != part[:-1])])
            owner, later = _later_windows(np.cumsum(new), gram, table.column("slice").combine_chunks())
            where = np.arange(len(owner)) - np.searchsorted(owner, owner) + start[owner]
            same = owner[1:] == owner[:-1]
            begins = np.flatnonzero(later & ~np.concatenate([[False], later[:-1] & same]))
            ends = np.flatnonzero(later & ~np.concatenate([later[1:] & same, [False]]))
            found = [row[owner[begins]], where[begins], where[ends] + WINDOW]
            if not survivors:
                return pa.RecordBatch.from_arrays([pa.array(x) for x in found], [ROW, "start", "end"])
            kept = np.flatnonzero((part >= 0) & (np.bincount(owner[~later], minlength=len(row)) > 0))
            picked = table.take(pa.array(kept)).combine_chunks()
            n, m = len(begins), len(kept)
            column = lambda name: picked.column(name).combine_chunks()
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([found[0], row[kept]])),
                    pa.array(np.concatenate([found[1], start[kept]])),
                    pa.concat_arrays([pa.array(found[2]), pa.nulls(m, pa.int64())]),
                    *(pa.concat_arrays([pa.nulls(n, column(c).type), column(c)]) for c in ("marker", "doc_id", "gram", "slice")),
                ],
                [ROW, "start", "end", "marker", "doc_id", "gram", "slice"],
            )

        for batch in batches:
            marker, part = batch.column("marker").to_numpy(), batch.column("part").to_numpy()
            new = np.flatnonzero((marker != marker[-1]) | (part != part[-1]))
            cut = int(new[-1]) + 1 if len(new) else 0
            if waiting and not cut:
                last = waiting[-1]
                if last.column("marker")[-1].as_py() != marker[0] or last.column("part")[-1].as_py() != part[0]:
                    yield compared(pa.Table.from_batches(waiting))
                    waiting = []
            if cut:
                yield compared(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield compared(pa.Table.from_batches(waiting))

    id_type = marked.schema["doc_id"].dataType.simpleString()
    kinds = SPANS + (f", marker long, doc_id {id_type}, gram int, slice binary" if survivors else "")
    ordered = marked.repartition("marker", "part").sortWithinPartitions("marker", "part", "doc_id", ROW, "start")
    return ordered.mapInArrow(spans, kinds)


def remove_spans_column(text: str, spans: str) -> Column:
    """The bytes outside ``spans``, the number of bytes removed, and the number of separate runs of them."""

    def removed(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for body, own in zip(texts.cast(pa.binary()), found):
            data = np.frombuffer(body.as_py() or b"", np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            if own.is_valid:
                np.add.at(change, own.values.field("start").to_numpy(), 1)
                np.add.at(change, own.values.field("end").to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append({"kept": data[~gone].tobytes(), "n_removed": int(gone.sum()), "n_spans": runs})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    kinds = "kept binary, n_removed long, n_spans long"
    return F.arrow_udf(removed, kinds)(F.col(text), F.col(spans)).alias("_rest")


def parted(rows: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may be in ``listed`` (_row), among them all that are, and the others, without a shuffle."""
    known = rows.sparkSession.sparkContext.broadcast(value_filter(listed, ROW))

    def may_be(numbers: pa.Array) -> pa.Array:
        return pa.array(passes(known.value, numbers.to_numpy(zero_copy_only=False).view(np.uint64)))

    there = F.arrow_udf(may_be, "boolean")(ROW)
    return rows.where(there), rows.where(~there)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(_row, doc_id, n_bytes, kept, n_removed, n_spans) for every row of ``docs`` (doc_id, text).

    ``kept`` holds the remaining UTF-8 bytes, where a cut may split a character. The first occurrence of
    a passage stays. Rows with equal doc_id follow an order of files, and in each file their own. A null text has no bytes.
    """
    rows = numbered(docs.select("doc_id", "text"))
    repeated = stored(marker_counts(rows).where("times > 1"))
    total = repeated.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    hot = repeated.where(F.col("times") > max(1000, HOT_SHARE * total)).select("marker", F.lit(True).alias("hot"))
    part = F.when(F.col("hot"), F.pmod(F.xxhash64(ROW), F.lit(HOT_PARTS))).otherwise(-1).cast("int")
    marked = marked_slices(rows, value_filter(repeated, "marker"))
    marked = marked.join(F.broadcast(hot), "marker", "left").withColumn("part", part).drop("hot")
    found = stored(repeated_spans(marked, survivors=True))
    across = repeated_spans(found.where("end is null").withColumn("part", F.lit(-1)), survivors=False)
    spans = found.where("end is not null").select(ROW, "start", "end").union(across)
    by_row = stored(spans.groupBy(ROW).agg(F.collect_list(F.struct("start", "end")).alias("_spans")))
    cut, whole = parted(rows, by_row)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    rest = cut.join(by_row, ROW, "left").select(ROW, "doc_id", size, remove_spans_column("text", "_spans"))
    kept = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("kept")
    none = F.lit(0).cast("long")
    same = whole.select(ROW, "doc_id", size, kept, none.alias("n_removed"), none.alias("n_spans"))
    return rest.select(ROW, "doc_id", "n_bytes", "_rest.*").union(same)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte passages that stand earlier in the corpus."""
    rest = remove_repeats(read_table(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
