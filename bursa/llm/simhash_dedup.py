"""Near-duplicate groups by SimHash, found through bit counts of fingerprint segments.

A fingerprint is cut into 32 segments of two bits. The number of set bits in each segment embeds it
in a grid, where the Manhattan distance never exceeds the number of differing bits. If two
fingerprints differ in at most d bits and the segments are dealt into b blocks, at least b - d blocks
have equal counts. So each fingerprint enters one grid cell for every choice of b - d blocks; those
that meet in a cell are compared by Manhattan distance, and then bit by bit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bursa.llm.corpus import ROW, numbered, on_file, read_table, stored, without
from bursa.llm.graph import component_roots

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
EVERY_OTHER_BIT = 0x5555555555555555
SMALL_CELL = 12


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
    starts = [0, *(e + 1 for e in ends[: max(0, len(ends) - shingle_words)])]
    shingles = [joined[a:b] for a, b in zip(starts, ends[shingle_words - 1 :])] or [joined]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = (fingerprint(t.as_py(), shingle_words) for t in texts.cast(pa.binary()))
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return F.arrow_udf(fingerprints, "long")(F.col(text)).alias("_print")


def segment_counts(prints: Column) -> Column:
    """The 32 segment counts in one long: in each pair of bits 00, 01 or 11 for none, one or two.

    Written so, two embeddings differ in as many bits as their Manhattan distance.
    """
    odd, shifted = F.lit(EVERY_OTHER_BIT), F.shiftrightunsigned(prints, 1)
    some = prints.bitwiseOR(shifted).bitwiseAND(odd)
    both = prints.bitwiseAND(shifted).bitwiseAND(odd)
    return some.bitwiseOR(F.shiftleft(both, 1))


def cell_masks(prints: int, max_bits: int) -> list[int]:
    """Bit masks of the block choices, with as many blocks as keep a cell to a few fingerprints.

    A segment's count tells 1.5 bits, so the cells number two to the power of 1.5 times the
    segments in a choice. More fingerprints need finer cells and thus more choices.
    """
    blocks = max_bits + 1
    while blocks < 16 and prints > 8 * 2 ** (1.5 * 32 * (blocks - max_bits) / blocks):
        blocks += 1
    edges = [round(i * 32 / blocks) for i in range(blocks + 1)]
    parts = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _near(a: tuple, b: tuple, max_bits: int) -> np.ndarray:
    near = np.bitwise_count(a[0] ^ b[0]) <= max_bits
    return near & (np.bitwise_count(a[1] ^ b[1]) <= max_bits)


def _spanning_links(counts: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect a large cell's fingerprints as all close pairs would, without making all pairs.

    What has been reached is never compared again, so a dense family takes few comparisons.
    """
    reached: list[tuple] = []
    while len(prints) or reached:
        if not reached:
            reached, counts, prints = [(counts[0], prints[0])], counts[1:], prints[1:]
        at = reached.pop()
        near = _near(at, (counts, prints), max_bits)
        if near.any():
            yield np.full(int(near.sum()), at[1]), prints[near]
            reached.extend(zip(counts[near], prints[near]))
            counts, prints = counts[~near], prints[~near]


def cell_links(choice: np.ndarray, cell: np.ndarray, counts: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Close fingerprints of whole cells; rows come sorted by (choice, cell)."""
    first = np.concatenate([[0], np.flatnonzero((choice[1:] != choice[:-1]) | (cell[1:] != cell[:-1])) + 1, [len(cell)]])
    sizes = np.diff(first)
    group = np.repeat(np.arange(len(sizes)), sizes)
    small = np.flatnonzero((sizes[group] > 1) & (sizes[group] <= SMALL_CELL))
    found = []
    for step in range(1, SMALL_CELL):
        a = small[:-step] if len(small) > step else small[:0]
        b = small[step:]
        same = group[a] == group[b]
        a, b = a[same], b[same]
        if not len(a):
            break
        near = _near((counts[a], prints[a]), (counts[b], prints[b]), max_bits)
        found.append((prints[a[near]], prints[b[near]]))
    for k in np.flatnonzero(sizes > SMALL_CELL):
        part = slice(first[k], first[k + 1])
        found.extend(_spanning_links(counts[part], prints[part], max_bits))
    if not found:
        return prints[:0], prints[:0]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def close_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in column ``print`` at ``max_bits`` or fewer bits.

    A task holds the distinct fingerprints of one grid cell, 16 bytes each, and never their copies.
    """
    masks = cell_masks(prints.count(), max_bits)
    cells = prints.select("print", segment_counts(F.col("print")).alias("counts")).select(
        F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "cell"), "counts", "print"
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            now = [c.to_numpy().view(np.uint64) if pa.types.is_int64(c.type) else c.to_numpy() for c in batch.columns]
            rest = now if rest is None else [np.concatenate(x) for x in zip(rest, now)]
            new = np.flatnonzero((rest[0] != rest[0][-1]) | (rest[1] != rest[1][-1]))
            if len(new):
                whole, rest = [x[: new[-1] + 1] for x in rest], [x[new[-1] + 1 :] for x in rest]
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in cell_links(*whole, max_bits)], ["a", "b"])
        if rest is not None:
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in cell_links(*rest, max_bits)], ["a", "b"])

    return cells.repartition("choice", "cell").sortWithinPartitions("choice", "cell").mapInArrow(links, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(_row, doc_id, fingerprint, component_id, _group) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over fingerprints that differ in at most
    ``max_bits`` bits. Groups can share it where ids are missing or reused; ``_group`` tells them apart. Texts without words, null ones included, share fingerprint zero and are linked.
    Repeated rows are one group. An empty table gives an empty result.
    """
    rows = stored(numbered(docs.select("doc_id", "text")).select(ROW, "doc_id", fingerprint_column("text", shingle_words).alias("print")))
    firsts = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = component_roots(close_prints(firsts, max_bits))
    grouped = firsts.join(roots, firsts["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    ids = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.select("print", "root").join(ids, "root").select("print", "component_id", F.col("root").alias("_group"))
    return rows.join(named, "print").select(
        ROW, "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "_group"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate group: the first with the smallest doc_id. Columns stay as they are."""
    docs = on_file(docs)
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    best = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("_group").agg(F.min(ROW).alias(ROW))
    return numbered(docs).join(best.select(ROW), ROW, "left_semi").select(without(docs, [ROW]))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash over four-word shingles and its near-duplicate group at four bits or fewer."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents")).drop(ROW, "_group")
