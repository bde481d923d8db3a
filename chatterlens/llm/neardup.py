"""Near-duplicate documents by dart-throwing weighted MinHash.

Every word shingle of a document owns a region as wide as its weight.  Darts fall
on the regions at times that follow from the shingle alone; each dart carries a
coordinate of the signature, which keeps its earliest dart.  Two documents agree
in a coordinate with the probability of their weighted similarity.  As a dart
serves one coordinate, a signature of t coordinates costs about t * ln(t) darts
per document and not t per shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.llm.arrow import row_slices
from chatterlens.llm.components import connected_components, stored
from chatterlens.llm.words import mixed, shingles, text_bytes, word_numbers, words

#: A bucket with more members is compared in blocks of about so many, each pair of blocks by itself.
BLOCK = 4096


def weighted_shingles(column: pa.Array, width: int, repeats: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of the texts' shingles, in row order.

    With ``repeats``, a shingle weighs as much as it has occurrences: each one
    after the first is a further unit of its region, with a number of its own.
    Without, every shingle weighs 1 and comes once per text.
    """
    data, offsets = text_bytes(column)
    rows, starts, ends = words(data, offsets)
    rows, numbers = shingles(rows, word_numbers(data, starts, ends), width)
    order = np.lexsort((numbers, rows))
    rows, numbers = rows[order], numbers[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (numbers[1:] != numbers[:-1])
    if not repeats:
        return rows[new], numbers[new]
    first = np.flatnonzero(new)
    unit = np.arange(len(rows)) - np.repeat(first, np.diff(np.r_[first, len(rows)]))
    return rows, np.where(unit > 0, mixed(numbers + unit.astype(np.uint64)), numbers)


def signatures(rows: np.ndarray, numbers: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """Per row, the number of the earliest dart in each of ``size`` coordinates (0 for rows without shingles)."""
    earliest = np.full(n_rows * size, np.inf)
    signature = np.zeros(n_rows * size, np.uint64)
    weight = np.bincount(rows, minlength=n_rows)
    until = (np.log(size) + 2) / np.maximum(weight, 1)
    state, time = numbers, np.zeros(len(rows))
    state, time = _next_dart(state, time, size)
    while len(rows):
        due = np.flatnonzero(time <= until[rows])
        while len(due):
            slot = rows[due] * size + (state[due] % np.uint64(size)).astype(np.int64)
            late_first = np.argsort(-time[due])
            slot, darts = slot[late_first], due[late_first]
            earlier = time[darts] < earliest[slot]
            # Where several darts hit a slot, the one written last, and so the earliest, stays.
            earliest[slot[earlier]] = time[darts[earlier]]
            signature[slot[earlier]] = state[darts[earlier]]
            state[due], time[due] = _next_dart(state[due], time[due], size)
            due = due[time[due] <= until[rows[due]]]
        open_rows = np.isinf(earliest).reshape(n_rows, size).any(axis=1)
        until[open_rows] *= 2
        held = open_rows[rows]
        rows, state, time = rows[held], state[held], time[held]
    return signature.reshape(n_rows, size)


def _next_dart(state: np.ndarray, time: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The dart after each: its number, and its time after an exponential wait."""
    state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
    chance = ((mixed(state) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
    return state, time - np.log(chance) / size


def document_bands(docs: DataFrame, bands: int, rows_per_band: int, width: int = 5, repeats: bool = False) -> DataFrame:
    """``doc_id, content, bands``: a digest of the text's shingles and a number for each band of its signature.

    Documents without a word (null texts too) are left out.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text", 2 << 20):
            rows, numbers = weighted_shingles(batch["text"], width, repeats)
            n = batch.num_rows
            signature = signatures(rows, numbers, n, bands * rows_per_band).reshape(n, bands, rows_per_band)
            key = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (n, 1))
            for part in range(rows_per_band):
                key = mixed(key + signature[:, :, part])
            held = np.flatnonzero(np.bincount(rows, minlength=n))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(key[held].view(np.int64).ravel()), bands)
            digest = np.zeros((2, n), np.uint64)
            np.add.at(digest[0], rows, numbers)
            np.add.at(digest[1], rows, mixed(numbers))
            content = pa.array([x.tobytes() for x in digest.T[held]], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(held)), content, lists.cast(pa.list_(pa.int64()))],
                ["doc_id", "content", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(sign, "doc_id long, content binary, bands array<long>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float, width: int, repeats: bool) -> DataFrame:
    """Of ``pairs (a, b)``, those whose ``texts (doc_id, text)`` are at least so similar, compared exactly."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(row_slices(batches, "text_a", 1 << 20), "text_b", 1 << 20):
            n = batch.num_rows
            rows, numbers = (np.concatenate(x) for x in zip(*(
                weighted_shingles(batch[side], width, repeats) for side in ("text_a", "text_b"))))
            order = np.lexsort((numbers, rows))
            rows, numbers = rows[order], numbers[order]
            twice = (rows[1:] == rows[:-1]) & (numbers[1:] == numbers[:-1])
            shared = np.bincount(rows[1:][twice], minlength=n)
            either = np.bincount(rows, minlength=n) - shared
            yield batch.filter(pa.array(shared >= similarity * either)).select(["a", "b"])

    sided = pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a").join(
        texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
    return sided.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def sketches(texts: DataFrame, width: int, repeats: bool) -> DataFrame:
    """``doc_id, size, sketch``: the number of a text's shingles, and the bits that they flip an odd number of times.

    Two texts differ in at least as many shingles as their sketches differ in bits.  A sketch has
    about three to five bits for each shingle; its halves, laid over each other by XOR, are the shorter sketch.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text", 2 << 20):
            rows, numbers = weighted_shingles(batch["text"], width, repeats)
            size = np.bincount(rows, minlength=batch.num_rows)
            bits = 64 << np.ceil(np.log2(np.maximum(size / 24, 1))).astype(np.int64)
            ends = np.cumsum(bits)
            at = (ends - bits)[rows] + (mixed(numbers) % bits[rows].astype(np.uint64)).astype(np.int64)
            flipped = np.packbits((np.bincount(at, minlength=ends[-1]) & 1).astype(bool), bitorder="little").tobytes()
            parts = [flipped[start:end] for start, end in zip((ends - bits) // 8, ends // 8)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(size), pa.array(parts, pa.binary())],
                                             ["doc_id", "size", "sketch"])

    return texts.select("doc_id", "text").mapInArrow(sketch, "doc_id long, size long, sketch binary")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """All rows of each ``key``, by which the batches are sorted."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held else table
        cuts = [0, *(np.flatnonzero(np.diff(table["key"].to_numpy())) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:]):
            yield table.slice(start, end - start)
        held = table.slice(cuts[-1])
    if held:
        yield held


def _near_members(group: pa.Table, similarity: float, every: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of members of different classes that may be similar, judged by their sketches.

    Without ``every``, only the closest that it takes to connect the classes which all these pairs connect.
    """
    _, label, members = np.unique(group["component"].to_numpy(), return_inverse=True, return_counts=True)
    # Members meet those of later classes; the largest class comes last and needs no turn.
    order = np.lexsort((label, members[label]))
    label, ids, size = label[order], group["doc_id"].to_numpy()[order], group["size"].to_numpy()[order]
    rows = [np.frombuffer(x, np.uint64) for x in group["sketch"].take(pa.array(order)).to_pylist()]
    words = min(map(len, rows))
    sketch = np.stack([x if len(x) == words else np.bitwise_xor.reduce(x.reshape(-1, words)) for x in rows])
    starts = np.flatnonzero(np.r_[True, label[1:] != label[:-1]])
    later = np.repeat(np.r_[starts[1:], len(label)], np.diff(np.r_[starts, len(label)]))
    for one in range(starts[-1]):
        others = slice(later[one], None)
        apart = np.bitwise_count(sketch[one] ^ sketch[others]).sum(axis=1, dtype=np.int64)
        near = np.flatnonzero(apart * (1 + similarity) <= (size[one] + size[others]) * (1 - similarity) + 1e-6)
        if not every:
            near = near[np.argsort(apart[near])]
            near = near[label[others][near] != label[one]]
            joined, closest = np.unique(label[others][near], return_index=True)
            near = near[closest]
            if len(near):
                label[np.isin(label, joined)] = label[one]
        if len(near):
            yield np.full(len(near), ids[one]), ids[others][near]


def near_pairs(members: DataFrame, similarity: float, every: bool) -> DataFrame:
    """Pairs ``a, b`` by `_near_members` of each group of ``members (key, doc_id, component, size, sketch)``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            for one, other in _near_members(group, similarity, every):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other))], ["a", "b"])

    return members.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long").distinct()


def _mixed_groups(banded: DataFrame, classes: DataFrame) -> DataFrame:
    """``key, doc_id, component`` of the members of every bucket that holds more than one class.

    The groups named by ``key`` are buckets or, of large ones, all pairs of blocks.
    """
    placed = banded.join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component"), F.explode("bands").alias("bucket"))
    buckets = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own, other = F.pmod(F.xxhash64("doc_id"), "blocks"), F.col("other")
    return placed.join(buckets.where("low < high").select("bucket", "blocks"), "bucket").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")).select(
        F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)).alias("key"), "doc_id", "component")


def _joined_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes (id, component)`` after new ``links (a, b)``, of which only those between classes are followed."""
    for side in ("a", "b"):
        links = links.join(classes.withColumnsRenamed({"id": side, "component": "own"}), side, "left").withColumn(
            side, F.coalesce("own", side)).drop("own")
    joined = stored(connected_components(links.distinct()), "joined")
    moved = classes.join(joined.toDF("component", "new"), "component", "left").select(
        "id", F.coalesce("new", "component").alias("component"))
    return moved.unionByName(joined.join(classes, "id", "left_anti"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, bands: int = 50, rows_per_band: int = 8,
                    width: int = 5, repeats: bool = False) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document; documents linked by similar texts share a class.

    A class is named by its smallest ``doc_id``.  Similarity is that of the texts'
    ``width``-word shingles, as sets or, with ``repeats``, with their numbers of
    occurrences; letters A-Z count as lower case, and a shorter text is one shingle.
    With the default bands, two documents at the threshold share a bucket with a
    probability of 0.9999, and eight of them on average.  All similar texts that share
    a bucket are linked: first each with the bucket's smallest ``doc_id``, then, in the
    buckets that still hold several classes, every member with those of other classes.
    There, short sketches rule out nearly all pairs that aren't similar; the others are
    compared exactly, and those that connect classes first, so that a large group of
    similar texts doesn't make all its pairs.

    Equal texts are linked; texts without words (null and empty ones) are each a
    class of their own.  Rows that repeat a ``doc_id`` count as one document, and
    those without one are left out.
    """
    signed = stored(document_bands(docs, bands, rows_per_band, width, repeats), "bands")
    firsts = signed.groupBy("content").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    copies = signed.select("content", "doc_id").join(firsts.where("n > 1"), "content").select(
        F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    banded = stored(signed.join(firsts, "content").where("doc_id = first_id").dropDuplicates(["content"]).select(
        "doc_id", "bands"), "banded")

    bucket = Window.partitionBy("bucket").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    compared = stored(banded.select("doc_id", F.explode("bands").alias("bucket")).select(
        F.first("doc_id").over(bucket).alias("a"), F.col("doc_id").alias("b")).where("a < b").distinct(), "pairs")
    texts = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL").join(
        compared.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().hint("merge"), "doc_id").dropDuplicates(
        ["doc_id"]), "texts")
    links = similar_pairs(compared, texts, similarity, width, repeats).unionAll(copies)
    classes = stored(connected_components(stored(links.distinct(), "links")), "classes")

    sketched = None
    for every in (False, True):
        groups = stored(_mixed_groups(banded, classes), "groups")
        if sketched is None:
            sketched = stored(sketches(texts.join(groups.select("doc_id").distinct(), "doc_id", "left_semi"), width, repeats), "sketches")
        pairs = stored(near_pairs(groups.join(sketched, "doc_id"), similarity, every).join(
            compared, ["a", "b"], "left_anti"), "near")
        found = stored(similar_pairs(pairs, texts, similarity, width, repeats), "found")
        compared = compared.unionAll(pairs)
        classes = stored(_joined_classes(classes, found), "classes")
    return docs.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").distinct().join(
        classes.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id"))
