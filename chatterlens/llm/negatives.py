"""Hard negatives for contrastive training: rows of other labels that score a little below a positive.

Every positive of an anchor opens a window of scores below its own, and these
windows overlap.  Their upper limits cut the scores into disjoint slots.  Each
block of vectors keeps the best few per anchor and slot; joined over all blocks
these are few, and the best of a window are the first of the slots from its upper
limit downwards.  So one pass over the vectors answers all windows of an anchor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.llm.components import stored
from chatterlens.llm.vectors import QUERY_BLOCK, ROW_BLOCK, compare_blocks, stacked, usable_vectors

#: Anchors whose scores with a whole block are held at once.
SCORED_AT_ONCE = 128
#: Up to here, doubles hold every whole number, so that sums of products are exact.
EXACT = 2**53


def _scores(anchors: pd.DataFrame, rows: pd.DataFrame):
    """Slices of ``anchors`` with their scores with all ``rows``."""
    right = stacked(rows.vector)
    longest = np.linalg.norm(right, axis=1).max()
    for at in range(0, len(anchors), SCORED_AT_ONCE):
        part = anchors.iloc[at:at + SCORED_AT_ONCE]
        left = stacked(part.vector)
        if np.linalg.norm(left, axis=1).max() * longest < EXACT:
            yield part, (left @ right.T).astype(np.int64)
        else:
            yield part, left.astype(np.int64) @ right.astype(np.int64).T


def _first_of_each(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores in every group, ties to smaller ids."""
    order = np.lexsort((ids, -scores, groups))
    groups = groups[order]
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.zeros(0, np.int64)
    place = np.arange(len(groups)) - np.repeat(starts, np.diff(np.r_[starts, len(groups)]))
    return order[place < n]


def _positives(vectors: DataFrame, every: int, n: int) -> DataFrame:
    """``anchor_id, positives``: each anchor's ``n`` best rows of its label, as an array of (score, id)."""
    is_anchor = F.col("vec_id") % every == 0
    # A label is compared in as many pairs of blocks as its own size asks for.
    sizes = vectors.groupBy("label").agg(F.ceil(F.count("*") / ROW_BLOCK).alias("row_blocks"),
                                         F.ceil(F.count_if(is_anchor) / QUERY_BLOCK).alias("anchor_blocks"))
    sized = vectors.join(sizes.where("anchor_blocks > 0"), "label")
    keys = ["label", "anchor_block", "row_block"]

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s"))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))).select(
            *(F.col(name).alias(name) for name in (*keys, "vec_id", "vector")))

    def best(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
        ids = rows.vec_id.to_numpy()
        for part, scores in _scores(anchors, rows) if len(anchors) and len(rows) else ():
            own = part.vec_id.to_numpy()
            # Only scores that reach a row's n-th best can count; one more makes up for the anchor itself.
            kept = min(n + 1, len(ids))
            anchor, row = np.nonzero(scores >= np.partition(scores, -kept, axis=1)[:, -kept, None])
            other = own[anchor] != ids[row]
            anchor, row = anchor[other], row[other]
            first = _first_of_each(anchor, scores[anchor, row], ids[row], n)
            anchor, row = anchor[first], row[first]
            found.append(pd.DataFrame({"anchor_id": own[anchor], "vec_id": ids[row], "score": scores[anchor, row]}))
        return pd.concat(found)

    scored = dealt(sized.where(is_anchor), "anchor_block", "row_block").groupBy(*keys).cogroup(
        dealt(sized, "row_block", "anchor_block").groupBy(*keys)).applyInPandas(best, "anchor_id long, vec_id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "score", "vec_id"))).alias("positives"))


def hard_negatives(table: DataFrame, every: int, positives: int = 5, negatives: int = 3, lowest: int = 50,
                   highest: int = 95, scale: int = 256, vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows whose ``vec_id`` is divisible by ``every``.  A row's score is
    its inner product with the anchor, of components ``floor(scale * x)``, so scores
    are whole numbers (exact while they fit in a long); ties go to smaller ids.  An
    anchor's positives are its ``positives`` best other rows of its label.  For each,
    the ``negatives`` best rows of other labels are returned that score between
    ``lowest`` and ``highest`` percent of the positive (both included).  Where fewer
    rows qualify, fewer are returned; a negative positive score has no such rows.

    Rows without a label take no part, nor do those that `usable_vectors` leaves out.
    """
    vectors = stored(usable_vectors(table.where(F.col(label).isNotNull()).withColumn("label", F.col(label)), vector, "label").withColumn(
        "vector", F.transform("vector", lambda x: F.floor(scale * x).cast("double"))), "vectors")
    chosen = _positives(vectors, every, positives)
    # Whole scores s with lowest * p <= 100 * s <= highest * p for a positive score p; highest windows first.
    windows = F.transform("positives", lambda p: F.struct(
        p["vec_id"].alias("positive_id"), p["score"].alias("positive_score"),
        F.floor(p["score"] * highest / F.lit(100).cast("decimal(3,0)")).cast("long").alias("upper"),
        F.ceil(p["score"] * lowest / F.lit(100).cast("decimal(3,0)")).cast("long").alias("lower")))
    anchors = stored(vectors.join(chosen.select(F.col("anchor_id").alias("vec_id"), windows.alias("windows")), "vec_id"), "anchors")
    anchors = anchors.withColumns({"uppers": F.transform("windows", lambda w: w["upper"]),
                                   "least": F.array_min(F.transform("windows", lambda w: w["lower"]))})
    n_anchors, n_vectors = anchors.count(), vectors.count()

    def best(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "slot": [], "vec_id": [], "score": []}, dtype=np.int64)]
        ids, labels = rows.vec_id.to_numpy(), rows.label.to_numpy()
        for part, scores in _scores(anchors, rows) if len(anchors) and len(rows) else ():
            uppers = [np.asarray(u) for u in part.uppers]
            inside = (scores <= np.array([u[0] for u in uppers])[:, None]) & (scores >= part.least.to_numpy()[:, None])
            anchor, row = np.nonzero(inside & (part.label.to_numpy()[:, None] != labels))
            scored = scores[anchor, row]
            # A slot is numbered by the windows that begin above it: those of the first so many positives.
            limits = np.full((len(part), positives), np.iinfo(np.int64).min)
            for at, own in enumerate(uppers):
                limits[at, :len(own)] = own
            slot = sum((scored <= limits[anchor, at]).astype(np.int64) for at in range(positives))
            first = _first_of_each(anchor * (positives + 1) + slot, scored, ids[row], negatives)
            found.append(pd.DataFrame({"anchor_id": part.vec_id.to_numpy()[anchor[first]], "slot": slot[first],
                                       "vec_id": ids[row[first]], "score": scored[first]}))
        return pd.concat(found)

    in_slots = compare_blocks(anchors.select("vec_id", "vector", "label", "uppers", "least"), vectors, n_anchors, n_vectors,
                              best, "anchor_id long, slot long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    slots = in_slots.withColumn("place", F.row_number().over(order)).where(F.col("place") <= negatives).groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("slot", (-F.col("score")).alias("below"), "vec_id"))).alias("slots"))
    # Slots come highest first, so a window's best are the first from its own slot on.
    from_window = F.slice(F.filter("slots", lambda s: s["slot"] > F.col("number")), 1, negatives)
    return anchors.select(F.col("vec_id").alias("anchor_id"), F.posexplode("windows").alias("number", "window")).join(
        slots, "anchor_id").select("anchor_id", "window.*", F.posexplode(from_window).alias("place", "found")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("found.vec_id").alias("negative_id"),
        "positive_score", (-F.col("found.below")).alias("negative_score"), "lower").where("negative_score >= lower").drop("lower")
