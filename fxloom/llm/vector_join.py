"""Near-duplicate vectors: exact cosine join by the pigeonhole principle on subspaces.

Unit vectors are rotated and split into blocks of dimensions. A cosine of ``t``
means a squared distance of ``2 - 2 t``, so in at least one of ``k`` blocks the
squared distance is at most a ``k``-th of that. In each block vectors are joined
by the range of their first coordinate; the union of the pairs found is verified on
the whole vectors, and a pair counts in the first block that has it within budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.llm.components import components
from fxloom.llm.store import stored

#: Vectors of one label that meet in a task; larger labels are compared chunk by chunk.
CHUNK = 8192


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _comparable(label: str, vector: str) -> Column:
    """True for rows with a label and a vector of finite numbers that are not all zero; never null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(label).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, least: float = 0.98, blocks: int = 4, vec_id: str = "vec_id",
                 embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of equal labels with a cosine of ``least`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id that links lead to) and ``kept``
    (whether that is the row's own). Rows with a null label, and vectors that are
    null, empty, zero or hold nulls or non-finite numbers, are linked with nothing. Only
    vectors of one length are compared. Ids should be unique. An empty table gives no rows.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
                          F.col(embedding).cast("array<double>").alias("v"))
    usable = rows.where(_comparable("label", "v"))
    # Equal vectors are compared once, under their smallest id.
    groups = stored(usable.groupBy("label", "v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
                    "distinct-vectors")
    chunks = groups.groupBy("label").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    budget = 2 - 2 * least

    def blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once as a member of its cell in every block, and once as a probe of that and both next cells."""
        rotations: dict[int, np.ndarray] = {}
        for batch in batches:
            frame = batch.to_pandas()
            for size, rows in frame.groupby(frame["v"].str.len()):
                turn = rotations.setdefault(size, rotation(size))
                x = np.stack(rows["v"].to_list())
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                turned, k = x @ turn, min(blocks, size)
                for block, part in enumerate(np.array_split(np.arange(size), k)):
                    cell = np.floor(turned[:, part[0]] / (np.sqrt(budget / k) * (1 + 1e-9) + 1e-12)).astype(np.int64)
                    for probe, step in ((False, 0), (True, -1), (True, 0), (True, 1)):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(rows["label"].astype(str)), pa.array(np.full(len(rows), size, np.int64)),
                             pa.array(np.full(len(rows), block, np.int64)), pa.array(cell + step),
                             pa.array(np.full(len(rows), probe)), pa.array(rows["node"].to_numpy()),
                             pa.array(rows["copies"].to_numpy()), pa.array(rows["chunks"].to_numpy()),
                             pa.array([r.tobytes() for r in x])],
                            ["label", "size", "block", "cell", "probe", "node", "copies", "chunks", "unit"])

    kind = dict(groups.dtypes)["node"]
    tiles = groups.join(chunks, "label").mapInArrow(
        blocked, f"label string, size long, block long, cell long, probe boolean, node {kind}, copies long, "
                 "chunks int, unit binary")
    # Members of one chunk meet the probes of every chunk, and the other way round.
    own, every = F.pmod(F.xxhash64("node"), "chunks"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    tiles = (tiles.withColumn("own", own.cast("int")).withColumn("every", every)
             .withColumn("member_chunk", F.when(F.col("probe"), F.col("every")).otherwise(F.col("own")))
             .withColumn("probe_chunk", F.when(F.col("probe"), F.col("own")).otherwise(F.col("every")))
             .drop("own", "every", "chunks"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        """Links per probe, and links that hold together what is connected here."""
        members, probes = tile[~tile["probe"]], tile[tile["probe"]]
        if members.empty or probes.empty:
            return pd.DataFrame({"node": [], "links": [], "other": []})
        size, block = int(tile["size"].iloc[0]), int(tile["block"].iloc[0])
        m, p = (np.frombuffer(b"".join(t["unit"]), np.float64).reshape(-1, size) for t in (members, probes))
        turn, k = rotation(size), min(blocks, size)
        parts = np.array_split(np.arange(size), k)
        ids, own = members["node"].to_numpy(), probes["node"].to_numpy()
        copies, group = members["copies"].to_numpy(), np.arange(len(members))
        out = []
        for start in range(0, len(p), 512):
            near = p[start: start + 512] @ m.T >= least
            near &= own[start: start + 512, None] != ids
            for i in np.flatnonzero(near.any(axis=1)):
                hits = np.flatnonzero(near[i])
                gaps = ((m[hits] - p[start + i]) @ turn) ** 2
                within = np.stack([gaps[:, part].sum(axis=1) for part in parts], axis=1) <= budget / k * (1 + 1e-9)
                hits = hits[np.where(within.any(axis=1), within.argmax(axis=1), 0) == block]
                if not len(hits):
                    continue
                roots = np.unique(group[hits])
                out.append((own[start + i], copies[hits].sum(), ids[roots[0]]))
                if len(roots) > 1:
                    out += [(ids[r], 0, ids[roots[0]]) for r in roots[1:]]
                    group[np.isin(group, roots)] = roots[0]
        return pd.DataFrame(out, columns=["node", "links", "other"])

    found = stored(tiles.groupBy("label", "size", "block", "cell", "member_chunk", "probe_chunk")
                   .applyInPandas(compare, f"node {kind}, links long, other {kind}"), "vector-links")
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))

    per_vector = (groups.join(linked, "node", "left").join(joined, "node", "left")
                  .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("component", "node").alias("component_id")))
    result = usable.join(per_vector, ["label", "v"]).select("vec_id", "n_links", "component_id")
    rest = rows.where(~_comparable("label", "v")).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                         F.col("vec_id").alias("component_id"))
    return result.unionByName(rest).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
