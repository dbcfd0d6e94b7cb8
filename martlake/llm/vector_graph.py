"""Near-duplicate embeddings, found with a pruned neighbour graph over overlapping shards.

1. Vectors are dealt to shards around sampled centres. Each belongs to the shards of its
   two nearest centres, so near neighbours meet in at least one shard. Centres that one
   vector could link with share a shard: between them chance would part near copies. A
   shard too large for a task is split around centres of its own, as often as needed.
2. Every shard builds a flat graph: each vector keeps those of its nearest neighbours
   that no closer neighbour already leads to (robust pruning). The adjacency lists of a
   vector from all its shards are united.
3. Searches start at a shard's medoid and walk greedily to the vector searched for;
   from there they widen over neighbours for as long as those are similar enough.
4. Every link found is verified in double precision.
5. Large shards that no centres part are crowds of near copies. Their vectors stay out of
   the graph and are compared with all others, block by block, which counts their links
   exactly. An audit compares the graph's links of some vectors with an exact scan; if
   too many are missing, all vectors are compared this way.

Exact copies are one node of the graph and counted as many.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.scratch import Scratch
from martlake.operators.components import connected_components

SIMILARITY = 0.95
SHARD = 1500  # vectors per shard aimed at
LARGEST = 4 * SHARD  # a larger shard is split again
SAMPLE = 16_384  # vectors that centres are drawn from, at each splitting
DEGREE = 16  # neighbours kept by pruning
POOL = 32  # nearest neighbours that pruning chooses from
OVERLAP = 2  # shards that a vector is dealt to at each splitting
SLACK = 1.2  # how much closer a kept neighbour must be to make another one redundant
BEAM = 16  # best vectors that a greedy walk keeps in view
AUDITED = (256, 4096)  # vectors whose links are compared with an exact scan; the second number if the first have few
AUDITED_LINKS = 200
RECALL = 0.95
BLOCK = 16_384  # vectors that all others are compared with at a time
BLOCK_BYTES = 1 << 26
_NODE = "node long, shard string, vector binary"


def _matrix(column) -> np.ndarray:
    rows = [np.frombuffer(v.as_buffer()) for v in column]
    return np.stack(rows) if rows else np.zeros((0, 0))


def unit_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and the vector at length 1 as packed doubles; NULL where it can't be compared."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for values in batch.column(1):
                x = None if not values.is_valid else values.values.to_numpy(zero_copy_only=False).astype(np.float64)
                ok = x is not None and len(x) > 0 and np.isfinite(x).all() and np.abs(x).max() > 0
                x = x / np.abs(x).max() if ok else None  # so that squares neither vanish nor overflow
                out.append((x / np.linalg.norm(x)).tobytes() if ok else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["vec_id", "vector"])

    return rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        scale, "vec_id long, vector binary"
    )


def centres(sample: np.ndarray, count: int, seed: int = 5) -> np.ndarray:
    """Centres of ``count`` clusters of unit vectors, by a few rounds of k-means."""
    found = sample[np.random.default_rng(seed).choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(4):
        nearest = np.concatenate([(sample[i : i + 2048] @ found.T).argmax(axis=1) for i in range(0, len(sample), 2048)])
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), found)
    return found


def joined(found: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The centres ordered by group, and where each group starts.

    Centres belong to one group if a vector can be similar enough to both, or if others
    connect them that way.
    """
    least = 2 * similarity**2 - 1  # the cosine of twice the angle
    group = np.arange(len(found))
    for centre in found:
        _merge(group, group[found @ centre >= least])
    order = np.argsort(group, kind="stable")
    return found[order], np.unique(group[order], return_index=True)[1]


def _merge(labels: np.ndarray, met: np.ndarray) -> None:
    """Give everything that has one of the labels ``met`` the smallest of them."""
    if len(met) and (met != met[0]).any():
        met = np.unique(met)
        labels[np.isin(labels, met)] = met[0]


def deal_to_shards(nodes: DataFrame, scratch: Scratch, similarity: float) -> tuple[DataFrame, list[str]]:
    """(node, shard, vector), and the names of large shards that no centres part.

    A node has ``OVERLAP`` rows at most per splitting of its shard.
    """
    dealt = nodes.select("node", F.lit("").alias("shard"), "vector")
    level, before, crowded = 0, {}, []
    while True:
        large = dealt.groupBy("shard").count().filter(F.col("count") > LARGEST).collect()
        wanted = {r.shard: r["count"] for r in large if r.shard not in crowded}
        # A shard that keeps most of what it was split from would be copied again and again.
        stuck = [s for s, n in wanted.items() if s in before or 2 * n > before.get(s.rpartition("/")[0], 2 * n)]
        crowded += stuck
        wanted = {s: n for s, n in wanted.items() if s not in stuck}
        if not wanted:
            return dealt, crowded
        kept, table = SAMPLE // len(wanted) + 64, {}
        chances = F.create_map(*[F.lit(x) for s, n in wanted.items() for x in (s, kept / n)])
        sample = dealt.filter(F.col("shard").isin(list(wanted))).filter(
            F.pmod(F.xxhash64("node", F.lit(level)), F.lit(1 << 20)) < F.element_at(chances, F.col("shard")) * (1 << 20)
        )
        for shard, group in _grouped(sample.select("shard", "vector").toLocalIterator()):
            table[shard] = joined(centres(np.stack(group), -(-wanted[shard] // SHARD)), similarity)
        shared = nodes.sparkSession.sparkContext.broadcast(table)  # at most one centre per sampled vector

        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, names, vectors = [], [], _matrix(batch.column(2))
                shards = np.array(batch.column(1).to_pylist(), dtype=object)
                for shard in set(shards):
                    at = np.flatnonzero(shards == shard)
                    if shard not in shared.value or len(shared.value[shard][1]) < 2:
                        rows.append(at)
                        names += [shard] * len(at)
                        continue
                    middle, starts = shared.value[shard]
                    near = np.maximum.reduceat(vectors[at] @ middle.T, starts, axis=1)
                    width = min(OVERLAP, near.shape[1])
                    for column in np.argpartition(-near, width - 1, axis=1)[:, :width].T:
                        rows.append(at)
                        names += [f"{shard}/{c}" for c in column]
                if rows:
                    picked = batch.take(pa.array(np.concatenate(rows)))
                    yield pa.RecordBatch.from_arrays([picked.column(0), pa.array(names), picked.column(2)], ["node", "shard", "vector"])

        level += 1
        before = wanted
        dealt = scratch.write(f"shards-{level}", dealt.select("node", "shard", "vector").mapInArrow(split, _NODE))


def _grouped(rows) -> list[tuple[str, list[np.ndarray]]]:
    found: dict[str, list[np.ndarray]] = {}
    for row in rows:
        found.setdefault(row.shard, []).append(np.frombuffer(row.vector))
    return sorted(found.items())


def pruned_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbours of every vector: near ones, none of them reached sooner through another, and back links."""
    n = len(vectors)
    pool, links = min(POOL, n - 1), [[] for _ in range(n)]
    for at in range(0, n if pool > 0 else 0, 512):
        near = vectors[at : at + 512] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -2
        best = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, axis=1), axis=1, kind="stable"), axis=1)
        away = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, best, axis=1), 0))
        among = np.sqrt(np.maximum(2 - 2 * np.einsum("nik,njk->nij", vectors[best], vectors[best]), 0))
        alive, kept = np.ones_like(best, dtype=bool), np.zeros_like(best, dtype=bool)
        for k in range(pool):
            take = alive[:, k] & (kept.sum(axis=1) < DEGREE)
            kept[take, k] = True
            alive &= ~(take[:, None] & (SLACK * among[:, k] <= away))
        for i, (row, keep) in enumerate(zip(best, kept)):
            for j in row[keep]:
                links[at + i].append(j)
                links[j].append(at + i)
    return [np.unique(np.array(x, dtype=np.int64)) for x in links]


def range_search(vectors: np.ndarray, graph: list[np.ndarray], similarity: float) -> list[np.ndarray]:
    """For every vector, the positions of all others found at ``similarity`` or more."""
    start = int((vectors @ vectors.mean(axis=0)).argmax())  # the medoid
    width = max(map(len, graph), default=0)
    n, found = len(vectors), []
    table = np.full((n, width + 1), -1)
    for i, near in enumerate(graph):
        table[i, : len(near)] = near
        table[i, -1] = i
    for at in range(0, n, 256):
        wanted = vectors[at : at + 256]
        rows = np.arange(len(wanted))[:, None]
        seen = np.zeros((len(wanted), n), dtype=bool)  # already walked on from
        view = np.full((len(wanted), 1), start)
        while True:  # all walks of the block take a step at a time
            score = np.einsum("nk,nwk->nw", wanted, vectors[view])
            score[(view < 0)] = -3
            fresh = np.where(seen[rows, np.maximum(view, 0)] | (view < 0), -3, score)
            step = fresh.argmax(axis=1)
            moving = fresh[np.arange(len(wanted)), step] > -3
            if not moving.any():
                break
            node = view[np.arange(len(wanted)), step]
            seen[np.flatnonzero(moving), node[moving]] = True
            wider = np.concatenate([view, np.where(moving[:, None], table[node], -1)], axis=1)
            wider = np.sort(wider, axis=1)
            wider[:, 1:][wider[:, 1:] == wider[:, :-1]] = -1
            score = np.where(wider < 0, -3, np.einsum("nk,nwk->nw", wanted, vectors[wider]))
            best = np.argsort(-score, axis=1, kind="stable")[:, :BEAM]
            view = np.take_along_axis(wider, best, axis=1)
        for i in range(len(wanted)):
            inside = view[i][view[i] >= 0]
            inside = inside[vectors[inside] @ wanted[i] >= similarity]
            held = set(inside.tolist()) | {at + i}
            edge = np.array(sorted(held))
            while len(edge):  # widen as long as new neighbours are similar enough
                near = np.unique(table[edge])
                near = np.array([j for j in near.tolist() if j >= 0 and j not in held], dtype=np.int64)
                edge = near[vectors[near] @ wanted[i] >= similarity] if len(near) else near
                held.update(edge.tolist())
            found.append(np.array(sorted(held - {at + i}), dtype=np.int64))
    return found


def _search(nodes: DataFrame, shards: DataFrame, scratch: Scratch, similarity: float) -> DataFrame:
    """(node, links, root): vectors linked to each node and a node of its component, row by row of its shards."""

    def build(table: pa.Table) -> pa.Table:
        names = table["node"].to_numpy()
        graph = pruned_graph(_matrix(table["vector"]))
        return pa.table({"node": names, "near": pa.array([names[g] for g in graph], pa.list_(pa.int64()))})

    united = shards.select("node", "shard", "vector").groupBy("shard").applyInArrow(build, "node long, near array<long>")
    united = united.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    homes = shards.groupBy("node").agg(F.array_sort(F.collect_set("shard")).alias("homes"))
    ready = scratch.write("graph", shards.join(united, "node").join(homes, "node"))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        names, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        vectors, homes, shard = _matrix(table["vector"]), table["homes"].to_pylist(), table["shard"][0].as_py()
        graph = []
        for near in table["near"].to_pylist():
            near = np.sort(np.array(near, dtype=np.int64))
            at = np.minimum(np.searchsorted(names, near), len(names) - 1)
            graph.append(at[names[at] == near])  # neighbours in other shards are searched for there
        root, links = np.arange(len(names)), np.zeros(len(names), dtype=np.int64)
        several = [len(h) > 1 for h in homes]
        for i, found in enumerate(range_search(vectors, graph, similarity)):
            # A pair that meets in several shards counts in the first of them.
            links[i] = sum(
                copies[j] for j in found.tolist()
                if not (several[i] and several[j]) or min(set(homes[i]) & set(homes[j])) == shard
            )
            for j in found.tolist():
                a, b = i, j
                while root[a] != a:
                    root[a] = root[root[a]]
                    a = root[a]
                while root[b] != b:
                    root[b] = root[root[b]]
                    b = root[b]
                root[max(a, b)] = min(a, b)
        for i in range(len(root)):
            root[i] = root[root[i]]
        return pa.table({"node": names, "links": links, "root": names[root]})

    return scratch.write("found", ready.join(nodes.select("node", "copies"), "node").groupBy("shard").applyInArrow(
        search, "node long, links long, root long"
    ))


def _compare(nodes: DataFrame, scratch: Scratch, name: str, similarity: float) -> DataFrame:
    """(node, links, root) like the search, exact for every link that a crowded node has part in.

    ``nodes`` has node, vector, copies and crowded. The crowded ones are shared block by
    block, and every task compares its own nodes with the block. A pair is never a row:
    tasks add up links and join what is connected. Nodes without such links have no row.
    """
    crowd = nodes.filter("crowded")
    size = crowd.agg(F.count("*"), F.max(F.length("vector"))).first()
    blocks = -(-size[0] // max(min(BLOCK, BLOCK_BYTES // (size[1] or 1)), 1))
    parts = []
    for number in range(blocks):
        block = crowd.filter(F.pmod(F.xxhash64("node"), F.lit(blocks)) == number).select("node", "vector", "copies").toArrow()
        if not block.num_rows:
            continue
        block = block.sort_by("node").combine_chunks()
        shared = nodes.sparkSession.sparkContext.broadcast(
            (block["node"].to_numpy(), _matrix(block["vector"]), block["copies"].to_numpy().astype(np.float64))
        )

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, vectors, copies = shared.value
            outside, label = np.zeros(len(names)), np.arange(len(names))  # links with nodes that are in no block
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    rows = batch.slice(at, 256)
                    own, crowded = rows.column(0).to_numpy(), rows.column(3).to_numpy(zero_copy_only=False)
                    near = _matrix(rows.column(1)) @ vectors.T >= similarity
                    place = np.minimum(np.searchsorted(names, own), len(names) - 1)
                    near[np.arange(len(own)), place] &= names[place] != own
                    some = np.flatnonzero(near.any(axis=1))
                    if not len(some):
                        continue
                    near = near[some]
                    for row in near:
                        _merge(label, label[row])
                    weights = np.where(crowded[some], 0, rows.column(2).to_numpy()[some]).astype(np.float64)
                    outside += weights @ near
                    yield _links(own[some], near @ copies, names[near.argmax(axis=1)])
            told = np.flatnonzero((outside > 0) | (label != np.arange(len(names))))
            yield _links(names[told], outside[told], names[label[told]])

        parts.append(scratch.write(f"{name}-{number}", nodes.select("node", "vector", "copies", "crowded").mapInArrow(
            scan, "node long, links long, root long"
        )))
    return reduce(DataFrame.unionByName, parts)


def _links(node: np.ndarray, links: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(links.astype(np.int64)), pa.array(root)], ["node", "links", "root"])


def _recall(nodes: DataFrame, found: DataFrame, similarity: float) -> float:
    """Share of the links of some vectors, as an exact scan has them, that the search found."""
    for drawn in AUDITED:
        held, true = _audit(nodes, found, similarity, drawn)
        if true >= AUDITED_LINKS:
            break
    return held / true if true else 1.0


def _audit(nodes: DataFrame, found: DataFrame, similarity: float, drawn: int) -> tuple[int, int]:
    """Links found, and links there are, of ``drawn`` vectors."""
    some = nodes.orderBy(F.xxhash64("node")).limit(drawn).select("node", "vector").collect()
    if not some:
        return 0, 0
    names, wanted = [r.node for r in some], np.stack([np.frombuffer(r.vector) for r in some])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            total += (_matrix(batch.column(0)) @ wanted.T >= similarity).T @ batch.column(1).to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(total)], ["node", "near"])

    true = nodes.select("vector", "copies").mapInArrow(scan, "node long, near long").groupBy("node").agg(F.sum("near").alias("near"))
    own = nodes.select("node", "copies")
    held = found.groupBy("node").agg(F.sum("links").alias("links"))
    row = true.join(held, "node").join(own, "node").agg(
        F.sum(F.least("links", F.col("near") - F.col("copies"))), F.sum(F.col("near") - F.col("copies"))
    ).first()
    return row[0] or 0, row[1] or 0


def _compare_few(table: pa.Table, similarity: float) -> pa.Table:
    """(node, links, root) of vectors that fit one task, by comparing them all."""
    names, vectors, copies = table["node"].to_numpy(), _matrix(table["vector"]), table["copies"].to_numpy()
    links, label = np.zeros(len(names), dtype=np.int64), np.arange(len(names))
    for at in range(0, len(names), 256):
        near = vectors[at : at + 256] @ vectors.T >= similarity
        own = np.arange(len(near))
        near[own, at + own] = False
        links[at : at + 256] = near @ copies
        near[own, at + own] = True
        for row in near:
            _merge(label, label[row])
    return pa.table({"node": names, "links": links, "root": names[label]})


def _graph_links(nodes: DataFrame, similarity: float) -> DataFrame:
    """(node, links, root) of vectors of one length, through the graph."""
    scratch = Scratch(nodes.sparkSession, "vector-graph")
    shards, crowded = deal_to_shards(nodes, scratch, similarity)
    rest, parts = nodes, []
    if crowded:
        crowd = scratch.write("crowd", shards.filter(F.col("shard").isin(crowded)).select("node").distinct())
        marked = scratch.write("marked", nodes.join(crowd.withColumn("crowded", F.lit(True)), "node", "left").select(
            *nodes.columns, F.coalesce("crowded", F.lit(False)).alias("crowded")
        ))
        parts.append(_compare(marked, scratch, "crowd-links", similarity))
        rest, shards = marked.filter("not crowded").drop("crowded"), shards.join(crowd, "node", "left_anti")
    found = _search(rest, shards, scratch, similarity)
    if _recall(rest, found, similarity) < RECALL:
        found = _compare(rest.withColumn("crowded", F.lit(True)), scratch, "all-links", similarity)
    return reduce(DataFrame.unionByName, parts, found)


def near_duplicates(rows: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``rows`` has vec_id and embedding. A link joins two vectors whose cosine is
    ``similarity`` or more; ``component_id`` is the smallest vec_id reachable by links and
    ``kept`` marks that vector. Vectors that are NULL, empty, zero or hold NULL or
    non-finite parts link with nothing, and vectors of different lengths not with each
    other. A row without a vec_id has no links and no component. Other columns are ignored.

    Each length that many vectors have gets a graph; the vectors of a rare length fit one
    task, which compares them all.
    """
    scratch = Scratch(rows.sparkSession, "vector-graph")
    units = scratch.write("units", unit_vectors(rows))
    comparable = units.filter("vector is not null and vec_id is not null")
    nodes = scratch.write("nodes", comparable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    length = F.length("vector")
    lengths = nodes.groupBy(length.alias("l")).count()
    most = lengths.orderBy(F.desc("count"), "l").first()
    common = {most.l if most else 0} | {r.l for r in lengths.filter(F.col("count") > LARGEST).collect()}
    found = nodes.filter(~length.isin(common)).groupBy(length).applyInArrow(
        lambda table: _compare_few(table, similarity), "node long, links long, root long"
    )
    found = scratch.write("links", reduce(
        DataFrame.unionByName, [_graph_links(nodes.filter(length == size), similarity) for size in sorted(common)], found
    ))
    components = connected_components(found.filter("node != root"), "node", "root")
    results = nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(components, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")
    )
    known = F.col("vec_id").isNotNull()
    component = F.when(known, F.coalesce("component", "vec_id"))
    return units.join(results, "vector", "left").select(
        "vec_id", F.when(known & F.col("links").isNotNull(), F.col("links")).otherwise(0).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
