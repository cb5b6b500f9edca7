"""Graph algorithms on a pair of DataFrames: vertices (id) and edges (src, dst[, weight]).

Every algorithm is a driver loop of joins and grouped aggregations. Only a
convergence scalar reaches the driver per round, and the lineage is cut with
reliable checkpoints in the session's checkpoint folder, so a lost executor
recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import checkpoint_root


def _cut(df: DataFrame, round_no: int, every: int = 3) -> DataFrame:
    """Checkpoint every ``every`` rounds (reliably, never locally) to keep plans short."""
    if round_no % every == 0:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def undirected(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) in both directions, self-loops dropped."""
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """(id, in_degree, out_degree) counting every edge row, loops included."""
    out_d = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return out_d.join(in_d, "id", "full").select(
        "id", F.coalesce("in_degree", F.lit(0)).alias("in_degree"), F.coalesce("out_degree", F.lit(0)).alias("out_degree"))


def pagerank(vertices: DataFrame, edges: DataFrame, rounds: int = 10, reset: float = 0.15) -> DataFrame:
    """(id, rank): start at 1.0; each round rank(v) = reset + (1 − reset) · Σ rank(u)/outdeg(u) over u → v.

    Edges are taken distinct and without self-loops. Vertices without in-edges
    get ``reset``; vertices without out-edges pass nothing on.
    """
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    # The weighted edges and the vertex ids do not change between rounds: materialise them once.
    weighted = _cut(e.join(out_deg, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w")), 0)
    ids = _cut(vertices.select("id").distinct(), 0)
    ranks = ids.withColumn("rank", F.lit(1.0))
    for i in range(1, rounds + 1):
        sent = (weighted.join(ranks, weighted["src"] == ranks["id"])
                .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("w")).alias("s")))
        ranks = ids.join(sent, "id", "left").select(
            "id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("s", F.lit(0.0))).alias("rank"))
        ranks = _cut(ranks, i, every=2)
    return ranks


def hops_from(edges: DataFrame, sources: DataFrame, max_hops: int | None = None) -> DataFrame:
    """(source, id, hops): fewest edges from each source to every vertex it reaches (multi-source BFS).

    ``sources`` has one column ``source``. Each round joins only the newest
    frontier with the edges and removes vertices already reached.
    """
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    reached = sources.select("source", F.col("source").alias("id"), F.lit(0).alias("hops"))
    frontier = reached
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        step = (frontier.join(e, frontier["id"] == e["src"])
                .select("source", F.col("dst").alias("id")).distinct()
                .join(reached.select("source", "id"), ["source", "id"], "left_anti")
                .withColumn("hops", F.lit(hop)))
        step = _cut(step, hop, every=1)
        if step.limit(1).count() == 0:
            break
        reached = _cut(reached.unionByName(step), hop, every=2)
        frontier = step
    return reached


def shortest_paths(edges: DataFrame, start: str, end: str, max_hops: int) -> DataFrame:
    """(hops, path) for every shortest path from ``start`` to ``end`` of at most ``max_hops`` edges.

    Distances from the start and to the end are found by BFS first; paths are
    then grown only along edges that stay on some shortest path, so no path
    that cannot finish is ever built.
    """
    spark = edges.sparkSession
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    src = spark.createDataFrame([(start,)], "source string")
    fwd = hops_from(e, src, max_hops).select("id", F.col("hops").alias("df"))
    hit = fwd.where(F.col("id") == end).select("df").first()
    if hit is None:
        return spark.createDataFrame([], "hops int, path array<string>")
    length = int(hit["df"])
    reverse = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    bwd = hops_from(reverse, spark.createDataFrame([(end,)], "source string"), length).select(
        "id", F.col("hops").alias("db"))
    on_path = fwd.join(bwd, "id").where(F.col("df") + F.col("db") == length)
    paths = spark.createDataFrame([(start, [start])], "last string, path array<string>")
    for step in range(1, length + 1):
        layer = on_path.where(F.col("df") == step).select(F.col("id").alias("nxt"))
        paths = (paths.join(e, paths["last"] == e["src"]).join(layer, F.col("dst") == F.col("nxt"))
                 .select(F.col("nxt").alias("last"), F.concat("path", F.array("nxt")).alias("path")))
    return paths.select(F.lit(length).cast("int").alias("hops"), "path")


def weak_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): smallest id of each vertex's connected component, direction ignored.

    Labels shrink to the neighbourhood minimum each round until no label changes.
    """
    e = undirected(edges)
    labels = vertices.select("id").distinct().withColumn("component", F.col("id"))
    i = 0
    while True:
        i += 1
        offered = e.join(labels, e["src"] == labels["id"]).select(F.col("dst").alias("id"), "component")
        new = (labels.unionByName(offered).groupBy("id").agg(F.min("component").alias("component")))
        new = _cut(new, i, every=1)
        changed = new.join(labels.withColumnRenamed("component", "old"), "id").where(
            F.col("component") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def _min_reaching(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, color): smallest id among vertices that reach each vertex (itself included)."""
    color = vertices.select("id", F.col("id").alias("color"))
    i = 0
    while True:
        i += 1
        offered = edges.join(color, edges["src"] == color["id"]).select(F.col("dst").alias("id"), "color")
        new = color.unionByName(offered).groupBy("id").agg(F.min("color").alias("color"))
        new = _cut(new, i, every=1)
        changed = new.join(color.withColumnRenamed("color", "old"), "id").where(
            F.col("color") != F.col("old")).limit(1).count()
        color = new
        if changed == 0:
            return color


def strong_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): smallest id among the vertices both reaching and reached from each vertex.

    Colouring rounds: every remaining vertex takes the smallest id reaching it;
    each colour's root then collects, backwards inside its colour, the vertices
    that reach it, which form its strongly connected component. Those are
    removed and the rest coloured again.
    """
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    remaining = vertices.select("id").distinct()
    done = None
    outer = 0
    while remaining.limit(1).count() > 0:
        outer += 1
        live = e.join(remaining.withColumnRenamed("id", "src"), "src", "left_semi").join(
            remaining.withColumnRenamed("id", "dst"), "dst", "left_semi")
        color = _min_reaching(remaining, live)
        same = (live.join(color.select(F.col("id").alias("src"), F.col("color").alias("cs")), "src")
                .join(color.select(F.col("id").alias("dst"), F.col("color").alias("cd")), "dst")
                .where(F.col("cs") == F.col("cd")).select("src", "dst", F.col("cs").alias("color")))
        member = color.where(F.col("id") == F.col("color")).select("id", F.col("color").alias("component"))
        j = 0
        while True:
            j += 1
            back = (same.join(member.select(F.col("id").alias("dst"), "component"), "dst")
                    .where(F.col("color") == F.col("component"))
                    .select(F.col("src").alias("id"), "component")
                    .join(member.select("id"), "id", "left_anti").distinct())
            back = _cut(back, j, every=1)
            if back.limit(1).count() == 0:
                break
            member = _cut(member.unionByName(back), j, every=2)
        done = member if done is None else _cut(done.unionByName(member), outer, every=1)
        remaining = _cut(remaining.join(member.select("id"), "id", "left_anti"), outer, every=1)
    return done if done is not None else vertices.select("id", F.col("id").alias("component")).limit(0)


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, triangles) in the undirected simple graph.

    Each edge is oriented from the endpoint of lower (degree, id) to the
    higher one, so a vertex only pairs its higher-ranked neighbours: the wedge
    join then touches O(m^1.5) pairs at most, and each triangle is found once.
    """
    e = undirected(edges)
    deg = e.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("d"))
    ranked = (e.join(deg.select(F.col("v").alias("src"), F.col("d").alias("ds")), "src")
              .join(deg.select(F.col("v").alias("dst"), F.col("d").alias("dd")), "dst"))
    oriented = ranked.where((F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst"))))
    o = oriented.select("src", "dst")
    wedges = o.alias("x").join(o.alias("y"), F.col("x.src") == F.col("y.src")).where(F.col("x.dst") != F.col("y.dst"))
    closed = wedges.join(o.alias("z"), (F.col("z.src") == F.col("x.dst")) & (F.col("z.dst") == F.col("y.dst")))
    corners = closed.select(F.explode(F.array(F.col("x.src"), F.col("x.dst"), F.col("y.dst"))).alias("id"))
    counts = corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return vertices.select("id").distinct().join(counts, "id", "left").select(
        "id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))


def label_propagation(vertices: DataFrame, edges: DataFrame, rounds: int = 5) -> DataFrame:
    """(id, label) after ``rounds`` synchronous rounds on the undirected simple graph.

    A vertex takes the label most common among its neighbours' previous
    labels, ties to the smallest label; a vertex without neighbours keeps its own.
    """
    e = undirected(edges)
    labels = vertices.select("id").distinct().withColumn("label", F.col("id"))
    for i in range(1, rounds + 1):
        votes = (e.join(labels, e["src"] == labels["id"]).groupBy(F.col("dst").alias("id"), "label")
                 .agg(F.count(F.lit(1)).alias("n")))
        best = votes.groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("label").alias("l"))).alias("b"))
        labels = (labels.join(best, "id", "left")
                  .select("id", F.coalesce(F.col("b.l"), F.col("label")).alias("label")))
        labels = _cut(labels, i)
    return labels


def least_costs(edges: DataFrame, start: str) -> DataFrame:
    """(id, cost): least total weight from ``start`` over directed edges (src, dst, weight ≥ 0).

    Bellman-Ford by frontier: each round relaxes only edges leaving vertices
    whose cost just improved, until none improves.
    """
    spark = edges.sparkSession
    e = edges.select("src", "dst", "weight")
    best = spark.createDataFrame([(start, 0)], "id string, cost long")
    frontier = best
    i = 0
    while True:
        i += 1
        offers = (frontier.join(e, frontier["id"] == e["src"])
                  .groupBy(F.col("dst").alias("id")).agg(F.min(F.col("cost") + F.col("weight")).alias("offer")))
        improved = (offers.join(best, "id", "left")
                    .where(F.col("cost").isNull() | (F.col("offer") < F.col("cost")))
                    .select("id", F.col("offer").cast("long").alias("cost")))
        improved = _cut(improved, i, every=1)
        if improved.limit(1).count() == 0:
            return best
        best = best.join(improved.select("id"), "id", "left_anti").unionByName(improved)
        best = _cut(best, i, every=1)
        frontier = improved


def triangles(edges: DataFrame) -> DataFrame:
    """(a, b, c) for every triangle of the undirected simple graph, each listed once with a > b > c."""
    e = undirected(edges).where(F.col("src") > F.col("dst"))
    ab = e.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    bc = e.select(F.col("src").alias("b2"), F.col("dst").alias("c"))
    ac = e.select(F.col("src").alias("a3"), F.col("dst").alias("c3"))
    paths = ab.join(bc, F.col("b") == F.col("b2"))
    return paths.join(ac, (F.col("a") == F.col("a3")) & (F.col("c") == F.col("c3"))).select("a", "b", "c")
