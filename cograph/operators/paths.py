"""Shortest distances, shortest paths and reachability as DataFrame rounds.

Relaxation (Bellman-Ford) is expressed as repeated Spark jobs:

* the edge list is reduced to its least weight per (src, dst) -- parallel
  edges never matter for distances -- and cached;
* the state holds only reached vertices; a round joins the *frontier*
  (vertices improved in the previous round) with the edges, keeps the best
  candidate per target (a partial-then-final aggregation, so hub targets
  are combined on the map side) and looks up whether it is an improvement;
* every round writes only what it improved, as parquet in the shared work
  folder, which cuts the lineage and lets a lost executor re-read instead of
  recompute (``_Reached``);
* the loop ends when a round improves nothing.

Edges are cached once (``EdgeStore``).  A small frontier (its size in bytes
is measured while the previous round's state is written) is broadcast
against them.  The first frontier too large for that switches to a second
layout: hub sources stay spread and meet a broadcast of the frontier's hub
rows, the rest is hash-partitioned by source and cached, so a large frontier
is the only side shuffled.

Candidates are compared as ``(dist, hops, path)``: least weight, then fewest
edges, then the least id list element by element.  Prefixes of optimal paths
are optimal under this order, so keeping only the best candidate per vertex
is exact.

Routes are only compared along edges that lie on a shortest path: a first
search finds the distances, for which a hash aggregation of plain numbers is
enough, and a second one goes over the few edges that attain them (``_search``).

Negative cycles: a cycle needs a negative edge into a vertex with out-edges;
where there is none, nothing is checked.  Otherwise each vertex remembers from
where it was last improved, once the search has gone on for eight rounds; most
searches have done nearly all of their work by then.  These parent links form a
cycle only if it has negative total weight, and with a reachable negative cycle
they soon do, so they are searched after 16, 32, ... rounds.  An improving path
that repeats a vertex, or a distance below the sum of all negative weights,
proves one too.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cograph.operators.graph import START, in_row_counts, vertices
from cograph.session import remove_own_path, save_table, scratch_path
from cograph.sources.tables import counted_edges

# Frontier size up to which it is broadcast to the edge partitions.
BROADCAST_FRONTIER_BYTES = 64 * 1024 * 1024
# Least out-degree for a source to count as a hub, whatever the edge count.
HUB_FLOOR = 10_000
# Improvements that may pile up before the state is laid out anew.
SETTLE_ROWS = 200_000
# Rounds after which parent links are kept; they are searched for a cycle at each later power of two.
_ROUNDS_WITHOUT_PARENTS = 8


class NegativeCycleError(RuntimeError):
    """A cycle of negative total weight is reachable, so distances are undefined."""


def least_weight_edges(edges: DataFrame) -> DataFrame:
    """Counted edges folded to ``(src, dst, w)``, ``w`` the least weight as BIGINT."""
    return (counted_edges(edges).groupBy("src", "dst")
            .agg(F.min("weight").cast("bigint").alias("w")))


def _seed(edges: DataFrame, starts: list[str], **values) -> DataFrame:
    """One state row per start that is a vertex of ``edges``.

    Only rows touching a start are read (the filter reaches the scan), not
    the whole vertex set.
    """
    touching = counted_edges(edges).where(F.col("src").isin(starts) | F.col("dst").isin(starts))
    present = (touching.select(F.explode(F.array("src", "dst")).alias("node"))
               .where(F.col("node").isin(starts)).distinct())
    return present.select("node", *[v.alias(k) for k, v in values.items()])


class EdgeStore:
    """Edges laid out for repeated joins with a frontier on ``src``, and on ``start`` if every start has its own edges.

    The edges are cached once.  A small frontier (measured bytes) is
    broadcast and the cached edges are streamed where they lie, so a hub
    source holding a large share of all edges causes no skewed task.

    The first frontier too large to broadcast triggers a second layout.
    Sources with more than ``E / (4 * partitions)`` out-edges are hubs --
    at most ``4 * partitions`` of them, a small bounded list of ids.  Hub
    edges stay spread and meet a broadcast of the frontier's hub rows (one
    row per hub at most); all other edges are hash-partitioned by source and
    cached, so from then on a large frontier is the only side shuffled.
    """

    def __init__(self, edges: DataFrame, hub_floor: int | None = None):
        self.on = [c for c in ("start", "src") if c in edges.columns]
        self.base = edges.persist(StorageLevel.MEMORY_AND_DISK)
        neg = F.sum(F.when(F.col("w") < 0, F.col("w"))) if "w" in edges.columns else F.lit(0)
        totals = self.base.agg(F.count(F.lit(1)).alias("n"), neg.alias("neg")).first()
        self.total, self.negative_sum = int(totals["n"]), int(totals["neg"] or 0)
        self.hub_floor = HUB_FLOOR if hub_floor is None else hub_floor
        self._layout = None

    def _partitioned(self):
        if self._layout is None:
            spark = self.base.sparkSession
            parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
            threshold = max(self.hub_floor, -(-self.total // (4 * parts)))
            degree = self.base.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
            # Bounded by 4 * partitions ids, by the threshold above.
            hubs = [r["src"] for r in degree.where(F.col("n") >= threshold).select("src").collect()]
            is_hub = F.col("src").isin(hubs) if hubs else F.lit(False)
            others = (self.base.where(~is_hub).repartition(parts, "src")
                      .persist(StorageLevel.MEMORY_AND_DISK))
            self._layout = (is_hub, self.base.where(is_hub), others)
        return self._layout

    def join(self, frontier: DataFrame, frontier_bytes: int) -> DataFrame:
        """``frontier`` (with ``src``) joined with its out-edges."""
        if frontier_bytes <= BROADCAST_FRONTIER_BYTES:
            return F.broadcast(frontier).join(self.base, self.on)
        is_hub, hub_edges, others = self._partitioned()
        return (F.broadcast(frontier.where(is_hub)).join(hub_edges, self.on)
                .unionByName(frontier.where(~is_hub).join(others, self.on)))

    def may_cycle(self) -> bool:
        """Whether a negative edge leads to a vertex with out-edges, without which no negative cycle exists."""
        if not self.negative_sum:
            return False
        into = self.base.where(F.col("w") < 0).select(F.col("dst").alias("src")).distinct()
        return bool(into.join(self.base.select("src"), "src", "left_semi").head(1))

    def release(self) -> None:
        if self._layout is not None:
            self._layout[2].unpersist()
        self.base.unpersist()


class _Mode:
    """How a state row is extended along an edge and how candidates compare."""

    fields: list[str]

    def extend(self) -> list[Column]:
        raise NotImplementedError

    def beats(self) -> Column:
        """Whether a candidate replaces the values in the ``_old_`` columns."""
        return F.struct(*self.fields) < F.struct(*[F.col("_old_" + f).alias(f) for f in self.fields])


class _DistMode(_Mode):
    fields = ["dist"]

    def extend(self):
        return [(F.col("dist") + F.col("w")).alias("dist")]


class _PathMode(_Mode):
    fields = ["dist", "hops", "path"]

    def extend(self):
        return [(F.col("dist") + F.col("w")).alias("dist"), (F.col("hops") + 1).alias("hops"),
                F.concat(F.col("path"), F.array(F.col("dst"))).alias("path")]


class _StrictPathMode(_PathMode):
    """Paths that only give way to a smaller distance, not to a shorter or lesser route of the same one."""

    def beats(self):
        return F.col("dist") < F.col("_old_dist")


class _SourceMode(_Mode):
    fields = ["dist", "source"]

    def extend(self):
        return [(F.col("dist") + F.col("w")).alias("dist"), F.col("source")]


class _Reached:
    """The best row of every vertex, kept as a log of improvements.

    A round appends only the rows it improved.  To look vertices up, the log
    is read in two parts.  The settled part lies in memory, hash-partitioned
    and sorted by vertex, so that it meets the candidates of a round without
    being shuffled or written again.  Rows written since then are few; once
    they exceed a quarter of the settled ones, everything is settled anew.
    The files of the log stay, so a lost executor reads them again.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], values: list[str]):
        self.spark, self.root, self.keys, self.values = spark, root, keys, values
        self.rounds, self.schema = 0, None
        self.settled, self.settled_rows, self.settled_rounds, self.recent_rows = None, 0, 0, 0

    def append(self, rows: DataFrame, stats: list[Column], label: str) -> dict:
        """Write one round's improvements; ``stats`` are measured by the same job."""
        seen = Observation(f"{label}-round-{self.rounds}")
        rows.observe(seen, *stats).write.parquet(f"{self.root}/r{self.rounds}")
        self.schema = rows.schema  # a column that came later is null in earlier rounds
        self.rounds += 1
        found = seen.get
        self.recent_rows += found["n"]
        return found

    def log(self, first: int = 0) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/r{k}" for k in range(first, self.rounds)])

    def least(self, rows: DataFrame, *more: str) -> DataFrame:
        """The best of several rows per vertex, in the columns ``values`` and ``more``."""
        values = [*self.values, *more]
        if len(values) == 1:
            return rows.groupBy(*self.keys).agg(F.min(values[0]).alias(values[0]))
        return rows.groupBy(*self.keys).agg(F.min(F.struct(*values)).alias("_best")).select(*self.keys, "_best.*")

    def _settle(self) -> None:
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        before, self.settled = self.settled, self.least(self.log().repartition(parts, *self.keys)).sortWithinPartitions(*self.keys).persist(
            StorageLevel.MEMORY_AND_DISK)
        self.settled_rows, self.settled_rounds, self.recent_rows = self.settled.count(), self.rounds, 0
        if before is not None:
            before.unpersist()

    def with_known(self, candidates: DataFrame) -> DataFrame:
        """``candidates`` with the best values known so far as ``_old_`` columns, null for new vertices."""
        if self.recent_rows > max(SETTLE_ROWS, self.settled_rows // 4):
            self._settle()
        parts = [] if self.settled is None else [self.settled]
        if self.recent_rows:
            parts.insert(0, self.least(self.log(self.settled_rounds)))
        out = candidates
        for i, part in enumerate(parts):
            out = out.join(part.select(*self.keys, *[F.col(v).alias(f"_known{i}_{v}") for v in self.values]), self.keys, "left")
        return out.select(*candidates.columns, *[
            F.coalesce(*[F.col(f"_known{i}_{v}") for i in range(len(parts))]).alias(f"_old_{v}") for v in self.values])

    def current(self, *more: str) -> DataFrame:
        """(keys, values, more): the best row of every vertex reached."""
        return self.least(self.log(), *more)

    def release(self) -> None:
        if self.settled is not None:
            self.settled.unpersist()


def _has_parent_cycle(state: DataFrame, keys: list[str]) -> bool:
    """Whether following ``parent`` from some vertex of ``state`` never ends.

    Pointer jumping: each step doubles the distance looked ahead and keeps
    only vertices that have not run out of parents.  Other keys than ``node``
    belong to separate searches.
    """
    spark, root = state.sparkSession, scratch_path(state.sparkSession, "parents")
    others = [k for k in keys if k != "node"]
    links = state.where(F.col("parent").isNotNull()).select(*keys, "parent")
    ahead, rows = 1, None
    while rows is None or ahead <= 2 * rows:
        links.write.parquet(f"{root}/{ahead}")
        links = spark.read.parquet(f"{root}/{ahead}")
        rows = links.count() if rows is None else rows
        if not links.head(1):
            break
        following = links.select(*others, F.col("node").alias("parent"), F.col("parent").alias("_next"))
        links = links.join(following, [*others, "parent"]).select(*keys, F.col("_next").alias("parent"))
        ahead *= 2
    remove_own_path(spark, root)
    return ahead > 2 * rows


def _relax(spark: SparkSession, wedges: DataFrame, seeds: DataFrame, mode: _Mode, *, keys: list[str] | None = None,
           max_rounds: int | None = None, check_cycles: bool = True, repeat_check: bool = True,
           label: str = "relax") -> tuple[DataFrame, bool]:
    """Run relaxation rounds from ``seeds``; return (state, negative_cycle_found).

    ``wedges`` is ``(src, dst, w)``.  The returned state has ``keys`` and the
    mode's fields for every vertex the rounds reached.  Keys beside ``node``
    keep several searches over the same edges apart.  With ``check_cycles``
    the loop stops as soon as a reachable negative cycle is proven.
    ``repeat_check`` treats an improving path that repeats a vertex as such a
    proof; it only holds when seeds carry no stored routes of their own.
    """
    keys = keys or ["node"]
    fields = mode.fields
    store = EdgeStore(wedges)
    check_cycles = check_cycles and store.may_cycle()
    reached = _Reached(spark, scratch_path(spark, label), keys, fields)

    size = F.octet_length("node") + 32
    if "path" in fields:
        size = size + F.octet_length(F.array_join("path", "")) + 8 * F.size("path")
    if "source" in fields:
        size = size + F.octet_length("source")
    fresh = F.col("_fresh")
    stats = [F.count(F.lit(1)).alias("n"), F.count(F.when(fresh, 1)).alias("fresh"), F.min("dist").alias("low"),
             F.sum(F.when(fresh, size)).alias("bytes")]
    if "path" in fields and check_cycles and repeat_check:
        stats.append(F.max(F.when(F.size(F.array_distinct("path")) < F.size("path"), 1)).alias("repeats"))

    # Seeds marked inactive already hold settled values: they are looked up, but offer nothing.
    first = F.col("_active") if "_active" in seeds.columns else F.lit(True)
    last = reached.append(seeds.select(*keys, *fields, first.alias("_fresh")), stats, label)
    bound = store.negative_sum + min(int(last["low"] or 0), 0)
    rounds, cycle = 0, False
    while last["fresh"] and (max_rounds is None or rounds < max_rounds):
        frontier = reached.log(rounds).where("_fresh").select(
            *[F.col(k).alias("src" if k == "node" else k) for k in keys], *fields)
        parent = ["parent"] if check_cycles and rounds >= _ROUNDS_WITHOUT_PARENTS else []
        offers = store.join(frontier, last["bytes"]).select(
            *[F.col("dst").alias(k) if k == "node" else F.col(k) for k in keys], *mode.extend(), *[F.col("src").alias(p) for p in parent])
        offers = reached.with_known(reached.least(offers, *parent))
        better = F.col("_old_dist").isNull() | mode.beats()
        last = reached.append(offers.where(better).select(*keys, *fields, F.lit(True).alias("_fresh"), *parent), stats, label)
        rounds += 1
        if check_cycles and last["fresh"]:
            search = parent and rounds & (rounds - 1) == 0
            if (last["low"] < bound or repeat_check and last.get("repeats")
                    or search and _has_parent_cycle(reached.current("parent"), keys)):
                cycle = True
                break
    store.release()
    reached.release()
    return reached.current().select(*keys, *fields), cycle


def _search(edges: DataFrame, seeds: DataFrame, mode: _Mode, what: str, keys: list[str] | None = None, label: str = "search") -> DataFrame:
    """The best row (keys and the fields of ``mode``) of every vertex that ``seeds`` reach; fails on a negative cycle reachable from ``what``.

    Distances come first.  Whatever else ``mode`` compares is then carried only
    along edges that attain the distance of their target: every shortest path
    consists of such edges, and there are few more of them than vertices.
    """
    spark, keys = edges.sparkSession, keys or ["node"]
    wedges = save_table(least_weight_edges(edges), scratch_path(spark, f"{label}-edges"))
    reached, cycle = _relax(spark, wedges, seeds.select(*keys, "dist"), _DistMode(), keys=keys, label=f"{label}-distances")
    _require_no_cycle(cycle, what)
    reached = save_table(reached, scratch_path(spark, f"{label}-reached"))
    others = [k for k in keys if k != "node"]
    at = lambda end: reached.select(*others, F.col("node").alias(end), F.col("dist").alias(f"_{end}_dist"))
    shortest = (wedges.join(at("src"), "src").join(at("dst"), [*others, "dst"])
                .where(F.col("_src_dist") + F.col("w") == F.col("_dst_dist")).select(*others, "src", "dst", "w"))
    return _relax(spark, shortest, seeds, mode, keys=keys, check_cycles=False, label=label)[0]


def _require_no_cycle(cycle: bool, what: str) -> None:
    if cycle:
        raise NegativeCycleError(f"a negative cycle is reachable from {what}; distances are undefined")


def least_label(links: DataFrame, labels: DataFrame, label: str = "labels") -> DataFrame:
    """(node, label): the least label of all vertices that reach each vertex of ``links`` (src, dst), its own included.

    ``labels`` is ``(node, label)`` with a BIGINT label for every vertex.  A
    label is a distance over edges without weight, so a round passes on and
    writes only those that fell.
    """
    state, _ = _relax(links.sparkSession, links.withColumn("w", F.lit(0).cast("bigint")), labels.withColumnRenamed("label", "dist"),
                      _DistMode(), label=label)
    return state.select("node", F.col("dist").alias("label"))


def relax_from(edges: DataFrame, seeds: DataFrame, *, repeat_check: bool = True,
               label: str = "relax") -> DataFrame:
    """Shortest (dist, hops, path) from seed states ``(node, dist, hops, path)``.

    ``edges`` is ``(src, dst, weight)``; every seed is a source that already
    has a distance and route.  Returns the reached vertices; fails on a
    negative cycle reachable from a seed.
    """
    state, cycle = _relax(edges.sparkSession, least_weight_edges(edges), seeds, _PathMode(),
                          repeat_check=repeat_check, label=label)
    _require_no_cycle(cycle, "a stored distance")
    return state.select("node", "dist", "hops", "path")


def update_distances(wedges: DataFrame, known: DataFrame, label: str = "update") -> DataFrame:
    """Carry known distances ``(node, dist, _active)`` to the new optimum.

    Used when edges are added: current distances are upper bounds that real
    walks attain, so relaxing from the vertices marked ``_active`` (those the
    new edges improved) reaches the new least distances.  ``wedges`` is
    ``(src, dst, w)`` and may hold parallel edges.  Returns the reached
    ``(node, dist)``; fails on a reachable negative cycle.
    """
    state, cycle = _relax(wedges.sparkSession, wedges, known, _DistMode(), label=label)
    _require_no_cycle(cycle, "the start")
    return state.select("node", "dist")


def reached_distances(edges: DataFrame, start: str = START) -> DataFrame:
    """(node, dist) of every vertex reachable from ``start``; fails on a negative cycle."""
    spark = edges.sparkSession
    seeds = _seed(edges, [start], dist=F.lit(0).cast("bigint"))
    state, cycle = _relax(spark, least_weight_edges(edges), seeds, _DistMode(), label="distances")
    _require_no_cycle(cycle, start)
    return state.select("node", "dist")


def shortest_distances(edges: DataFrame, start: str = START) -> DataFrame:
    """Every vertex with its least total weight from ``start``; NULL if unreachable."""
    reached = reached_distances(edges, start)
    return vertices(edges).join(reached, "node", "left").select("node", "dist")


def reached_paths(edges: DataFrame, start: str = START) -> DataFrame:
    """(node, dist, hops, path) of every vertex reachable from ``start``."""
    seeds = _seed(edges, [start], dist=F.lit(0).cast("bigint"), hops=F.lit(0),
                  path=F.array(F.lit(start)))
    return _search(edges, seeds, _PathMode(), start, label="paths")


def shortest_paths(edges: DataFrame, start: str = START) -> DataFrame:
    """Every vertex with distance, hop count and chosen route from ``start``.

    The route has the least weight, then the fewest edges, then the least id
    list; unreachable vertices get NULL distance and hops and an empty route.
    """
    reached = reached_paths(edges, start)
    return vertices(edges).join(reached, "node", "left").select(
        "node", "dist", "hops", F.coalesce("path", F.array().cast("array<string>")).alias("path"))


def distances_from_each(edges: DataFrame, starts: list[str]) -> DataFrame:
    """(start, node, dist) of every vertex that each start reaches; all starts share the same rounds."""
    seeds = _seed(edges, starts, start=F.col("node"), dist=F.lit(0).cast("bigint"))
    state, cycle = _relax(edges.sparkSession, least_weight_edges(edges), seeds, _DistMode(), keys=["start", "node"], label="each-distance")
    _require_no_cycle(cycle, "a start")
    return state


def paths_from_each(edges: DataFrame, starts: list[str]) -> DataFrame:
    """(start, node, dist, hops, path): ``shortest_paths`` from each start; all starts share the same rounds."""
    seeds = _seed(edges, starts, start=F.col("node"), dist=F.lit(0).cast("bigint"), hops=F.lit(0), path=F.array("node"))
    state = _search(edges, seeds, _PathMode(), "a start", keys=["start", "node"], label="each-path")
    asked = vertices(edges).select(F.explode(F.array(*[F.lit(s) for s in starts])).alias("start"), "node")
    return asked.join(state, ["start", "node"], "left").select(
        "start", "node", "dist", "hops", F.coalesce("path", F.array().cast("array<string>")).alias("path"))


def relax_step(edges: DataFrame, start: str = START) -> DataFrame:
    """One relaxation round from the initial state (only the start has a distance)."""
    return hop_limited_distances(edges, start, k=1)


def relax_rounds(edges: DataFrame, seeds: DataFrame, rounds: int) -> DataFrame:
    """Apply ``rounds`` relaxation rounds to seed states ``(node, dist, hops, path)``.

    In each round every reached vertex offers its distance plus the weight to
    its targets; a vertex takes its least offer if that lowers its distance.
    Returns the reached vertices.
    """
    state, _ = _relax(edges.sparkSession, least_weight_edges(edges), seeds, _StrictPathMode(), max_rounds=rounds,
                      check_cycles=False, label="rounds")
    return state.select("node", "dist", "path")


def hop_limited_distances(edges: DataFrame, start: str = START, k: int = 5) -> DataFrame:
    """Least-weight walks of at most ``k`` edges from ``start`` (vertices may repeat)."""
    spark = edges.sparkSession
    seeds = _seed(edges, [start], dist=F.lit(0).cast("bigint"), hops=F.lit(0),
                  path=F.array(F.lit(start)))
    state, _ = _relax(spark, least_weight_edges(edges), seeds, _PathMode(), max_rounds=k,
                      check_cycles=False, label="hop-limited")
    return state.select("node", "dist", "hops", "path")


def shortest_path_tree(edges: DataFrame, start: str = START) -> DataFrame:
    """Each reachable vertex but the start with its predecessor on the chosen route."""
    reached = reached_paths(edges, start)
    children = reached.where(F.col("hops") > 0).select(
        "node", F.element_at("path", -2).alias("parent"), "dist", "hops")
    parents = reached.select(F.col("node").alias("parent"), F.col("dist").alias("_parent_dist"))
    return children.join(parents, "parent").select(
        "node", "parent", "dist", "hops", (F.col("dist") - F.col("_parent_dist")).alias("edge_weight"))


def negative_cycle_check(edges: DataFrame, start: str = START) -> DataFrame:
    """One row: the start and whether a negative cycle is reachable from it."""
    spark = edges.sparkSession
    seeds = _seed(edges, [start], dist=F.lit(0).cast("bigint"))
    _, cycle = _relax(spark, least_weight_edges(edges), seeds, _DistMode(), label="cycle-check")
    return spark.createDataFrame([(start, cycle)], "start string, has_negative_cycle boolean")


def multi_source_distances(edges: DataFrame, sources: list[str]) -> DataFrame:
    """Every vertex with its distance to the nearest source and that source.

    Ties go to the smallest source id.  Sources that are no vertex are ignored.
    """
    seeds = _seed(edges, sources, dist=F.lit(0).cast("bigint"), source=F.col("node"))
    state = _search(edges, seeds, _SourceMode(), "a source", label="multi-source")
    return vertices(edges).join(state.select("node", "dist", F.col("source").alias("nearest")), "node", "left")


def hop_distances(edges: DataFrame, start: str = START) -> DataFrame:
    """Least number of edges from ``start`` to every reachable vertex (weights ignored).

    Breadth-first: each round joins the newest level with the distinct
    (src, dst) pairs and keeps targets not seen before.  Levels are appended
    to one table in the shared work folder.
    """
    spark = edges.sparkSession
    links = EdgeStore(counted_edges(edges).select("src", "dst").distinct())
    root = scratch_path(spark, "bfs")
    # Each level is its own folder under one table; a level's rows are its
    # frontier.  Hops come from the previous level's column, so every round
    # runs the same plan on other files.
    measure = [F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("node") + 16).alias("bytes")]
    obs = Observation("bfs-level-0")
    _seed(edges, [start], hops=F.lit(0)).observe(obs, *measure).write.parquet(f"{root}/level=0")
    level, size, size_bytes = 0, obs.get["n"], obs.get["bytes"] or 0
    while size > 0:
        seen = spark.read.parquet(root).select("node")
        frontier = spark.read.parquet(f"{root}/level={level}").select(F.col("node").alias("src"), "hops")
        nxt = (links.join(frontier, size_bytes).groupBy(F.col("dst").alias("node"))
               .agg((F.min("hops") + 1).alias("hops"))
               .join(seen, "node", "left_anti"))
        level += 1
        obs = Observation(f"bfs-level-{level}")
        nxt.observe(obs, *measure).write.parquet(f"{root}/level={level}")
        size, size_bytes = obs.get["n"], obs.get["bytes"] or 0
    links.release()
    return spark.read.parquet(root).select("node", F.col("hops").cast("int"))


def reachable_vertices(edges: DataFrame, start: str = START) -> DataFrame:
    """Every vertex reachable from ``start`` along counted edges, the start included."""
    return hop_distances(edges, start).select("node")


def unreachable_vertices(edges: DataFrame, start: str = START) -> DataFrame:
    """Vertices no path from ``start`` reaches, with their in-row counts."""
    return in_row_counts(edges).join(reachable_vertices(edges, start), "node", "left_anti")


def distance_histogram(edges: DataFrame, start: str = START, width: int = 100) -> DataFrame:
    """Reachable vertices counted per distance band ``floor(dist / width) * width``."""
    band = (F.floor(F.col("dist") / F.lit(width)) * F.lit(width)).cast("bigint")
    return (reached_distances(edges, start).groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("n_vertices")))


def approx_distance_quantiles(edges: DataFrame, start: str = START,
                              quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                              accuracy: int = 10_000) -> DataFrame:
    """Quantiles of reachable distances with rank error at most ``1 / accuracy``.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them, so no task sees all distances.
    """
    d = reached_distances(edges, start)
    approx = d.agg(F.percentile_approx("dist", list(quantiles), accuracy).alias("v"))
    return approx.select(F.posexplode("v").alias("i", "dist")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("q"),
        F.col("dist").cast("bigint"))


# Oracle for reachability from N0, over a view ``edges``.
REACHABLE_VERTICES_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM edges WHERE dst IS NOT NULL AND weight IS NOT NULL),
r(node) AS (
  SELECT node FROM (SELECT src AS node FROM e UNION SELECT dst FROM e) WHERE node = 'N0'
  UNION
  SELECT e.dst FROM r JOIN e ON e.src = r.node)
SELECT node FROM r
"""

# Oracle for the vertices N0 does not reach, over a view ``edges``.
UNREACHABLE_VERTICES_SQL = """
WITH RECURSIVE e AS (SELECT src, dst FROM edges WHERE dst IS NOT NULL AND weight IS NOT NULL),
r(node) AS (
  SELECT node FROM (SELECT src AS node FROM e UNION SELECT dst FROM e) WHERE node = 'N0'
  UNION
  SELECT e.dst FROM r JOIN e ON e.src = r.node),
v AS (SELECT src AS node FROM e UNION SELECT dst FROM e)
SELECT v.node, (SELECT count(*) FROM e WHERE e.dst = v.node) AS in_rows
FROM v WHERE v.node NOT IN (SELECT node FROM r)
"""
