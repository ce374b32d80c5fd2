"""Named jobs over a folder of parquet tables.

Each function takes a session and ``tables_dir`` -- a folder holding the
tables as ``<name>.parquet`` -- reads what it needs and returns the result
DataFrame.  Jobs whose purpose includes writing files (text outputs,
quarantine, clean tables, stream tables) write them into a fresh folder
under the session's shared work folder (``spark.checkpoint.dir``); the
library functions they call take the output folder as an argument for
callers that choose their own.

Line tables (``rating_lines``, ``history_lines``, ``edge_lines``,
``state_lines``) may also be folders of text files of that name.  Graph jobs
take the start vertex as ``start``, ``N0`` unless given; the multi-source job
uses ``N0`` to ``N9``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.functions.order import with_ordinal
from cograph.functions.text import render_coratings, render_history
from cograph.operators import components as C
from cograph.operators import graph as G
from cograph.operators import paths as P
from cograph.operators import quality as Q
from cograph.operators import charts, communities, density, neighbours, rank, rules
from cograph.operators import ratings as R
from cograph.operators import recommend as M
from cograph.operators import similarity as S
from cograph.operators import sketches as K
from cograph.operators.landmarks import bracket_trips
from cograph.plans import digest, graph_text
from cograph.session import save_table, scratch_path
from cograph.sources.lines import (
    parse_edge_lines,
    parse_history_lines,
    parse_rating_lines,
    parse_state_lines,
    quarantine_rows,
    valid_rows,
)
from cograph.sources.tables import counted_ratings, read_table
from cograph.sources.text_files import line_table, write_sorted_text
from cograph.streaming import edges as SE
from cograph.streaming import ingest
from cograph.streaming import ratings as SR
from cograph.streaming.batches import stored_bytes, stream_source_path

START = "N0"
HUBS = [f"N{i}" for i in range(10)]


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- co-rating text jobs -------------------------------------------------

def movie_digest_histories(spark, tables_dir):
    """Rating lines to per-user history text (stage one of the co-rating job)."""
    return digest.digest_histories(line_table(spark, tables_dir, "rating_lines"), scratch_path(spark, "digest-histories"))


def movie_digest_coratings(spark, tables_dir):
    """Rating lines to history text and all-pairs co-rating text."""
    return digest.digest_coratings(line_table(spark, tables_dir, "rating_lines"), scratch_path(spark, "digest-coratings"))


def movie_digest_positional(spark, tables_dir):
    """Rating lines to history text and co-rating text with the original pairing."""
    return digest.digest_positional(line_table(spark, tables_dir, "rating_lines"), scratch_path(spark, "digest-positional"))


def movie_digest_from_histories(spark, tables_dir):
    """Saved history text to co-rating text with the original pairing."""
    return digest.digest_from_histories(line_table(spark, tables_dir, "history_lines"),
                                        scratch_path(spark, "digest-from-histories"))


def history_merge(spark, tables_dir):
    """Saved history text plus new rating lines to updated history text."""
    return digest.merge_histories(line_table(spark, tables_dir, "history_lines"), line_table(spark, tables_dir, "rating_lines"),
                                  scratch_path(spark, "history-merge"))


def corating_increment(spark, tables_dir):
    """The co-rating entries that new rating lines add to saved histories."""
    return digest.corating_increment(line_table(spark, tables_dir, "history_lines"), line_table(spark, tables_dir, "rating_lines"),
                                     scratch_path(spark, "corating-increment"))


# --- scans and sinks -----------------------------------------------------

def _scan(spark, tables_dir, table, parser, columns, label):
    parsed = parser(line_table(spark, tables_dir, table))
    out = scratch_path(spark, label)
    quarantine_rows(parsed).write.parquet(f"{out}/quarantine")
    return valid_rows(parsed, columns)


def ratings_scan(spark, tables_dir):
    """Raw rating lines to typed ratings; malformed lines to quarantine."""
    return _scan(spark, tables_dir, "rating_lines", parse_rating_lines,
                 ["path", "offset", "user_id", "movie_id", "rating"], "ratings-scan")


def edges_scan(spark, tables_dir):
    """Raw edge lines to typed edges; malformed lines to quarantine."""
    return _scan(spark, tables_dir, "edge_lines", parse_edge_lines,
                 ["path", "offset", "src", "dst", "weight"], "edges-scan")


def histories_scan(spark, tables_dir):
    """Saved history text back to users and entries; malformed lines to quarantine."""
    return _scan(spark, tables_dir, "history_lines", parse_history_lines,
                 ["path", "offset", "user_id", "history"], "histories-scan")


def graph_state_scan(spark, tables_dir):
    """Saved graph state text back to vertex, distance, route and adjacency."""
    return _scan(spark, tables_dir, "state_lines", parse_state_lines,
                 ["path", "offset", "node", "dist", "route", "adj"], "state-scan")


def histories_sink(spark, tables_dir):
    """Typed ratings to history text, one line per user, ordered by user."""
    out = scratch_path(spark, "histories-sink")
    hist = save_table(digest.checked_histories(counted_ratings(_t(spark, tables_dir, "ratings"))), f"{out}/table")
    write_sorted_text(hist, "line", ["user_id"], f"{out}/text")
    return hist.select("user_id", "line")


def coratings_sink(spark, tables_dir):
    """Typed ratings to all-pairs co-rating text, one line per pair."""
    out = scratch_path(spark, "coratings-sink")
    # The lists take far less room in a table than their text does.
    lists = save_table(R.corating_lists(_t(spark, tables_dir, "ratings")), f"{out}/table")
    lines = lists.select("movie_a", "movie_b",
                         render_coratings(F.col("movie_a"), F.col("movie_b"), F.col("raters")).alias("line"))
    write_sorted_text(lines, "line", ["movie_a", "movie_b"], f"{out}/text")
    return lines


def graph_state_sink(spark, tables_dir, start=START):
    """Typed edges to initial graph state text for N0, ordered by distance."""
    out = scratch_path(spark, "state-sink")
    saved = save_table(graph_text.state_lines_of(_t(spark, tables_dir, "edges"), start), f"{out}/table")
    write_sorted_text(saved, "line", [F.asc_nulls_last("dist"), F.asc("node")], f"{out}/text")
    return saved.select("node", "line")


def shortest_paths_sink(spark, tables_dir, start=START):
    """Typed edges to the shortest-path report text from N0."""
    out = scratch_path(spark, "paths-sink")
    result = graph_text.report_lines_of(P.shortest_paths(_t(spark, tables_dir, "edges"), start))
    saved = save_table(result, f"{out}/table")
    write_sorted_text(saved, "line", [F.asc_nulls_last("dist"), F.asc("node")], f"{out}/text")
    return saved.select("node", "line")


def sort_by_key(spark, tables_dir):
    """History lines with their position in byte order of user id."""
    hist = R.histories_from_entries(counted_ratings(_t(spark, tables_dir, "ratings")))
    lines = hist.select("user_id", render_history(F.col("user_id"), F.col("history")).alias("line"))
    ranked = with_ordinal(lines, [F.asc("user_id")])
    out = scratch_path(spark, "sort-by-key")
    write_sorted_text(ranked, "line", ["ordinal"], out)
    return ranked.select("user_id", "ordinal", "line")


# --- co-rating operators -------------------------------------------------

def rating_entries(spark, tables_dir):
    return R.rating_entries(_t(spark, tables_dir, "ratings"))


def user_histories(spark, tables_dir):
    return R.user_histories(_t(spark, tables_dir, "ratings"))


def item_pairs(spark, tables_dir):
    return R.item_pairs(_t(spark, tables_dir, "ratings"))


def positional_item_pairs(spark, tables_dir):
    return R.positional_item_pairs(_t(spark, tables_dir, "ratings"))


def corating_lists(spark, tables_dir):
    return R.corating_lists(_t(spark, tables_dir, "ratings"))


def corating_support(spark, tables_dir):
    return R.corating_support(_t(spark, tables_dir, "ratings"))


def pair_load_per_user(spark, tables_dir):
    return R.pair_load_per_user(_t(spark, tables_dir, "ratings"))


def top_corating_pairs(spark, tables_dir):
    return R.top_corating_pairs(_t(spark, tables_dir, "ratings"))


def ratings_validate(spark, tables_dir):
    """Label every rating row; clean rows and quarantined rows go to two tables."""
    labelled = Q.ratings_validate(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))
    out = scratch_path(spark, "ratings-validate")
    saved = save_table(labelled, f"{out}/labelled")
    saved.where(F.col("problem").isNull()).drop("problem").write.parquet(f"{out}/clean")
    saved.where(F.col("problem").isNotNull()).write.parquet(f"{out}/quarantine")
    return saved


def ratings_latest(spark, tables_dir):
    return Q.ratings_latest(_t(spark, tables_dir, "ratings"))


def unknown_movie_ratings(spark, tables_dir):
    return Q.unknown_movie_ratings(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


def item_cosine_similarity(spark, tables_dir):
    return S.item_cosine_similarity(_t(spark, tables_dir, "ratings"))


def item_pearson_similarity(spark, tables_dir):
    return S.item_pearson_similarity(_t(spark, tables_dir, "ratings"))


def similar_items_top10(spark, tables_dir):
    return S.similar_items_top10(_t(spark, tables_dir, "ratings"))


def item_knn_rating_prediction(spark, tables_dir):
    return S.item_knn_rating_prediction(_t(spark, tables_dir, "ratings"))


def rating_factor_model(spark, tables_dir):
    return S.rating_factor_model(_t(spark, tables_dir, "ratings"))


def movie_recommendations(spark, tables_dir):
    """Ten movies for every user that they have not rated, from what the same people like."""
    return M.movie_recommendations(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


def movie_rules(spark, tables_dir):
    """Which movie people also like who like a given set of movies."""
    return rules.movie_rules(_t(spark, tables_dir, "ratings"))


def similar_users(spark, tables_dir):
    """All pairs of users who rated many of the same movies."""
    return neighbours.similar_users(_t(spark, tables_dir, "ratings"))


def genre_charts(spark, tables_dir):
    """The ten best-rated movies of every genre."""
    return charts.genre_charts(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


def movie_communities(spark, tables_dir):
    """Groups of movies that the same people like."""
    return communities.movie_communities(_t(spark, tables_dir, "ratings"))


def approx_movie_raters(spark, tables_dir):
    return K.approx_movie_raters(_t(spark, tables_dir, "ratings"))


def approx_corating_support(spark, tables_dir):
    return K.approx_corating_support(_t(spark, tables_dir, "ratings"))


# --- graph preparation ---------------------------------------------------

def graph_state_prepare(spark, tables_dir, start=START):
    """Raw edge lines to initial graph state text for N0."""
    return graph_text.prepare_graph_state(line_table(spark, tables_dir, "edge_lines"), scratch_path(spark, "state-prepare"), start)


def shortest_path_report(spark, tables_dir, start=START):
    """Raw edge lines to the shortest-path report text from N0."""
    return graph_text.shortest_path_report(line_table(spark, tables_dir, "edge_lines"), scratch_path(spark, "path-report"), start)


def shortest_path_resume(spark, tables_dir):
    """Saved graph state text carried to the end as a shortest-path report."""
    return graph_text.resume_shortest_paths(line_table(spark, tables_dir, "state_lines"), scratch_path(spark, "path-resume"))


def relax_rounds_from_state(spark, tables_dir):
    """Three more relaxation rounds on graph state saved between rounds."""
    return graph_text.relax_saved_state(line_table(spark, tables_dir, "round_lines"), scratch_path(spark, "state-rounds"), 3)


def graph_state_extend(spark, tables_dir):
    """Newly arrived edges added to saved graph state text."""
    return graph_text.extend_saved_state(line_table(spark, tables_dir, "round_lines"), _t(spark, tables_dir, "edges"),
                                         scratch_path(spark, "state-extend"))


def shortest_path_repair(spark, tables_dir):
    """Saved state text without the closed edges: lost routes are found again, the others stay."""
    return graph_text.repair_saved_state(line_table(spark, tables_dir, "round_lines"), _t(spark, tables_dir, "closures"),
                                         scratch_path(spark, "repair"))


def trip_distances(spark, tables_dir):
    """Bounds for the distance of every requested trip, from distances to and from ten hubs."""
    table = graph_text.landmark_table(line_table(spark, tables_dir, "road_lines"), HUBS, scratch_path(spark, "landmarks"))
    return bracket_trips(_t(spark, tables_dir, "trips"), table, HUBS)


def cheapest_network(spark, tables_dir):
    """The cheapest roads that keep every connected place connected."""
    return graph_text.cheapest_network(line_table(spark, tables_dir, "road_lines"), scratch_path(spark, "network"))


def edge_tokens(spark, tables_dir):
    return G.edge_tokens(line_table(spark, tables_dir, "edge_lines"))


def token_groups(spark, tables_dir):
    return G.token_groups(line_table(spark, tables_dir, "edge_lines"))


def prefixed_vertices(spark, tables_dir):
    return G.prefixed_vertices(line_table(spark, tables_dir, "edge_lines"))


def seeded_edges(spark, tables_dir, start=START):
    return G.seeded_edges(_t(spark, tables_dir, "edges"), start)


def edge_endpoints(spark, tables_dir, start=START):
    return G.edge_endpoints(_t(spark, tables_dir, "edges"), start)


def endpoint_union(spark, tables_dir, start=START):
    return G.endpoint_union(_t(spark, tables_dir, "edges"), start)


def initial_distances(spark, tables_dir, start=START):
    return G.initial_distances(_t(spark, tables_dir, "edges"), start)


def distinct_vertices(spark, tables_dir, start=START):
    return G.distinct_vertices(_t(spark, tables_dir, "edges"), start)


def adjacency_lists(spark, tables_dir):
    return G.adjacency_lists(_t(spark, tables_dir, "edges"))


def vertex_adjacency_join(spark, tables_dir, start=START):
    return G.vertex_adjacency_join(_t(spark, tables_dir, "edges"), start)


def graph_state(spark, tables_dir, start=START):
    return G.graph_state(_t(spark, tables_dir, "edges"), start)


def sort_by_distance(spark, tables_dir, start=START):
    return G.sort_by_distance(_t(spark, tables_dir, "edges"), start)


def edges_validate(spark, tables_dir):
    """Label every edge row; clean rows and quarantined rows go to two tables."""
    labelled = G.edges_validate(_t(spark, tables_dir, "edges"))
    out = scratch_path(spark, "edges-validate")
    saved = save_table(labelled, f"{out}/labelled")
    saved.where(F.col("problem").isNull()).drop("problem").write.parquet(f"{out}/clean")
    saved.where(F.col("problem").isNotNull()).write.parquet(f"{out}/quarantine")
    return saved


def min_weight_edges(spark, tables_dir):
    return G.min_weight_edges(_t(spark, tables_dir, "edges"))


def vertex_degrees(spark, tables_dir):
    return G.vertex_degrees(_t(spark, tables_dir, "edges"))


def sink_vertices(spark, tables_dir):
    return G.sink_vertices(_t(spark, tables_dir, "edges"))


# --- shortest paths and reachability -------------------------------------

def relax_step(spark, tables_dir, start=START):
    return P.relax_step(_t(spark, tables_dir, "edges"), start)


def hop_limited_distances(spark, tables_dir, start=START):
    return P.hop_limited_distances(_t(spark, tables_dir, "edges"), start, k=5)


def shortest_distances(spark, tables_dir, start=START):
    return P.shortest_distances(_t(spark, tables_dir, "edges"), start)


def shortest_paths(spark, tables_dir, start=START):
    return P.shortest_paths(_t(spark, tables_dir, "edges"), start)


def shortest_path_tree(spark, tables_dir, start=START):
    return P.shortest_path_tree(_t(spark, tables_dir, "edges"), start)


def negative_cycle_check(spark, tables_dir, start=START):
    return P.negative_cycle_check(_t(spark, tables_dir, "edges"), start)


def multi_source_distances(spark, tables_dir):
    return P.multi_source_distances(_t(spark, tables_dir, "edges"), HUBS)


def reachable_vertices(spark, tables_dir, start=START):
    return P.reachable_vertices(_t(spark, tables_dir, "edges"), start)


def unreachable_vertices(spark, tables_dir, start=START):
    return P.unreachable_vertices(_t(spark, tables_dir, "edges"), start)


def hop_distances(spark, tables_dir, start=START):
    return P.hop_distances(_t(spark, tables_dir, "edges"), start)


def strong_components(spark, tables_dir):
    """Groups of vertices that can reach each other in both directions."""
    return C.strong_components(_t(spark, tables_dir, "edges"))


def vertex_rank(spark, tables_dir):
    """How often a random traveller passes through each vertex."""
    return rank.vertex_rank(_t(spark, tables_dir, "edges"))


def vertex_triangles(spark, tables_dir):
    """How many pairs of each vertex's neighbours are linked themselves, so that it can be bypassed."""
    return density.vertex_triangles(_t(spark, tables_dir, "edges"))


def vertex_cores(spark, tables_dir):
    """How deep each vertex lies in the densely linked part of the graph."""
    return density.vertex_cores(_t(spark, tables_dir, "edges"))


def distance_histogram(spark, tables_dir, start=START):
    return P.distance_histogram(_t(spark, tables_dir, "edges"), start)


def approx_distance_quantiles(spark, tables_dir, start=START):
    return P.approx_distance_quantiles(_t(spark, tables_dir, "edges"), start)


# --- streams -------------------------------------------------------------
# Each stream job reads its table as a stream of files, processes all that is
# available, stops, and returns the table it maintains.  What is available is
# taken in a few batches of whole files: a batch has a cost of its own, and one
# per file would make that cost grow with the table.

BATCHES = 4


def _stream(spark, tables_dir, name):
    table = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = _t(spark, tables_dir, name).schema
    batch_bytes = stored_bytes(spark, table) // BATCHES + 1
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(stream_source_path(spark, table))


def rating_lines_stream_scan(spark, tables_dir):
    """Rating lines ingested as a stream into a ratings table and quarantine."""
    out = scratch_path(spark, "rating-lines-stream")
    ingest.ingest_rating_lines(_stream(spark, tables_dir, "rating_lines"), out)
    return ingest.ingested_table(spark, out, ingest.RATING_COLUMNS,
                                 "path string, offset bigint, user_id string, movie_id string, rating int")


def edge_lines_stream_scan(spark, tables_dir):
    """Edge lines ingested as a stream into an edge table and quarantine."""
    out = scratch_path(spark, "edge-lines-stream")
    ingest.ingest_edge_lines(_stream(spark, tables_dir, "edge_lines"), out)
    return ingest.ingested_table(spark, out, ingest.EDGE_COLUMNS,
                                 "path string, offset bigint, src string, dst string, weight int")


def ratings_stream_histories(spark, tables_dir):
    """User histories upserted per batch of the rating log read as a stream."""
    out = scratch_path(spark, "stream-histories")
    SR.maintain_histories(_stream(spark, tables_dir, "ratings"), out)
    return SR.current_histories(spark, out)


def ratings_stream_corating_support(spark, tables_dir):
    """Pair co-rating counts updated per batch of the rating log read as a stream."""
    out = scratch_path(spark, "stream-support")
    SR.maintain_corating_support(_stream(spark, tables_dir, "ratings"), out)
    return SR.current_corating_support(spark, out)


def daily_rating_counts_stream(spark, tables_dir):
    """On-time and late rating counts per day from the rating log read as a stream."""
    out = scratch_path(spark, "stream-daily")
    SR.maintain_daily_counts(_stream(spark, tables_dir, "ratings"), out)
    return SR.current_daily_counts(spark, out)


def edge_stream_shortest_distances(spark, tables_dir, start=START):
    """Shortest distances from N0 kept current as the edge list streams in."""
    out = scratch_path(spark, "stream-distances")
    SE.maintain_distances(_stream(spark, tables_dir, "edges"), out, start)
    return SE.current_distances(spark, out)
