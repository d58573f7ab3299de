"""Report jobs over a data folder: each reads its tables and returns the report DataFrame.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet file per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiltgraph.functions.literals import typed_columns
from quiltgraph.operators import (clean, cohesion, communities, components, coverage, duplicates,
                                  extract, graph, growth, matcher, matching, merging, overlap,
                                  quality, rankings, standing, timing, validate)
from quiltgraph.params import DAY, EDGE_COLUMNS, NODE_COLUMNS, NODE_KEY, YEAR, EdgeRoles
from quiltgraph.plans import inputs
from quiltgraph.session import new_output_dir
from quiltgraph.sources.tables import in_small_tasks, write_and_reload

CLEAN_EDGE_COLUMNS = EDGE_COLUMNS + ["short_sources", "date_type"]
SPLIT_NODE_COLUMNS = NODE_COLUMNS + ["len_occupations", "len_links", "len_sources"]
CLEAN_NODE_COLUMNS = SPLIT_NODE_COLUMNS + ["degree", "yoma_link", "nbf_link", "wiki_link"]


# --- cleaning -----------------------------------------------------------------------------

def merge_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges with Word-file sub-collections folded into their parent layer."""
    return inputs.merged_edges(spark, data_dir).select(*EDGE_COLUMNS)


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges with whole-value missing-value markers replaced by null."""
    return clean.null_sentinels(inputs.edges(spark, data_dir)).select(*EDGE_COLUMNS)


def label_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged edges with their short layer label; fails on a layer without one."""
    e = inputs.edges(spark, data_dir)
    return clean.label_layers(e, inputs.source_labels(spark, data_dir)).select(
        *EDGE_COLUMNS, "short_sources")


def classify_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges with the precision class of each raw date."""
    return clean.classify_dates(inputs.edges(spark, data_dir)).select(*EDGE_COLUMNS, "date_type")


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges with each date rewritten to its canonical text."""
    return clean.normalize_dates(inputs.edges(spark, data_dir)).select(*EDGE_COLUMNS)


def split_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes with list columns split and counted."""
    return clean.split_lists(inputs.nodes(spark, data_dir)).select(*SPLIT_NODE_COLUMNS)


def total_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes with stored counts filled and the total stored degree."""
    return clean.total_degree(inputs.nodes(spark, data_dir)).select(*NODE_COLUMNS, "degree")


def link_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node row, the links of each identity-register family."""
    n = clean.link_families(clean.split_lists(inputs.nodes(spark, data_dir)))
    return n.select(*NODE_KEY, "links", "yoma_link", "nbf_link", "wiki_link")


def clean_edge_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the edge snapshot and write it; returns the written table."""
    return write_and_reload(spark, inputs.clean_edges(spark, data_dir).select(*CLEAN_EDGE_COLUMNS),
                            "clean_edge_snapshot")


def clean_node_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the node snapshot and write it; returns the written table."""
    return write_and_reload(spark, inputs.clean_nodes(spark, data_dir).select(*CLEAN_NODE_COLUMNS),
                            "clean_node_snapshot")


def validate_edge_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-flight checks of the edge snapshot."""
    return validate.validate_edges(inputs.edges(spark, data_dir, required=()),
                                   inputs.source_labels(spark, data_dir))


def validate_node_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-flight checks of the node snapshot."""
    return validate.validate_nodes(inputs.nodes(spark, data_dir, required=()))


# --- quality profiles ---------------------------------------------------------------------

def layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merged layer: short label, distinct letters, node rows listing it."""
    return quality.layer_summary(inputs.labelled_edges(spark, data_dir), inputs.nodes(spark, data_dir))


def edge_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled share of date, language and places per short label.

    A canonical date is null exactly when the raw date is, so the raw column is counted.
    """
    return quality.edge_completeness(inputs.labelled_edges(spark, data_dir))


def date_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each date precision class per short label."""
    return quality.date_precision(inputs.clean_edges(spark, data_dir))


def date_precision_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``date_precision``, with undated letters as class MISSING."""
    return quality.date_precision(inputs.clean_edges(spark, data_dir), with_missing=True)


def node_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled share of biographical fields for all nodes and for rising-degree person cohorts."""
    return quality.node_completeness(inputs.clean_nodes(spark, data_dir))


def exclusive_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge layer: actors only in it, actors listing it, and the ratio."""
    layers = inputs.merged_edges(spark, data_dir).select(F.col("datasource").alias("layer")).distinct()
    return quality.exclusive_nodes(layers, inputs.nodes(spark, data_dir))


def degree_by_layer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stored degrees by number of listed sources."""
    return quality.degree_by_layer_count(inputs.clean_nodes(spark, data_dir))


def completeness_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled share of biographical fields of women and men at rising stored degree."""
    return quality.cohort_completeness(inputs.clean_nodes(spark, data_dir))


def layer_letters_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters per merged layer and estimated year."""
    return quality.layer_letters_by_year(inputs.merged_edges(spark, data_dir))


def stored_vs_observed_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored letter counts against counts observed in the edges."""
    degrees = graph.node_degrees(inputs.multilayer_graph(spark, data_dir))
    return quality.stored_vs_observed_degree(inputs.nodes(spark, data_dir), degrees)


def membership_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: node-listed layers against the layers of its letters."""
    return quality.membership_mismatch(inputs.nodes(spark, data_dir),
                                       inputs.merged_edges(spark, data_dir),
                                       inputs.source_labels(spark, data_dir))


# --- multilayer graph ---------------------------------------------------------------------

def multilayer_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted directed edges per (sender, recipient, layer)."""
    return inputs.multilayer_graph(spark, data_dir)


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted and unweighted degrees of every graph node."""
    return graph.node_degrees(inputs.multilayer_graph(spark, data_dir))


def multilayer_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes whose letters span two or more layers."""
    return graph.multilayer_nodes(inputs.multilayer_graph(spark, data_dir))


def multilayer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multilayer nodes and their share of all graph nodes."""
    g = inputs.multilayer_graph(spark, data_dir)
    return graph.multilayer_share(graph.node_degrees(g), graph.multilayer_nodes(g))


def one_way_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multilayer nodes that only send or only receive."""
    g = inputs.multilayer_graph(spark, data_dir)
    return graph.one_way_nodes(graph.multilayer_nodes(g), graph.node_degrees(g))


def high_degree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes with weighted degree of at least ten, highest first."""
    return graph.high_degree_nodes(node_degrees(spark, data_dir))


def high_degree_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-degree nodes and their share of all graph nodes."""
    return graph.high_degree_share(node_degrees(spark, data_dir))


def split_multilayer_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each multilayer node's weighted-degree band."""
    g = inputs.multilayer_graph(spark, data_dir)
    return graph.split_multilayer_by_degree(graph.multilayer_nodes(g), graph.node_degrees(g))


def multilayer_degree_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multilayer nodes per degree band, with shares."""
    return graph.degree_bands(split_multilayer_by_degree(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph nodes per unweighted degree."""
    return graph.degree_distribution(node_degrees(spark, data_dir))


def degree_distribution_multilayer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multilayer nodes per unweighted degree."""
    g = inputs.multilayer_graph(spark, data_dir)
    return graph.degree_distribution(graph.node_degrees(g), graph.multilayer_nodes(g))


# --- rankings and sketches ----------------------------------------------------------------

def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty senders with the most letter rows."""
    return rankings.top_senders(inputs.edges(spark, data_dir))


def approx_top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter senders computed in bounded memory."""
    return rankings.approx_top_senders(inputs.edges(spark, data_dir))


def approx_distinct_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct letters per merged layer."""
    return rankings.approx_distinct_letters(inputs.merged_edges(spark, data_dir))


# --- duplicates ---------------------------------------------------------------------------

def find_duplicates_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same sender, recipient and day in two or more layers, with places."""
    return duplicates.find_duplicates(inputs.clean_edges(spark, data_dir), DAY, with_places=True)


def find_duplicates_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same sender, recipient and year (year-only dates) in two or more layers."""
    return duplicates.find_duplicates(inputs.clean_edges(spark, data_dir), YEAR)


def find_duplicates_same_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same sender, recipient and day, repeats inside one source included."""
    return duplicates.find_duplicates(inputs.clean_edges(spark, data_dir), DAY, same_sources=True)


def duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate record pairs per pair of layers, at day and year precision."""
    return duplicates.duplicate_pairs(inputs.clean_edges(spark, data_dir))


def duplicate_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total candidate record pairs at day and year precision."""
    return duplicates.duplicate_total(inputs.clean_edges(spark, data_dir))


def duplicate_rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the candidate groups with reviewer verdicts."""
    return duplicates.duplicate_rule_precision(inputs.clean_edges(spark, data_dir),
                                               inputs.pair_reviews(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters linked by candidate groups of either precision, with their cluster."""
    return merging.duplicate_clusters(inputs.clean_edges(spark, data_dir))


def merged_letter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per letter with the metadata of all sources that hold it; written as a table."""
    return write_and_reload(spark, merging.merged_letters(inputs.clean_edges(spark, data_dir)),
                            "merged_letters")


def source_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata that each source has itself, and that other sources' records add."""
    return merging.source_enrichment(inputs.clean_edges(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters of which two sources state different metadata."""
    return merging.duplicate_conflicts(inputs.clean_edges(spark, data_dir))


def source_date_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two sources' dates agree, by day, month and year."""
    return merging.source_date_agreement(inputs.clean_edges(spark, data_dir))


def near_date_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters that two sources probably both hold, with dates up to a week apart."""
    return timing.near_date_duplicates(inputs.clean_edges(spark, data_dir))


def match_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons who stand in the node table under two ids."""
    return matching.match_actors(inputs.nodes(spark, data_dir))


# --- overlap ------------------------------------------------------------------------------

def shared_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed correspondent pairs shared by two short labels."""
    return overlap.shared_pairs(inputs.labelled_edges(spark, data_dir))


def shared_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated letters shared by two short labels (bound over all layers)."""
    return overlap.shared_edges(inputs.labelled_edges(spark, data_dir))


def shared_edges_pair_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated letters shared by two short labels (bound over the two layers)."""
    return overlap.shared_edges(inputs.labelled_edges(spark, data_dir), bound="pair")


def overlap_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total estimated letters shared between different sources."""
    return overlap.overlap_total(shared_edges(spark, data_dir))


def overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense lower-triangular overlap matrices in the report's layer order."""
    return overlap_matrix_of(spark, inputs.labelled_edges(spark, data_dir),
                             inputs.nodes(spark, data_dir))


def overlap_matrix_of(spark: SparkSession, edges_clean: DataFrame, nodes: DataFrame) -> DataFrame:
    """The overlap matrices; the layer order and the rows per pair are stored, as both need them."""
    summary = quality.layer_summary(edges_clean, nodes)
    order = write_and_reload(spark, overlap.report_layer_order(summary), "layer_order")
    counts = write_and_reload(spark, overlap.pair_counts(edges_clean), "pair_counts")
    return overlap.lower_triangle(order, overlap.shared_pairs(edges_clean, counts=counts), "pairs") \
        .unionByName(overlap.lower_triangle(order, overlap.shared_edges(edges_clean, counts=counts),
                                            "letters"))


def layer_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node source label: members and exclusive members."""
    return overlap.layer_membership(inputs.nodes(spark, data_dir))


def layer_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared node rows and Jaccard similarity per pair of labels."""
    return overlap.layer_similarity(inputs.nodes(spark, data_dir))


def layer_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of one label's node rows that also list another."""
    return overlap.layer_containment(inputs.nodes(spark, data_dir))


def layer_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric shared-row matrix with exclusive rows on the diagonal."""
    return overlap.layer_flow_matrix(inputs.nodes(spark, data_dir))


def source_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order of sources in which each adds the most actors not yet covered."""
    return coverage.source_cover(inputs.multilayer_graph(spark, data_dir))


def unseen_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender, an estimate of the letters that no source holds."""
    return coverage.unseen_letters(inputs.clean_edges(spark, data_dir))


# --- growth -------------------------------------------------------------------------------

def _stored_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The multilayer graph, written once: growth reads it several times, the letters once."""
    return write_and_reload(spark, inputs.multilayer_graph(spark, data_dir), "multilayer_edges")


def _growth_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    edges = _stored_graph(spark, data_dir)
    return edges, graph.multilayer_nodes(edges)


def growth_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per multilayer sender: recipients over all layers against its primary layer."""
    g, ml = _growth_inputs(spark, data_dir)
    return growth.growth(g, "out", ml)


def growth_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per multilayer recipient: senders over all layers against its primary layer."""
    g, ml = _growth_inputs(spark, data_dir)
    return growth.growth(g, "in", ml)


def growth_curve_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per multilayer sender: recipients as its layers are added, largest first."""
    g, ml = _growth_inputs(spark, data_dir)
    return growth.growth_curve(g, "out", ml)


def growth_curve_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per multilayer recipient: senders as its layers are added, largest first."""
    g, ml = _growth_inputs(spark, data_dir)
    return growth.growth_curve(g, "in", ml)


def actors_by_layer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multilayer actors per number of layers and direction."""
    g, ml = _growth_inputs(spark, data_dir)
    return growth.actors_by_layer_count(growth.both_directions(g, ml))


def growth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of growth for high-degree multilayer actors."""
    g = _stored_graph(spark, data_dir)
    bands = graph.split_multilayer_by_degree(graph.multilayer_nodes(g), graph.node_degrees(g))
    high = bands.filter(F.col("band") == "high").select("node")
    return growth.growth_quantiles(growth.both_directions(g, high))


def approx_growth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of growth over all multilayer actors."""
    g, ml = _growth_inputs(spark, data_dir)
    return growth.approx_growth_quantiles(growth.both_directions(g, ml))


def language_network_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of the networks of actors who write or read letters in several languages."""
    letters = in_small_tasks(inputs.edges(spark, data_dir), "source", "target")
    rows = letters.select("evt", "source", "target",
                          F.explode(clean.stated_pieces("language")).alias("language"))
    return layer_growth(spark, rows, EdgeRoles(layer="language"))


def layer_growth(spark: SparkSession, edges: DataFrame, roles: EdgeRoles) -> DataFrame:
    """Growth in both directions over any edge table and any column as its layers."""
    g = write_and_reload(spark, graph.multilayer_edges(clean.with_roles(edges, roles)), "layer_graph")
    return growth.both_directions(g, graph.multilayer_nodes(g))


# --- components ---------------------------------------------------------------------------

def actor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the combined correspondence network."""
    return components.actor_components(inputs.multilayer_graph(spark, data_dir))


def components_per_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes, components and largest component per source and combined."""
    return components.components_per_layer(inputs.multilayer_graph(spark, data_dir))


def component_merge_by_combining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per combined component: source fragments and sources it joins."""
    return components.component_merge_by_combining(inputs.multilayer_graph(spark, data_dir))


def actor_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing of every correspondent in the combined network."""
    return standing.actor_pagerank(inputs.multilayer_graph(spark, data_dir))


def correspondence_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of correspondents who mostly write to each other."""
    return communities.correspondence_communities(inputs.multilayer_graph(spark, data_dir))


def layer_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely knit each source's network is, and the combined one."""
    return cohesion.layer_clustering(inputs.multilayer_graph(spark, data_dir))


def actor_coreness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep every correspondent stands inside the combined network."""
    return cohesion.actor_coreness(inputs.multilayer_graph(spark, data_dir))


def reply_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated letter with the next one that its recipient wrote back."""
    return timing.reply_chains(clean.dated_edges(inputs.edges(spark, data_dir)))


# --- extraction from the catalogue graph --------------------------------------------------

def list_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources with metadata records and an English label; written as a table."""
    return write_and_reload(spark, extract.list_sources(inputs.triples(spark, data_dir)),
                            "list_sources")


def letters_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct letters per merged English source label."""
    return extract.letters_per_source(inputs.triples(spark, data_dir))


def actors_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct canonical actors per merged English source label."""
    return extract.actors_per_source(inputs.triples(spark, data_dir))


def source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters and actors per merged source label; written as a table."""
    t = inputs.triples(spark, data_dir)
    totals = extract.source_totals(extract.letters_per_source(t), extract.actors_per_source(t))
    return write_and_reload(spark, totals, "source_totals").orderBy(F.desc("letters"),
                                                                     F.asc("datasource"))


def extract_edge_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge table of every listed source, each extracted once; written as the edge snapshot."""
    t = inputs.triples(spark, data_dir)
    listed = extract.list_sources(t).select(F.col("datasource").alias("src")).distinct()
    return write_and_reload(spark, extract.extract_edges(t, listed), "edge_snapshot")


def extract_source_edges_for(spark: SparkSession, data_dir: str, source_iri: str) -> DataFrame:
    """The edge table of one source IRI."""
    return extract.extract_edges(inputs.triples(spark, data_dir), source_iri=source_iri)


def extract_source_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge table of the source ``http://corr.example/source/s07``."""
    return extract_source_edges_for(spark, data_dir, "http://corr.example/source/s07")


def extract_actor_bios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per canonical actor: name, type, life years, places and English occupations."""
    return extract.extract_actor_bios(inputs.triples(spark, data_dir))


def extract_actor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per canonical actor: stored counts, floruit, gender, source labels and links."""
    return extract.extract_actor_profiles(inputs.triples(spark, data_dir))


def extract_node_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biographies joined with profiles; written as the node snapshot."""
    t = inputs.triples(spark, data_dir)
    nodes = extract.extract_nodes(extract.extract_actor_bios(t), extract.extract_actor_profiles(t))
    return write_and_reload(spark, nodes, "node_snapshot")


def actor_fact_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors of whom the sources state different types, life years or places."""
    return extract.actor_fact_conflicts(inputs.triples(spark, data_dir))


def type_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every triple with its object typed by its datatype."""
    t = inputs.triples(spark, data_dir)
    typed = typed_columns(F.col("o"), F.col("datatype"))
    return t.select("s", "p", "o", "lang", "datatype", *[c.alias(n) for n, c in typed.items()])


# --- learned duplicate matching -----------------------------------------------------------

def _labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed pairs with their features, written once: every step of a fit reads them, the letters once."""
    return write_and_reload(spark, matcher.labelled_pairs(inputs.clean_edges(spark, data_dir),
                                                          inputs.pair_reviews(spark, data_dir)), "labelled_pairs")


def score_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed pairs with a cross-fitted same-letter probability."""
    return matcher.cross_fitted_scores(_labelled_pairs(spark, data_dir))


def train_duplicate_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the matcher on all reviewed pairs, save it, and report held-out quality per fold."""
    labelled = _labelled_pairs(spark, data_dir)
    matcher.train(labelled).write().save(new_output_dir(spark, "duplicate_matcher"))
    return matcher.fold_report(labelled)
