"""Reference SQL (DuckDB dialect) for reports whose result plain SQL can state.

Each constant is a standalone statement over the raw tables registered as views under their
names (``letter_rows``, ``actor_rows``, ``source_labels``, ``graph_triples``). The test suite
runs them in DuckDB and compares the rows with the Spark jobs. They restate the definitions
directly (self-joins, correlated filters) and are meant for small data, not as a way to run
the reports.
"""

# Merged layer, short label and nulled sentinels per edge row (no date rules needed).
_EDGES = """
layer_map AS (
  SELECT s.datasource, coalesce(s.merge_into, s.datasource) AS merged,
         CASE WHEN s.merge_into IS NULL THEN s.short_label ELSE p.short_label END AS short_label
  FROM source_labels s LEFT JOIN source_labels p ON s.merge_into = p.datasource),
edges AS (
  SELECT e.evt, coalesce(m.merged, e.datasource) AS datasource, e.source, e.target, e.date,
         nullif(e.language, 'http://corr.example/schema/missing_value') AS language,
         nullif(e.sending_place, '> Missing value') AS sending_place,
         nullif(e.target_place, '> Missing value') AS target_place,
         m.short_label AS short_sources
  FROM letter_rows e LEFT JOIN layer_map m ON e.datasource = m.datasource)"""

# The weighted multilayer graph and its node degrees.
_GRAPH = _EDGES + """,
g AS (SELECT source, target, datasource AS layer, count(*) AS weight FROM edges
      WHERE source IS NOT NULL AND target IS NOT NULL GROUP BY ALL),
arms AS (SELECT source AS node, layer, 0 AS w_in, weight AS w_out FROM g
         UNION ALL SELECT target, layer, weight, 0 FROM g),
deg AS (SELECT node, CAST(sum(w_in) AS BIGINT) AS w_in, CAST(sum(w_out) AS BIGINT) AS w_out,
               CAST(sum(w_in + w_out) AS BIGINT) AS w_degree, count(*) AS degree
        FROM arms GROUP BY node),
ml AS (SELECT node, count(DISTINCT layer) AS n_layers FROM arms GROUP BY node
       HAVING count(DISTINCT layer) >= 2)"""

# Node source lists split on ';' (exact), per row.
_NODE_LABELS = """
nl AS (SELECT row_number() OVER () AS rid, list_distinct(string_split(sources, ';')) AS labels,
              len(string_split(sources, ';')) AS n
       FROM actor_rows WHERE sources IS NOT NULL),
nle AS (SELECT rid, n, unnest(labels) AS layer FROM nl),
mem AS (SELECT layer, count(*) AS members, count(*) FILTER (WHERE n = 1) AS uniq
        FROM nle GROUP BY layer),
sim AS (SELECT a.layer AS layer_a, b.layer AS layer_b, count(*) AS weight
        FROM nle a JOIN nle b ON a.rid = b.rid AND a.layer < b.layer GROUP BY ALL)"""

EDGE_COMPLETENESS = "WITH " + _EDGES + """,
c AS (SELECT short_sources AS layer, count(evt) AS n_edges, count(date) AS f_date,
             count(language) AS f_language, count(sending_place) AS f_sp,
             count(target_place) AS f_tp
      FROM edges GROUP BY 1)
SELECT layer, n_edges, 'date' AS field, f_date / n_edges AS share FROM c
UNION ALL SELECT layer, n_edges, 'language', f_language / n_edges FROM c
UNION ALL SELECT layer, n_edges, 'sending_place', f_sp / n_edges FROM c
UNION ALL SELECT layer, n_edges, 'target_place', f_tp / n_edges FROM c"""

LAYER_SUMMARY = "WITH " + _EDGES + "," + _NODE_LABELS + """
SELECT e.datasource AS layer, e.short_sources AS short_label, count(DISTINCT e.evt) AS letters,
       coalesce(max(m.members), 0) AS actors
FROM edges e LEFT JOIN mem m ON m.layer = e.datasource
GROUP BY e.datasource, e.short_sources
ORDER BY letters DESC, layer"""

EXCLUSIVE_NODES = "WITH " + _EDGES + "," + _NODE_LABELS + """
SELECT l.layer, coalesce(m.uniq, 0) AS unique_nodes, coalesce(m.members, 0) AS number_of_nodes,
       CASE WHEN coalesce(m.members, 0) > 0 THEN m.uniq / m.members END AS prop
FROM (SELECT DISTINCT datasource AS layer FROM edges) l LEFT JOIN mem m ON m.layer = l.layer"""

LAYER_MEMBERSHIP = "WITH " + _NODE_LABELS + """
SELECT layer, members, uniq AS "unique" FROM mem"""

LAYER_SIMILARITY = "WITH " + _NODE_LABELS + """
SELECT s.layer_a, s.layer_b, s.weight,
       s.weight / (a.members + b.members - s.weight) AS jaccard,
       (a.members + b.members - 2 * s.weight) / (a.members + b.members - s.weight)
         AS jaccard_distance
FROM sim s JOIN mem a ON a.layer = s.layer_a JOIN mem b ON b.layer = s.layer_b"""

LAYER_CONTAINMENT = "WITH " + _NODE_LABELS + """,
sym AS (SELECT layer_a AS layer, layer_b AS other, weight FROM sim
        UNION ALL SELECT layer_b, layer_a, weight FROM sim)
SELECT x.layer, y.layer AS other,
       CASE WHEN x.layer = y.layer THEN 0.0 ELSE coalesce(s.weight / x.members, 0.0) END AS share
FROM mem x CROSS JOIN mem y LEFT JOIN sym s ON s.layer = x.layer AND s.other = y.layer"""

LAYER_FLOW_MATRIX = "WITH " + _NODE_LABELS + """,
sym AS (SELECT layer_a AS layer, layer_b AS other, weight FROM sim
        UNION ALL SELECT layer_b, layer_a, weight FROM sim),
r AS (SELECT layer, members, uniq, row_number() OVER (ORDER BY members DESC, layer) AS rank
      FROM mem)
SELECT x.layer, y.layer AS other, CAST(x.rank AS INTEGER) AS rank,
       CAST(y.rank AS INTEGER) AS other_rank,
       CASE WHEN x.layer = y.layer THEN x.uniq ELSE coalesce(s.weight, 0) END AS weight
FROM r x CROSS JOIN r y LEFT JOIN sym s ON s.layer = x.layer AND s.other = y.layer"""

MULTILAYER_EDGES = "WITH " + _GRAPH + " SELECT source, target, layer, weight FROM g"

NODE_DEGREES = "WITH " + _GRAPH + " SELECT node, w_in, w_out, w_degree, degree FROM deg"

MULTILAYER_NODES = "WITH " + _GRAPH + " SELECT node, n_layers FROM ml"

MULTILAYER_SHARE = "WITH " + _GRAPH + """
SELECT (SELECT count(*) FROM ml) AS multilayer, (SELECT count(*) FROM deg) AS nodes,
       CASE WHEN (SELECT count(*) FROM deg) > 0
            THEN (SELECT count(*) FROM ml) / (SELECT count(*) FROM deg) END AS share"""

ONE_WAY_NODES = "WITH " + _GRAPH + """,
j AS (SELECT d.* FROM deg d JOIN ml USING (node))
SELECT 'sender' AS role, count(*) FILTER (WHERE w_in = 0) AS n,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE w_in = 0) / count(*) END AS share FROM j
UNION ALL
SELECT 'receiver', count(*) FILTER (WHERE w_out = 0),
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE w_out = 0) / count(*) END FROM j"""

HIGH_DEGREE_NODES = "WITH " + _GRAPH + """
SELECT node, w_degree FROM deg WHERE w_degree >= 10 ORDER BY w_degree DESC, node"""

HIGH_DEGREE_SHARE = "WITH " + _GRAPH + """
SELECT count(*) FILTER (WHERE w_degree >= 10) AS high, count(*) AS nodes,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE w_degree >= 10) / count(*) END AS share
FROM deg"""

SPLIT_MULTILAYER_BY_DEGREE = "WITH " + _GRAPH + """
SELECT ml.node, CASE WHEN d.w_degree >= 10 THEN 'high' ELSE 'low' END AS band
FROM ml JOIN deg d USING (node)"""

MULTILAYER_DEGREE_BANDS = "WITH " + _GRAPH + """,
b AS (SELECT CASE WHEN d.w_degree >= 10 THEN 'high' ELSE 'low' END AS band
      FROM ml JOIN deg d USING (node)),
t AS (SELECT count(*) AS total FROM b)
SELECT v.band, (SELECT count(*) FROM b WHERE b.band = v.band) AS n,
       CASE WHEN t.total > 0 THEN (SELECT count(*) FROM b WHERE b.band = v.band) / t.total END
         AS share
FROM (VALUES ('high'), ('low')) v(band), t"""

DEGREE_DISTRIBUTION = "WITH " + _GRAPH + """
SELECT degree, count(*) AS n_nodes FROM deg GROUP BY degree"""

DEGREE_DISTRIBUTION_MULTILAYER = "WITH " + _GRAPH + """
SELECT degree, count(*) AS n_nodes FROM deg JOIN ml USING (node) GROUP BY degree"""

TOP_SENDERS = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, source) AS INTEGER) AS rank,
       source AS sender, count(*) AS letters
FROM letter_rows WHERE source IS NOT NULL GROUP BY source
ORDER BY rank LIMIT 20"""

_PAIR_COUNTS = _EDGES + """,
c AS (SELECT short_sources AS layer, source, target, count(*) AS n FROM edges GROUP BY ALL),
sp AS (SELECT a.layer AS layer_a, b.layer AS layer_b, a.source, a.target, a.n AS n_a, b.n AS n_b
       FROM c a JOIN c b ON a.source IS NOT DISTINCT FROM b.source
                        AND a.target IS NOT DISTINCT FROM b.target AND a.layer < b.layer),
bounds AS (SELECT source, target, min(n) AS bound FROM c GROUP BY ALL)"""

SHARED_PAIRS = "WITH " + _PAIR_COUNTS + """
SELECT layer_a, layer_b, count(*) AS weight FROM sp GROUP BY ALL
UNION ALL SELECT layer, layer, count(*) FROM c GROUP BY layer"""

SHARED_EDGES = "WITH " + _PAIR_COUNTS + """
SELECT sp.layer_a, sp.layer_b, CAST(sum(b.bound) AS BIGINT) AS weight
FROM sp JOIN bounds b ON sp.source IS NOT DISTINCT FROM b.source
                     AND sp.target IS NOT DISTINCT FROM b.target
GROUP BY ALL
UNION ALL SELECT short_sources, short_sources, count(DISTINCT evt) FROM edges GROUP BY 1"""

SHARED_EDGES_PAIR_BOUND = "WITH " + _PAIR_COUNTS + """
SELECT layer_a, layer_b, CAST(sum(least(n_a, n_b)) AS BIGINT) AS weight FROM sp GROUP BY ALL
UNION ALL SELECT short_sources, short_sources, count(DISTINCT evt) FROM edges GROUP BY 1"""

OVERLAP_TOTAL = "WITH " + _PAIR_COUNTS + """
SELECT CAST(coalesce(sum(b.bound), 0) AS BIGINT) AS total
FROM sp JOIN bounds b ON sp.source IS NOT DISTINCT FROM b.source
                     AND sp.target IS NOT DISTINCT FROM b.target"""


def _growth(direction: str) -> str:
    me, other, kind = (("source", "target", "sender") if direction == "out"
                       else ("target", "source", "receiver"))
    return f"""
d_{direction} AS (SELECT DISTINCT {me} AS actor, datasource AS layer, {other} AS nb FROM edges
       WHERE source IS NOT NULL AND target IS NOT NULL AND {me} IN (SELECT node FROM ml)),
pl_{direction} AS (SELECT actor, layer, count(*) AS n FROM d_{direction} GROUP BY ALL),
gr_{direction} AS (
  SELECT p.actor, p.source_rank, t.num / p.prim AS prop, t.num AS num_correspondences,
         '{kind}' AS type
  FROM (SELECT actor, max(n) AS prim, count(*) AS source_rank FROM pl_{direction} GROUP BY actor) p
  JOIN (SELECT actor, count(DISTINCT nb) AS num FROM d_{direction} GROUP BY actor) t USING (actor))"""


GROWTH_OUT = "WITH " + _GRAPH + "," + _growth("out") + " SELECT * FROM gr_out"

GROWTH_IN = "WITH " + _GRAPH + "," + _growth("in") + " SELECT * FROM gr_in"

ACTORS_BY_LAYER_COUNT = "WITH " + _GRAPH + "," + _growth("out") + "," + _growth("in") + """
SELECT source_rank, type, count(*) AS actors
FROM (SELECT * FROM gr_out UNION ALL SELECT * FROM gr_in)
GROUP BY ALL ORDER BY source_rank, type"""

STORED_VS_OBSERVED_DEGREE = "WITH " + _GRAPH + """,
s AS (SELECT DISTINCT person, coalesce(out_degree, 0) AS stored_out,
             coalesce(in_degree, 0) AS stored_in FROM actor_rows)
SELECT s.person, s.stored_out, s.stored_in, coalesce(d.w_out, 0) AS observed_out,
       coalesce(d.w_in, 0) AS observed_in, coalesce(d.w_out, 0) - s.stored_out AS out_gap,
       coalesce(d.w_in, 0) - s.stored_in AS in_gap
FROM s LEFT JOIN deg d ON d.node = s.person"""

DEGREE_BY_LAYER_COUNT = """
SELECT CAST(len(string_split(sources, ';')) AS INTEGER) AS len_sources,
       avg(coalesce(in_degree, 0)) AS in_degree, avg(coalesce(out_degree, 0)) AS out_degree,
       avg(coalesce(in_degree, 0) + coalesce(out_degree, 0)) AS degree, count(*) AS num_people
FROM actor_rows WHERE sources IS NOT NULL GROUP BY 1 ORDER BY 1"""

NODE_COMPLETENESS = """
WITH n AS (
  SELECT coalesce(in_degree, 0) + coalesce(out_degree, 0) AS degree, type, birthyear, birthplace,
         deathplace, occupations, nullif(gender, 'Unknown') AS gender, links,
         len(list_filter(string_split(links, ';'), lambda x: contains(x, '/yoma/'))) AS yoma,
         len(list_filter(string_split(links, ';'), lambda x: contains(x, '/nbf/'))) AS nbf,
         len(list_filter(string_split(links, ';'), lambda x: contains(x, '/wiki/'))) AS wiki
  FROM actor_rows),
c AS (SELECT * FROM (VALUES (0), (1), (5), (10), (50), (100), (250), (500), (1000)) v(t)),
k AS (SELECT c.t, count(n.degree) AS n_nodes,
             count(n.birthyear) AS birthyear, count(n.birthplace) AS birthplace,
             count(n.deathplace) AS deathplace, count(n.occupations) AS occupations,
             count(n.gender) AS gender, count(n.links) AS links,
             count(*) FILTER (WHERE n.yoma > 0) AS yoma_link,
             count(*) FILTER (WHERE n.nbf > 0) AS nbf_link,
             count(*) FILTER (WHERE n.wiki > 0) AS wiki_link
      FROM c LEFT JOIN n ON c.t = 0 OR (n.degree >= c.t AND n.type = 'Person')
      GROUP BY c.t)
SELECT CAST(t AS BIGINT) AS min_degree, n_nodes, f.field,
       CASE WHEN n_nodes > 0 THEN f.v / n_nodes END AS share
FROM k, LATERAL (VALUES ('birthyear', birthyear), ('birthplace', birthplace),
                        ('deathplace', deathplace), ('occupations', occupations),
                        ('gender', gender), ('links', links), ('yoma_link', yoma_link),
                        ('nbf_link', nbf_link), ('wiki_link', wiki_link)) f(field, v)"""

VALIDATE_NODE_SNAPSHOT = """
SELECT 'missing_columns' AS "check", CAST(0 AS BIGINT) AS failing, true AS passed
UNION ALL SELECT 'null_person', count(*) FILTER (WHERE person IS NULL),
                 count(*) FILTER (WHERE person IS NULL) = 0 FROM actor_rows
UNION ALL SELECT 'null_sources', count(*) FILTER (WHERE sources IS NULL),
                 count(*) FILTER (WHERE sources IS NULL) = 0 FROM actor_rows
UNION ALL SELECT 'negative_count',
                 count(*) FILTER (WHERE out_degree < 0 OR in_degree < 0 OR num_correspondences < 0),
                 count(*) FILTER (WHERE out_degree < 0 OR in_degree < 0
                                  OR num_correspondences < 0) = 0 FROM actor_rows"""

_TRIPLE_LABELS = """
en AS (SELECT s AS src, replace(o, chr(1), '?') AS label FROM graph_triples
       WHERE p = 'skos:prefLabel' AND lang = 'en')"""

LIST_SOURCES = "WITH " + _TRIPLE_LABELS + """,
rec AS (SELECT DISTINCT s FROM graph_triples WHERE p = 'rdf:type' AND o = 'corr:MetadataRecord'),
named AS (SELECT DISTINCT t.o AS src FROM graph_triples t JOIN rec USING (s)
          WHERE t.p = 'dct:source')
SELECT DISTINCT named.src AS datasource, en.label FROM named JOIN en USING (src)"""

LETTERS_PER_SOURCE = "WITH " + _TRIPLE_LABELS + """,
letters AS (SELECT DISTINCT s FROM graph_triples WHERE p = 'rdf:type' AND o = 'corr:Letter'),
src AS (SELECT t.s AS evt, t.o AS src FROM graph_triples t JOIN letters l ON l.s = t.s
        WHERE t.p = 'dct:source')
SELECT replace(en.label, ' (Word files)', '') AS datasource, count(DISTINCT evt) AS letters
FROM src JOIN en USING (src) GROUP BY 1"""

ACTORS_PER_SOURCE = "WITH " + _TRIPLE_LABELS + """,
actors AS (SELECT DISTINCT s FROM graph_triples WHERE p = 'rdf:type' AND o = 'corr:ProvidedActor'),
proxy AS (SELECT t.s AS proxy, t.o AS person FROM graph_triples t JOIN actors a ON a.s = t.o
          WHERE t.p = 'corr:proxy_for'),
src AS (SELECT s AS proxy, o AS src FROM graph_triples WHERE p = 'dct:source')
SELECT replace(en.label, ' (Word files)', '') AS datasource, count(DISTINCT person) AS actors
FROM proxy JOIN src USING (proxy) JOIN en USING (src) GROUP BY 1"""

SOURCE_TOTALS = f"""
WITH l AS ({LETTERS_PER_SOURCE}), a AS ({ACTORS_PER_SOURCE})
SELECT datasource, l.letters, a.actors FROM l JOIN a USING (datasource)
ORDER BY letters DESC, datasource"""

# Query name -> reference SQL.
BY_QUERY = {
    "edge_completeness": EDGE_COMPLETENESS,
    "layer_summary": LAYER_SUMMARY,
    "exclusive_nodes": EXCLUSIVE_NODES,
    "layer_membership": LAYER_MEMBERSHIP,
    "layer_similarity": LAYER_SIMILARITY,
    "layer_containment": LAYER_CONTAINMENT,
    "layer_flow_matrix": LAYER_FLOW_MATRIX,
    "multilayer_edges": MULTILAYER_EDGES,
    "node_degrees": NODE_DEGREES,
    "multilayer_nodes": MULTILAYER_NODES,
    "multilayer_share": MULTILAYER_SHARE,
    "one_way_nodes": ONE_WAY_NODES,
    "high_degree_nodes": HIGH_DEGREE_NODES,
    "high_degree_share": HIGH_DEGREE_SHARE,
    "split_multilayer_by_degree": SPLIT_MULTILAYER_BY_DEGREE,
    "multilayer_degree_bands": MULTILAYER_DEGREE_BANDS,
    "degree_distribution": DEGREE_DISTRIBUTION,
    "degree_distribution_multilayer": DEGREE_DISTRIBUTION_MULTILAYER,
    "top_senders": TOP_SENDERS,
    "shared_pairs": SHARED_PAIRS,
    "shared_edges": SHARED_EDGES,
    "shared_edges_pair_bound": SHARED_EDGES_PAIR_BOUND,
    "overlap_total": OVERLAP_TOTAL,
    "growth_out": GROWTH_OUT,
    "growth_in": GROWTH_IN,
    "actors_by_layer_count": ACTORS_BY_LAYER_COUNT,
    "stored_vs_observed_degree": STORED_VS_OBSERVED_DEGREE,
    "degree_by_layer_count": DEGREE_BY_LAYER_COUNT,
    "node_completeness": NODE_COMPLETENESS,
    "validate_node_snapshot": VALIDATE_NODE_SNAPSHOT,
    "list_sources": LIST_SOURCES,
    "letters_per_source": LETTERS_PER_SOURCE,
    "actors_per_source": ACTORS_PER_SOURCE,
    "source_totals": SOURCE_TOTALS,
}
