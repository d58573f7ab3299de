"""quiltgraph: metadata-quality diagnostics for networks stitched together from several sources.

The library works on two snapshot tables, an edge table (one row per letter, sender, recipient
and source) and a node table (one row per actor), or on a table of RDF-style triples from which
both are extracted. Every job is a lazy Spark DataFrame plan built from Spark's own expressions.

Subpackages:

* ``sources``   reading and writing tables, decoding saved query-result documents
* ``functions`` column expressions: date rules, literal typing, list splitting
* ``operators`` DataFrame -> DataFrame transformations (cleaning, quality, duplicates,
  overlap, graph measures, components, growth, extraction, matching)
* ``plans``     end-to-end jobs that read a data folder and run one report
* ``streaming`` Structured Streaming jobs over arriving query-result documents
"""

__version__ = "0.1.0"
