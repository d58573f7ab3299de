"""Saved query-result documents: validity, decoding to bindings, and the per-source letter batches.

A document is one fetch of a logical request: ``(doc_id, request_key, query_name, fetched_at,
status, body)``, where ``body`` is a query-result JSON document
``{"head": ..., "results": {"bindings": [{var: {type, value, datatype?, xml:lang?}}]}}``.
Each body is parsed with a declared schema, and each binding becomes a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiltgraph.functions.literals import typed_text
from quiltgraph.params import EDGE_COLUMNS

DOC_COLUMNS = ["doc_id", "request_key", "query_name", "fetched_at"]
DECODED_COLUMNS = DOC_COLUMNS + ["binding_no", "var", "kind", "value", "datatype", "lang"]
LETTER_QUERY = "letters_by_source"

# A body is read as a member of an outer object with a second member behind it: text after the
# body's closing brace, or a missing brace, then breaks the outer object.
BEFORE_BODY, AFTER_BODY = '{"doc":', ',"end":true}'
RESULTS = ("doc struct<results: struct<bindings: array<map<string, string>>>>, end boolean, "
           "_broken string")
ANY_SHAPE = "doc string, end boolean, _broken string"
CELL = "type string, value string, datatype string, `xml:lang` string"
STRICT_JSON = {"columnNameOfCorruptRecord": "_broken", "allowSingleQuotes": "false",
               "allowNonNumericNumbers": "false"}


def _wrapped(body: Column) -> Column:
    return F.concat(F.lit(BEFORE_BODY), body, F.lit(AFTER_BODY))


def _whole(parsed: Column) -> Column:
    return parsed["_broken"].isNull() & F.coalesce(parsed["end"], F.lit(False))


def with_validity(docs: DataFrame) -> DataFrame:
    """Adds ``bindings`` and ``reason``: why a document is invalid, or null for a valid one.

    The reasons are an error status, unparsable JSON and a wrong shape (``results.bindings`` is not
    an array of objects). ``bindings`` holds a map from variable to its JSON text per binding, and
    is null for an invalid document. Both come from a one-row generator, so that filters on them do
    not parse the body again.
    """
    text = _wrapped(F.col("body"))
    ok_status = F.coalesce(F.col("status") == 200, F.lit(False))
    parsed = docs.withColumn("_json", F.when(ok_status, F.from_json(text, RESULTS, STRICT_JSON)))
    json, found = F.col("_json"), F.col("_json.doc.results.bindings")
    good = _whole(json) & found.isNotNull() & F.forall(found, lambda b: b.isNotNull())
    reason = (F.when(~ok_status, F.lit("error status"))
              .when(F.coalesce(good, F.lit(False)), F.lit(None).cast("string"))
              .when(F.coalesce(_whole(F.from_json(text, ANY_SHAPE, STRICT_JSON)), F.lit(False)),
                    F.lit("wrong shape"))
              .otherwise(F.lit("unparsable JSON")))
    verdict = F.struct(F.when(good, found).alias("bindings"), reason.alias("reason"))
    return parsed.select(*docs.columns, F.inline(F.array(verdict)))


def quarantine(docs: DataFrame) -> DataFrame:
    """Invalid documents with the reason they were set aside."""
    v = with_validity(docs)
    return v.filter(F.col("reason").isNotNull()).select(*DOC_COLUMNS, "status", "reason")


def _last_of_each(binding: Column) -> Column:
    """The binding with the last value of a variable that it names twice."""
    names = F.map_keys(binding)
    last = F.filter(F.map_entries(binding), lambda e, i: ~F.array_contains(
        F.slice(names, i + 2, F.array_size(names)), e["key"]))
    repeated = F.array_size(F.array_distinct(names)) < F.array_size(names)
    return F.when(repeated, F.map_from_entries(last)).otherwise(binding)


def binding_texts(docs: DataFrame) -> DataFrame:
    """One row per (valid document, binding), the binding as a map from variable to its JSON text."""
    rows = (with_validity(docs)
            .select(*DOC_COLUMNS, F.posexplode_outer("bindings").alias("binding_no", "_texts"))
            .filter(F.col("binding_no").isNotNull()))
    return rows.select(*DOC_COLUMNS, "binding_no", _last_of_each(F.col("_texts")).alias("texts"))


def binding_rows(docs: DataFrame) -> DataFrame:
    """One row per (valid document, binding), the binding as a map from variable to its members."""
    cells = F.transform_values("texts", lambda _, text: F.from_json(text, CELL, STRICT_JSON))
    return binding_texts(docs).select(*DOC_COLUMNS, "binding_no", cells.alias("binding"))


def decode(docs: DataFrame) -> DataFrame:
    """One row per (valid document, binding, bound variable); text is kept verbatim."""
    cell = binding_rows(docs).select(*DOC_COLUMNS, F.col("binding_no").cast("int"),
                                     F.explode(F.col("binding")).alias("var", "cell"))
    return cell.select(*DOC_COLUMNS, "binding_no", "var", F.col("cell.type").alias("kind"),
                       F.col("cell.value").alias("value"), F.col("cell.datatype").alias("datatype"),
                       F.col("cell.`xml:lang`").alias("lang"))


def typed_variable(texts: Column, var: str) -> Column:
    """A variable of a binding, typed by its datatype and written back as text (null if unbound).

    ``texts`` maps variables to their JSON texts; only that of ``var`` is parsed.
    """
    cell = F.from_json(F.element_at(texts, F.lit(var)), CELL, STRICT_JSON)
    value, datatype = cell["value"], cell["datatype"]
    return typed_text(value, datatype)


def letter_batches(docs: DataFrame, query_name: str = LETTER_QUERY) -> DataFrame:
    """All valid per-source letter documents stacked into one all-string edge table.

    Variables are aligned by name; unbound ones are null; rows of every fetch are kept.
    Each variable is read straight from its binding, so no shuffle is needed.
    """
    b = binding_texts(docs.filter(F.col("query_name") == query_name))
    return b.select("doc_id", F.col("binding_no").cast("int"),
                    *[typed_variable(F.col("texts"), c).alias(c) for c in EDGE_COLUMNS])


def current_documents(docs: DataFrame, query_names: list[str]) -> DataFrame:
    """Per request key, its newest valid document of the given queries.

    Newest means the greatest ``fetched_at``, ties broken by the greater ``doc_id``; an invalid
    document or an older fetch arriving late never displaces it.
    """
    valid = (with_validity(docs.filter(F.col("query_name").isin(*query_names)))
             .filter(F.col("reason").isNull()))
    best = valid.groupBy("request_key").agg(
        F.max(F.struct("fetched_at", "doc_id")).alias("best"))
    return best.select("request_key", F.col("best.doc_id").alias("doc_id"),
                       F.col("best.fetched_at").alias("fetched_at"))


def harvest_changes(docs: DataFrame, query_name: str = LETTER_QUERY) -> DataFrame:
    """Letters that each request gained, lost or changed since its previous different result.

    A request's newest valid document is compared with the newest one before it whose body differs.
    A letter's content is the set of its rows, so the order and repetition of bindings do not
    matter. A request whose valid documents are all equal gives no rows.
    """
    letters = docs.filter(F.col("query_name") == query_name)
    fetches = (with_validity(letters.withColumn("_sha", F.sha2("body", 256)))
               .filter(F.col("reason").isNull())
               .select("request_key", F.struct("fetched_at", "doc_id", "_sha").alias("fetch")))
    newest = fetches.groupBy("request_key").agg(F.max("fetch").alias("new"))
    compared = (fetches.join(newest, "request_key").filter(F.col("fetch._sha") != F.col("new._sha"))
                .groupBy("request_key")
                .agg(F.max("new.doc_id").alias("new_doc_id"), F.max("fetch").alias("old"))
                .select("request_key", F.col("old.doc_id").alias("old_doc_id"), "new_doc_id"))
    chosen = compared.select("*", F.explode(F.array("old_doc_id", "new_doc_id")).alias("doc_id"))
    # Only the two documents that a request compares are decoded into rows.
    picked = letters.join(chosen.select("doc_id"), "doc_id", "left_semi")
    rows = (letter_batches(picked, query_name).filter(F.col("evt").isNotNull())
            .join(chosen, "doc_id"))
    is_new = F.col("doc_id") == F.col("new_doc_id")
    content = F.struct(*[c for c in EDGE_COLUMNS if c != "evt"])

    def side(mine: Column) -> Column:
        return F.array_sort(F.collect_set(F.when(mine, content)))

    both = rows.groupBy("request_key", "evt", "old_doc_id", "new_doc_id").agg(
        side(~is_new).alias("old"), side(is_new).alias("new"))
    change = (F.when(F.array_size("old") == 0, "added").when(F.array_size("new") == 0, "removed")
              .when(F.col("old") != F.col("new"), "changed"))
    return (both.select("request_key", "evt", change.alias("change"), "old_doc_id", "new_doc_id")
            .filter(F.col("change").isNotNull()))


INTEGER_VARS = ("birthyear", "deathyear", "out_degree", "in_degree", "num_correspondences")
LIST_VARS = ("occupations", "sources", "links")
BIO_VARS = ("person", "label", "type", "birthyear", "deathyear", "birthplace", "deathplace",
            "occupations")
PROFILE_VARS = ("person", "out_degree", "in_degree", "num_correspondences", "floruit", "gender",
                "sources", "links")
NODE_OUTPUT = ["person", "label", "type", "birthyear", "deathyear", "birthplace", "deathplace",
               "occupations", "out_degree", "in_degree", "num_correspondences", "floruit",
               "gender", "sources", "links"]


def _node_value(binding: Column, var: str) -> Column:
    cell = F.element_at(binding, F.lit(var))
    value, datatype = cell["value"], cell["datatype"]
    if var in INTEGER_VARS:
        exact = value.try_cast("decimal(38,10)")
        fraction = value.rlike(r"^[^eE]*\.\d*[1-9]\d*\s*$")
        return F.when((exact == F.floor(exact)) & ~fraction, exact.try_cast("bigint"))
    if var in LIST_VARS:
        return F.split(value, ";", -1)
    return typed_text(value, datatype)


def nodes_from_documents(docs: DataFrame) -> DataFrame:
    """A typed actor table from the newest valid actor-information and actor-profile documents.

    Bindings of current biography documents inner join bindings of current profile documents
    on ``person``: one row per matching pair.
    """
    def side(query: str, variables) -> DataFrame:
        cur = current_documents(docs, [query]).select("doc_id")
        chosen = docs.filter(F.col("query_name") == query).join(cur, "doc_id", "left_semi")
        b = binding_rows(chosen)
        return b.select(*[_node_value(F.col("binding"), v).alias(v) for v in variables])

    bios = side("actor_info", BIO_VARS)
    profiles = side("provided_actor_info", PROFILE_VARS)
    return bios.join(profiles, "person", "inner").select(*NODE_OUTPUT)
