"""Column roles and collection-specific parameters, gathered in one place.

Everything that is specific to one letter collection (sentinel values, link families, the
sub-collection suffix, graph vocabulary, report thresholds) is a parameter here so callers can
pass their own.
"""

from __future__ import annotations

from dataclasses import dataclass

# Columns of the edge snapshot, in their stored order.
EDGE_COLUMNS = ["evt", "date", "datasource", "fonds", "year", "source", "target",
                "sending_place", "target_place", "language"]

# Columns of the node snapshot, in their stored order.
NODE_COLUMNS = ["person", "label", "type", "birthyear", "deathyear", "birthplace", "deathplace",
                "occupations", "out_degree", "in_degree", "num_correspondences", "floruit",
                "gender", "sources", "links"]

# Columns that identify one node row (a person repeats once per stored-count combination).
NODE_KEY = ["person", "out_degree", "in_degree", "num_correspondences", "floruit"]



@dataclass(frozen=True)
class EdgeRoles:
    """Which column of an edge table plays which part.

    ``with_roles`` renames them to the defaults, so that every report takes any edge table.
    """

    letter: str = "evt"
    sender: str = "source"
    recipient: str = "target"
    layer: str = "datasource"
    #: Only needed by reports that compare dates.
    date: str | None = None


# Date precision classes produced by the date rules.
DAY, YEAR, RANGE, OTHER = "YYYY.MM.DD", "YYYY", "YYYY-YYYY", "OTHER"
MISSING = "MISSING"


@dataclass(frozen=True)
class Sentinels:
    """Whole-value markers that stand for a missing value."""

    language: str = "http://corr.example/schema/missing_value"
    place: str = "> Missing value"
    gender: str = "Unknown"


@dataclass(frozen=True)
class LinkFamilies:
    """Substrings that pick the identity-register families out of an actor's links."""

    yoma_link: str = "/yoma/"
    nbf_link: str = "/nbf/"
    wiki_link: str = "/wiki/"

    def items(self):
        return [("yoma_link", self.yoma_link), ("nbf_link", self.nbf_link),
                ("wiki_link", self.wiki_link)]


# Suffix of the English label of a source's Word-file sub-collection.
WORD_FILES_SUFFIX = " (Word files)"

# Weighted degree at or above which a node is "high degree".
HIGH_DEGREE = 10

# Stored-degree thresholds of the person cohorts in the node completeness report.
COHORT_DEGREES = (1, 5, 10, 50, 100, 250, 500, 1000)

# Fields profiled by the completeness reports.
EDGE_FIELDS = ("date", "language", "sending_place", "target_place")
NODE_FIELDS = ("birthyear", "birthplace", "deathplace", "occupations", "gender", "links",
               "yoma_link", "nbf_link", "wiki_link")
COHORT_FIELDS = ("birthyear", "deathyear", "birthplace", "deathplace", "occupations", "links",
                 "yoma_link", "nbf_link", "wiki_link")


@dataclass(frozen=True)
class Vocabulary:
    """Predicate and class names of the catalogue graph."""

    type: str = "rdf:type"
    label: str = "skos:prefLabel"
    source: str = "dct:source"
    language: str = "dct:language"
    same_as: str = "owl:sameAs"
    letter: str = "corr:Letter"
    record: str = "corr:MetadataRecord"
    provided_actor: str = "corr:ProvidedActor"
    proxy_for: str = "corr:proxy_for"
    authored_by: str = "corr:was_authored_by"
    addressed_to: str = "corr:was_addressed_to"
    metadata: str = "corr:metadata"
    sending_date: str = "corr:sending_date"
    sent_from: str = "corr:was_sent_from"
    sent_to: str = "corr:was_sent_to"
    fonds: str = "corr:fonds"
    estimated_year: str = "corr:estimated_year"
    birth_date: str = "corr:birthDate"
    death_date: str = "corr:deathDate"
    begin_of_begin: str = "crm:P82a_begin_of_the_begin"
    end_of_end: str = "crm:P82b_end_of_the_end"
    born_in: str = "corr:was_born_in_location"
    died_at: str = "corr:died_at_location"
    occupation: str = "bioc:has_occupation"
    gender: str = "bioc:has_gender"
    out_degree: str = "corr:out_degree"
    in_degree: str = "corr:in_degree"
    num_correspondences: str = "corr:num_correspondences"
    floruit: str = "corr:floruit"
    english: str = "en"


DEFAULT_SENTINELS = Sentinels()
DEFAULT_LINKS = LinkFamilies()
DEFAULT_VOCAB = Vocabulary()


@dataclass(frozen=True)
class Datatypes:
    """Literal datatype names and how each is typed."""

    integer: str = "xsd:integer"
    decimal: str = "xsd:decimal"
    date: str = "xsd:date"
    date_time: str = "xsd:dateTime"
    string_list: str = "xsd:string"


DATATYPES = Datatypes()
