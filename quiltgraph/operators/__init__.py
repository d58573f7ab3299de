"""DataFrame -> DataFrame transformations: cleaning, profiles, duplicates, overlap, graph."""
