"""DataFrame operators: detectors, enrichment joins and ordering checks."""
