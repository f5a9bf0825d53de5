"""Table operators: slicing, enrichment, windowed totals, quality reports, sketches, series."""
