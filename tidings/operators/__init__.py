"""Per-post operators (matching, scoring) and the aggregates and reports built on them."""
