"""DataFrame operators: tokens, counts, rankings, windows, rollups, sketches and audits."""
