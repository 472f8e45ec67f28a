"""Text-corpus operators: fingerprints, deduplication, filtering, scoring, tokenisation."""
