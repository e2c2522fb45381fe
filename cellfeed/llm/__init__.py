"""Preparation of text corpora for language-model training: sharding, packing, fingerprints,
scoring, language identification, page extraction, toxicity, token counts, near-duplicate
detection and benchmark decontamination."""
