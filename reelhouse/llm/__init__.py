"""Preparing text corpora for language-model training: quality and toxicity
scores, duplicate removal, personal data, licences, benchmark overlap,
sharding and packing."""
