"""Preparing text corpora for language-model training, as Spark jobs.

Tokenising, source mixing, near-duplicate and substring removal, sharding,
token attribution, quality rules, secret scans, language identification and
vector search. Each module holds one operator (DataFrame in, DataFrame out);
``corpus_jobs`` applies them to stored tables.
"""
