"""Preparing text corpora for language-model training.

Each module holds one operation over a table of documents (``doc_id``, ``text``,
``source``): quality rules, exact and near de-duplication, secret scans, toxicity
and language-model scores, token counts and encoding, sharding and packing.
``jobs`` applies each of them to a folder of tables.
"""
