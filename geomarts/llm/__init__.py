"""Preparation of training text: near-duplicates, repeats, contamination, language, toxicity, licences, mixing.

Operators take DataFrames in the shape of ``documents`` (doc_id, text, lang,
source, n_chars) or ``embeddings`` (vec_id, embedding, label); ``jobs`` binds
them to the tables of a folder.
"""
