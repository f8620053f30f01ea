"""Preparing text for language-model training: filters, duplicates, token counts, archives and scores.

Every operator takes a table of documents (doc_id, text and whatever else) and
returns a DataFrame. Only the columns an operator names are read, so tables may
carry others under any name. A null text counts as an empty one.
"""
