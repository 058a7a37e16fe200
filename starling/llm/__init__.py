"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and the query that
applies it to a folder of tables. Operators read only the columns they name,
treat a NULL text as an empty one, and process whole texts.
"""
