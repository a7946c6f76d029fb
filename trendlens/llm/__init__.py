"""Preparing text, pages and vectors for training language models.

Every operator takes and returns DataFrames and works on whole tables. ``queries`` runs each of them
over the tables of one folder.
"""
