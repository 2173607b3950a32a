"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents or vectors; ``queries``
applies them to a folder of tables with production parameters.
"""
