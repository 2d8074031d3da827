"""Preparing text corpora for language-model training on Spark.

Each module is one operator over DataFrames of documents, web pages or conversations;
``jobs`` runs them over a folder of tables.  Nothing else in the library imports this
subpackage.
"""
