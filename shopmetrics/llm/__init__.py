"""Building blocks for preparing language-model training data on Spark.

Each module holds one operator over tables of documents, pages or vectors;
``jobs`` applies them to a folder of stored tables.
"""
