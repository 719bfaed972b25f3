"""Preparing text for language-model training: extraction, filtering, deduplication, mixing,
tokenization and scoring.

Every module holds one operation as a function of DataFrames with column names as parameters;
``queries`` applies them to the stored tables with production settings.
"""
