"""Text-corpus operators: filtering, deduplication, personal data, scoring, tokenisation and packing.

Each module holds one operator as functions from DataFrames to DataFrames, and a
``*_job(spark, base)`` function that applies it to the tables under ``base``.
"""
