"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator that takes and returns DataFrames: quality
classification, line and document deduplication, benchmark decontamination,
fingerprints, licence scans, language-model scores, chat formatting, and
tokenised output.  ``queries`` applies them to the tables of a data folder.
"""
