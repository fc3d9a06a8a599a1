"""Corpus preparation for language models: filtering, near duplicates, tokens, packing, archives.

Nothing else in ``ledgerloom`` imports this package. Every operator takes DataFrames and
returns a DataFrame; ``queries`` wires them to the landed text tables.
"""
