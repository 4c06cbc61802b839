"""Operators for preparing large text corpora: cleaning, scanning, matching, packing.

Every operator takes DataFrames and returns DataFrames that hold only its own
output columns beside the row id, so columns of the input never clash with
them.  Missing text counts as empty text.  ``queries`` applies the operators to
the tables of a data folder.
"""
