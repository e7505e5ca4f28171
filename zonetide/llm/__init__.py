"""Operators that preprocess a text corpus for language model training.

Each operator takes and returns DataFrames; `queries` applies them to the tables in a data
directory. Unless documented otherwise, an operator preserves all input rows and columns, and an
output column overwrites any input column of the same name. IDs may be null or duplicated.
"""
