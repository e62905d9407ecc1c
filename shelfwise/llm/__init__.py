"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame.
``runs`` applies each of them to a folder of tables. Nothing outside this
package imports it.
"""
