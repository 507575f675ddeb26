"""Operators that turn a text corpus into training data, each as a Spark job.

Every operator takes DataFrames and returns a DataFrame; ``queries`` runs each one over a
folder of stored tables. Nothing outside this subpackage depends on it.
"""
