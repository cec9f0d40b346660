"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator working on DataFrames; ``queries`` applies the
operators to whole tables of a folder. Nothing outside this subpackage
imports it.
"""
