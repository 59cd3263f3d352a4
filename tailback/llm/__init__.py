"""Operators that turn a web crawl into training data for language models.

Each module contains one operator or shared utility, and :mod:`tailback.llm.queries` applies the
operators to a directory of tables. Nothing else in the library depends on this subpackage.
"""
