"""Preparation of language-model training text: filtering, de-duplication, scans, scoring and packing.

Nothing else in the library imports this subpackage.
"""
