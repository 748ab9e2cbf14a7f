"""Text preprocessing operators for LLM training. The rest of civiclake does not depend on them.

An operator that adds a column replaces any input column of that name and keeps all others.
"""
