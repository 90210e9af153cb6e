"""Campaign-agnostic operators that transform DataFrames or fit models on them.

By convention, features are stored in an ``array<double>`` column ``features`` and the 0/1 target in ``label``.
"""
