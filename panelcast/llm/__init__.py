"""Training-text operators: fingerprints, tokens, classifiers, near copies, secrets, mixing.

Every operator takes a DataFrame of texts and column names and returns a
DataFrame. ``queries`` holds one ready-made job per operator over a folder with
a ``documents`` table; nothing outside this subpackage depends on it.
"""
