"""Preparing text corpora for language-model training: one module per operator,
``queries`` with the named queries built from them."""
