"""Main text extraction from web pages using a linear-chain conditional random field (CRF).

`blocks` splits a page into text blocks at the leaves of its DOM, `features` extracts their
features, `crf` labels the block sequence, and `extraction` trains and applies the model with Spark.
`layouts` generates synthetic labelled pages to bootstrap a model.
"""
