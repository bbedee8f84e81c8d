"""PII detection and redaction using candidate generators and gradient-boosted trees.

`candidates` generates candidate spans and their features, `boosting` fits and calibrates the trees,
and `detection` handles training, detection and redaction. `examples` provides annotated sentences
to bootstrap a model. Documents are processed using only built-in Spark functions, in a single pass
without a shuffle.
"""
