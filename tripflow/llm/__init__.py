"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator; `plans` holds the jobs that apply them to whole
tables. Helpers shared between operators:

* `storage`: materialising an intermediate result in the shared checkpoint folder,
* `positions`: ranks and running totals over groups of any size,
* `graph`: connected components,
* `links`: counting similar pairs inside buckets of any size.
"""
