"""cardwatch: card-payment risk analytics on Spark.

Batch and streaming jobs that clean transaction feeds, profile cards, link
cards into rings through shared addresses and email domains, build feature
tables, train and score a boosted-tree model, apply card-testing and
account-takeover policy rules, and assemble investigation cases from the most
similar policy documents and case notes.

Every job is a plain ``DataFrame -> DataFrame`` function; I/O stays at the
edges in :mod:`cardwatch.sources` and :mod:`cardwatch.streaming`, and
:mod:`cardwatch.plans` wires the jobs to a folder of input tables.
"""

__version__ = "0.1.0"
