"""parlance: transcript analytics on Spark.

Turns transcripts into numbered 15-word chunks, labels chunk sentiment,
finds entity mentions, summarises transcripts and answers the dashboard
questions (sentiment distribution and timeline, top tags, where tags first
appear and cluster, the most frequent summary) over a whole corpus, in batch
or with Structured Streaming.

Every operator is a plain ``DataFrame -> DataFrame`` function; the batch and
streaming jobs share them.
"""

__version__ = "0.1.0"
