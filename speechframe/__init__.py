"""speechframe: speech-corpus processing on Spark DataFrames.

Recordings, time-aligned annotation tiers, transcripts, embeddings and model
outputs are tables; every operator is a function from DataFrames to a
DataFrame, so operators compose with ``DataFrame.transform`` and Catalyst plans
the whole job.

Sub-packages:

* ``sources``    readers and writers: the corpus tables, WAV, ELAN, TSV, ARPA, results
* ``functions``  column-level helpers: text preparation, edit distance, statistics
* ``operators``  the corpus operators: tiers, segmentation, audio, language id,
                 decoding, training-set preparation, n-gram models, evaluation
* ``plans``      whole jobs over a corpus folder, each ``(spark, root) -> DataFrame``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
