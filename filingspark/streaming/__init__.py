"""Structured Streaming jobs over export rows arriving as files.

Each job reads one folder of arriving Parquet files per filing type, keeps
its progress in a checkpoint folder and writes its results with
``foreachBatch`` into partitions keyed by the batch id, replaced by
dynamic overwrite.  A batch replayed after a stop therefore replaces its
own earlier output instead of adding to it, which together with the
checkpointed source offsets gives exactly-once results.
"""
