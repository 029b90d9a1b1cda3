"""End-to-end jobs over a table folder: each takes ``(spark, root)``.

``root`` is the folder holding the stored input tables (``<name>.parquet``).
Jobs that store results write under a fresh run folder below the session's
shared working folder (see :mod:`filingspark.session`).
"""
