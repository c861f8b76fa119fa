"""Operators for preparing text corpora: extraction, cleaning, deduplication,
decontamination, scoring, personal data, token files and packing.

Every operator takes and returns DataFrames. Where work runs in Python it runs inside
``mapInArrow`` tasks on column batches (numpy and Arrow), with Spark doing the
partitioning, shuffles and joins. :mod:`fundscope.llm.jobs` holds the ready-made jobs with
the signature ``job(spark, root)``.
"""
