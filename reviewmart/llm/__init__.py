"""Operators that prepare text corpora for training: language identification, URL rules,
chat rendering, licence detection, token counts, tokenisation, benchmark decontamination,
main-text extraction and the removal of exact and near copies.

Each module holds one operator over DataFrames and a function of ``(spark, source_dir)``
that applies it to the stored tables.
"""
