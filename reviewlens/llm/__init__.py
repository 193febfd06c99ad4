"""Operations that prepare large text corpora for language-model training.

Each module holds one operator as functions on DataFrames, and a job
``job(spark, folder)`` that applies it to the Parquet tables of a folder.
Texts are always processed whole. Text columns may hold nulls, which count as
empty texts unless a module says otherwise.
"""
