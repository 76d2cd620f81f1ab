"""Operations for preparing text corpora: token counts, filters, de-duplication, scoring and token files.

Each module holds one operator with a general interface and, where a table
folder holds its usual input, a query function ``(spark, tables_dir)``.
"""
