"""Text and embedding operators for preparing language-model training data.

Each module holds one operator on Spark DataFrames and the job that applies it
to a folder of tables. Shared helpers: ``text_arrays`` (texts as flat NumPy
arrays inside Arrow tasks), ``bpe`` (byte-pair encoding of many texts at once)
and ``components`` (connected groups from links).
"""
