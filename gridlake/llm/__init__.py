"""Operators that prepare text and embeddings for language-model training.

Each module holds one operator with a general interface and the job that runs
it on a folder of tables; ``corpus_pipeline.py`` at the repository top chains
five of them.
"""
