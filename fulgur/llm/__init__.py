"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface; ``fulgur.llm.jobs`` applies the operators
to the tables of a folder. Operators that need a numerical kernel run it on Arrow batches inside
Spark's tasks (``fulgur.llm.words`` finds and hashes the words of a batch in one vectorised pass).
"""
