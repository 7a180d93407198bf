"""Operators that prepare text for training language models.

Each module holds one operator as functions from DataFrames to DataFrames; ``queries``
applies them to the tables of a folder. Operators select the columns they name and ignore
all others, so extra columns of any name do no harm.

Operators that work on whole texts run numpy code on Arrow batches inside Spark tasks. A
task holds one Arrow batch (``spark.sql.execution.arrow.maxRecordsPerBatch`` rows) and
the state its module describes; lower that setting where texts are very long.
"""
