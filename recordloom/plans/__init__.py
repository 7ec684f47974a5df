"""Batch jobs.

Jobs that read the standard tables take ``(spark, data_dir)`` and return their result. Jobs that
write also take ``output``, which defaults to a new directory in the shared workspace.
"""
