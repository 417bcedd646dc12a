"""Jobs that prepare text for training language models.

Each module holds one operator over documents, pages or vectors, and the job
that applies it to a tables folder.
"""
