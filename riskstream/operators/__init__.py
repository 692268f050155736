"""DataFrame-to-DataFrame transforms; each works on batch and streaming frames
unless its docstring says it needs a whole table."""
