"""Readers and writers: warehouse tables, delimited text, intake line tables, model directories."""
