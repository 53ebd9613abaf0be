"""Structured Streaming jobs: the ledger followed live, conversion on arrival,
and request rates. Each keeps its progress and state in a checkpoint folder,
so stopping and starting again resumes where it left off."""
