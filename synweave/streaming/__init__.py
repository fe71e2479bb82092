"""Structured Streaming jobs that update persisted tables as files arrive in an input folder.

Events can arrive arbitrarily late, so no watermark could ever expire state. State is therefore
kept in persisted tables rather than executor memory. Micro-batch ``n`` reads those tables as they
were before version ``n + 1`` and commits that version, so replaying a batch after a restart
computes the same rows and is idempotent.
"""
