"""Streaming jobs that incrementally update tables as files arrive in an inbox directory.

Each run processes the available files, checkpoints its progress and stops. Rerunning with the same
directory, in any session, resumes from the checkpoint. Files must be added to the inbox
atomically, as they are when written by Spark or moved in with a rename.
"""
