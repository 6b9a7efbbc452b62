"""Structured Streaming jobs over incoming update messages and snapshot files.

By default no job uses a watermark, so late messages are never dropped or double-counted.
Each job stores its tables and checkpoints in one directory and resumes from it on restart.
"""
