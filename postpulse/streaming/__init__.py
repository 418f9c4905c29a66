"""Structured Streaming jobs over the feed folder.

Every ``start_*`` function returns the running ``StreamingQuery``.  By
default they trigger on a processing-time interval and run until stopped;
``available_now=True`` processes what is in the folder (paced by
``files_per_trigger``) and stops, which is how backfills and tests run
them.  Each job keeps its progress in a checkpoint folder, so a restart on
the same checkpoint resumes where it stopped.
"""
