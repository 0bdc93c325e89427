"""Streaming jobs.

Each ``start_*`` function takes a stream and ``StreamSettings`` and returns a running
``StreamJob``. The functions that take ``(spark, data_dir)`` run the same jobs over the tables in a
directory until all available data is processed. Reusing a ``work_dir`` resumes from its checkpoint.

No job uses a watermark. Events arrive days late and some device clocks are decades ahead, so any
watermark would drop valid events.
"""
