"""Named jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the Parquet tables ``play_by_play``, ``games``,
``teams`` and ``feed_lines``. Jobs that have an exact SQL statement of
their result keep it beside their code as a ``*_SQL`` constant, written
for any engine that can query those tables as views.
"""
