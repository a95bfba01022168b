"""Named queries over a folder of input tables, organized by topic.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Any tables it writes
go to a scratch folder, or to ``keep_in`` if given; rerunning with the same folder updates or
resumes them. Queries that can be expressed in SQL have a reference ``.sql`` file of the same
name in their package; see ``definitions``.
"""
