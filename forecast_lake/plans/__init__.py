"""Named queries over a data folder, each a function of ``(spark, data_dir)``.

A query passes the folder's tables (see ``sources.tables``) to a job or a report. The folder is
treated as read-only: jobs that write use their own copy in the shared scratch folder.
"""
