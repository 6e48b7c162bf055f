"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every job reads whole tables with read_table and returns a DataFrame; jobs
that must leave tables or files behind write them below the shared folder
named by spark.checkpoint.dir (or a folder the caller passes) and return
what they wrote.
"""
