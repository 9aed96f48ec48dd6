"""Runnable jobs: one function per published output.

Each job takes a session and the folder of landed tables (plus, where it
publishes, an output folder; by default the session's output root) and
returns the result as a DataFrame.  Jobs that publish a table return the
table as read back from storage.
"""
