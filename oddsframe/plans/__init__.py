"""End-to-end jobs: each composes sources and operators into one plan.

The ``*_job`` functions take a session and the folder holding the feeds
and return the result DataFrame; jobs that publish tables write them
under the session's shared output folder first.
"""
