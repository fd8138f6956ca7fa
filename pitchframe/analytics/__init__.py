"""DataFrame transformations that build reports from match results and cleaned event logs.

Inputs are passed as arguments, so the reports work on both stored tables and reader output.
"""
