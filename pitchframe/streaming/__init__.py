"""Structured Streaming jobs that update stored tables as payloads arrive.

Payloads can be months late, so no job uses a watermark or drops late data. Each returns its running
query. With a trigger interval in `every` (such as "5 minutes") it keeps running; otherwise it
processes the available data and stops. Restarted with the same `out_dir`, it resumes from its
checkpoint.

Catalogues, league files and aliases are read when a stream starts; restart it to pick up changes.
"""
