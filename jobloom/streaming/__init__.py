"""Incremental versions of the batch jobs, driven by crawl files arriving in a folder."""
