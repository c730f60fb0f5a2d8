"""Web archive support: write pages as WARC files and read them back, including segmented and chunked records."""
