"""Main content extraction for web pages, based on the text and punctuation ratios of tag paths."""
