"""Jobs that learn classifiers, page templates and replacement XPaths from stored pages."""
