"""Reports on crawl results and crawl health."""
