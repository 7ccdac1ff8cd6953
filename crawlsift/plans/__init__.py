"""End-to-end crawl plans, each expressed as a single chain of joins over stored pages."""
