"""DataFrame transformations for extraction, filtering, link following, pagination, ledgers and graphs."""
