"""Building blocks of the DuckDB statements that restate queries in plain SQL, so that tests can compare the two."""

USABLE = "coalesce(http_status BETWEEN 200 AND 299 AND html IS NOT NULL, false)"

WHITESPACE = "(' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(160))"

LEDGER = r"(SELECT line_id, site_id, regexp_replace(value, '\r$', '') AS value FROM ledger_lines)"

CANDIDATES = """(
    SELECT DISTINCT h.* FROM contact_hits h LEFT JOIN crawl_sites USING (site_id)
    WHERE email <> '' AND NOT coalesce(list_contains(blocked_values, email), false)
)"""


def url_key(url: str) -> str:
    cut = f"split_part({url}, '#', 1)"
    arguments = f"array_to_string(list_sort(string_split(substr({cut}, strpos({cut}, '?') + 1), '&')), '&')"
    return f"(CASE WHEN contains({cut}, '?') THEN split_part({cut}, '?', 1) || '?' || {arguments} ELSE {cut} END)"


def host(url: str) -> str:
    authority = f"regexp_extract({url}, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1)"
    return f"nullif(lower(regexp_replace(regexp_replace({authority}, '(?s)^.*@', ''), ':[0-9]*$', '')), '')"


def allowed(url: str) -> str:
    within = f"ends_with('.' || {host(url)}, '.' || lower(domain))"
    return f"coalesce(len(list_filter(allowed_domains, lambda domain: {within})) > 0, false)"
