"""Default dates, output directory and XPaths for the built-in queries."""

import re
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.plans.crawl import Job
from crawlsift.plans.site_paths import SitePaths, get_job_paths
from crawlsift.scratch import new_scratch_path

RUN_DATE = date(2024, 3, 1)
DAYS_BACK = 2
TARGET_DAY = RUN_DATE - timedelta(DAYS_BACK)
FIRST_DAY = date(2024, 2, 17)

# Sites that have fully migrated to v2 of their layout, and sites with a mix of v1 and v2 pages.
MIGRATED_SITES = (8, 16, 43)
MIGRATING_SITES = (1, 2, 10, 29, 33)


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new path in the shared scratch directory, kept until the application exits."""
    return out_dir or new_scratch_path(spark, "output")


def to_redesigned_path(path: str) -> str:
    """Convert an XPath to v2 of its layout, which renamed one class and every ID except that of the search box."""
    return re.sub(r'@id="(?!query")', '@id="v2-', path).replace(
        "results_title", "result-head"
    )


def redesigned_site_paths(sites_df: DataFrame, jobs: Sequence[Job]) -> SitePaths:
    """Return the XPath overrides for migrated and migrating sites."""
    site_ids = [*MIGRATED_SITES, *MIGRATING_SITES]
    paths_by_layout = {job.layout: get_job_paths(job) for job in jobs}
    return {
        site_id: {
            name: (
                to_redesigned_path(path)
                if site_id in MIGRATED_SITES
                else f"{path} | {to_redesigned_path(path)}"
            )
            for name, path in paths_by_layout.get(layout, {}).items()
            if to_redesigned_path(path) != path
        }
        for site_id, layout in sites_df.filter(F.col("site_id").isin(site_ids))
        .select("site_id", "layout")
        .collect()
    }
