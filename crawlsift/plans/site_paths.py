"""Per-site overrides of a layout's default XPaths, for example after a site redesign.

Overrides map a ``site_id`` to paths keyed by field name; :func:`get_job_paths` lists a job's field names. The path
learners report under the same names, so their output can be used directly.

Every job that reads listings also accepts ``rows``, the elements that mark the start of each entry, along with
absolute paths to its ``links``, ``dates`` or ``texts``. These need not be nested in the row elements: see
:class:`~crawlsift.operators.fields.Entries`, whose ``single`` cell is called ``one_per_row`` here.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions.selections import LEADING_CELL
from crawlsift.operators.fields import (
    Entries,
    Field,
    PathField,
    Rows,
    split_outside_quotes,
)
from crawlsift.plans.crawl import Job
from crawlsift.plans.directory import Directory
from crawlsift.sources.store import read_saved, save

SitePaths = Mapping[int, Mapping[str, str]]

ROWS, ONE_PER_ROW = "rows", "one_per_row"
ROW_SETTINGS = (ROWS, ONE_PER_ROW, "links", "dates", "texts")
# Maps job attributes and row cells to their setting names, where the two differ.
SETTING_NAMES = {
    "shown_range": "range",
    "blocks": ROWS,
    "href": "links",
    "date_text": "dates",
}


def get_job_paths(job: Job) -> dict[str, str]:
    """Return a job's paths by name. If it has ``rows``, their cells (``links``, ``dates``, ``texts``) can be set too."""
    return {name: field.path for name, field in _get_path_fields(job).items()}


def write_site_paths(
    spark: SparkSession, site_paths: SitePaths, table_dir: str
) -> None:
    """Write overrides as a table of ``site_id``, ``field`` and ``path``, overwriting any already in ``table_dir``."""
    rows = [
        (site_id, *setting)
        for site_id, overrides in site_paths.items()
        for setting in overrides.items()
    ]
    save(
        spark.createDataFrame(
            rows, "site_id bigint, field string, path string"
        ).repartition(1),
        table_dir,
    )


def read_site_paths(spark: SparkSession, table_dir: str) -> SitePaths:
    """Collect the overrides saved by :func:`write_site_paths`. Each site has at most a few paths."""
    site_paths = defaultdict(dict)
    for site_id, name, path in read_saved(spark, table_dir).collect():
        site_paths[site_id][name] = path
    return dict(site_paths)


def own_fields(
    sites_df: DataFrame, jobs: Sequence[Job], site_paths: SitePaths
) -> dict[Field, dict[Field, list[int]]]:
    """Map the jobs' default fields to their overrides and the sites using each. Sites of other layouts are skipped.

    Raises ``ValueError`` for an unknown site or field, or an invalid path. Does not read any pages.
    """
    if not site_paths:
        return {}
    layouts = dict(
        sites_df.filter(F.col("site_id").isin(list(site_paths)))
        .select("site_id", "layout")
        .take(len(site_paths))
    )
    if unknown := site_paths.keys() - layouts.keys():
        raise ValueError(f"no such sites: {sorted(unknown)}")
    overrides = defaultdict(lambda: defaultdict(list))
    for job in jobs:
        for site_id in (
            site_id for site_id, layout in layouts.items() if layout == job.layout
        ):
            for default, override in _field_overrides(job, site_paths[site_id]).items():
                overrides[default][override].append(site_id)
    return overrides


def apply_row_overrides(rows: Rows, overrides: Mapping[str, str]) -> Rows:
    """Return a layout's row definition with one site's overrides applied."""
    cells_by_setting = {SETTING_NAMES.get(cell, cell): cell for cell in rows.cells}
    abs_paths = {
        cell: overrides[name]
        for name, cell in cells_by_setting.items()
        if name in overrides
    }
    single_cell = cells_by_setting.get(
        overrides.get(ONE_PER_ROW), overrides.get(ONE_PER_ROW)
    )
    updated_rows = replace(rows, path=overrides.get(ROWS, rows.path))
    if not (abs_paths or single_cell):
        return updated_rows
    if ROWS in overrides or not abs_paths:
        return Entries(
            updated_rows.path, updated_rows.whole_paths | abs_paths, single_cell
        )
    return _infer_rows_from_cells(rows, abs_paths, single_cell)


def _get_path_fields(job: Job) -> dict[str, PathField]:
    fields = (
        {"detail_links": job.links, **job.record_fields}
        if isinstance(job, Directory)
        else vars(job)
    )
    return {
        SETTING_NAMES.get(name, name): field
        for name, field in fields.items()
        if isinstance(field, PathField)
    }


def _field_overrides(job: Job, paths: Mapping[str, str]) -> dict[Field, Field]:
    fields, unused, overrides = _get_path_fields(job), dict(paths), {}
    rows = fields.pop(
        ROWS, job.optional_rows if paths.keys() & {ROWS, ONE_PER_ROW} else None
    )
    if rows:
        overrides[rows] = apply_row_overrides(rows, paths)
        for name in (ROWS, ONE_PER_ROW, *rows.cells):
            unused.pop(SETTING_NAMES.get(name, name), None)
    overrides |= {
        default: replace(default, path=unused.pop(name))
        for name, default in fields.items()
        if name in unused
    }
    if unused:
        raise ValueError(
            f"{job.layout} has no fields {sorted(unused)}; it has {sorted(get_job_paths(job))}"
        )
    return {default: field for default, field in overrides.items() if field != default}


def _infer_rows_from_cells(
    rows: Rows, abs_paths: Mapping[str, str], single_cell: str | None
) -> Rows:
    """Infer a row definition from absolute cell paths when the overrides do not specify ``rows``.

    If the paths end with the default cell paths, only the row path changes. If they fall outside the default rows,
    entries start at the paths' lowest common ancestor, and again at each subsequent match of the leading cell.
    """
    prefixes = {
        path.removesuffix(f"/{rows.cells[cell]}") for cell, path in abs_paths.items()
    }
    if (
        len(prefixes) == 1
        and prefixes.isdisjoint(abs_paths.values())
        and not min(prefixes).endswith("/")
    ):
        return replace(rows, path=prefixes.pop())

    def get_relative_paths(row_path: str) -> dict[str, str]:
        return {
            cell: re.sub("^/", ".//", path[len(row_path) + 1 :])
            for cell, path in abs_paths.items()
        }

    if all(path.startswith(f"{rows.path}/") for path in abs_paths.values()):
        return Rows(rows.path, {**rows.cells, **get_relative_paths(rows.path)})
    if abs_paths.keys() != rows.cells.keys():
        raise ValueError(
            f"{sorted(abs_paths.values())} lie outside the rows: set the rows, or all their cells"
        )
    ancestor = "/".join(
        commonprefix(
            [split_outside_quotes(path, "/")[:-1] for path in abs_paths.values()]
        )
    ).rstrip("/")
    # An element has only one child at each position, so it is a single row if its cell paths start with a positional step.
    if ancestor and all(
        re.match(r"\w+\[\d+]|@", cell_path)
        for cell_path in get_relative_paths(ancestor).values()
    ):
        return Rows(ancestor, get_relative_paths(ancestor))
    return Entries(ancestor or "/html", abs_paths, single_cell or LEADING_CELL)
