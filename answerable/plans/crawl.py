"""Jobs over landed API response pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answerable.operators import crawl
from answerable.sources import pages as page_source
from answerable.sources.tables import read_table


def _landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_source.parse_landings(read_table(spark, tables_dir, "api_pages"))


def ingest_question_pages(spark: SparkSession, tables_dir: str, max_pages: int = page_source.MAX_PAGES) -> DataFrame:
    """One row per question item of the kept landing of each run page."""
    return page_source.ingest_question_pages(read_table(spark, tables_dir, "api_pages"), max_pages)


def ingest_question_pages_job(spark: SparkSession, tables_dir: str, items_path: str, quarantine_path: str,
                              max_pages: int = page_source.MAX_PAGES) -> tuple[str, str]:
    """Write the item table partitioned by run_date and the quarantined landings.

    Rerunning replaces only the run_date partitions present in the input.
    """
    landings = _landings(spark, tables_dir)
    items = page_source.explode_items(page_source.chosen_landings(landings), max_pages)
    page_source.write_items(items.select(*page_source.ITEM_COLUMNS), items_path)
    page_source.write_items(page_source.quarantine_bad_pages(landings, "run_date"), quarantine_path)
    return items_path, quarantine_path


def quarantine_bad_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings that cannot be read as an API response, with a reason."""
    return page_source.quarantine_bad_pages(_landings(spark, tables_dir))


def limit_pages(spark: SparkSession, tables_dir: str, max_pages: int = page_source.MAX_PAGES) -> DataFrame:
    """Every landed page within the per-run page cap."""
    return page_source.limit_pages(read_table(spark, tables_dir, "api_pages"), max_pages)


def follow_page_chain(spark: SparkSession, tables_dir: str, max_pages: int = page_source.MAX_PAGES) -> DataFrame:
    """Pages kept by the crawler's page-following rule."""
    return crawl.follow_page_chain(page_source.chosen_landings(_landings(spark, tables_dir)), max_pages)


def ingest_completeness_report(spark: SparkSession, tables_dir: str,
                               max_pages: int = page_source.MAX_PAGES) -> DataFrame:
    """Per crawl run: landings, pages, items and populated fields."""
    pages = read_table(spark, tables_dir, "api_pages")
    chosen = page_source.chosen_landings(page_source.parse_landings(pages))
    return crawl.ingest_completeness_report(pages, chosen, max_pages)


# Reference SQL (DuckDB, tables registered as views under their names).
LIMIT_PAGES_SQL = """
SELECT DISTINCT fetch_id, run_id, page
FROM api_pages
WHERE page <= 3
"""
