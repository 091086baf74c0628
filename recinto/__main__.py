"""Command line: run one job over a tables folder.

    python -m recinto JOB TABLES_DIR [--out PATH] [--database NAME] [--master URL] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet. ``--database`` names the catalog database for jobs that publish
tables (refresh_all, refresh_from_feeds, load_with_quarantine, ingest_pending,
export_province_csv).
"""

from __future__ import annotations

import argparse
import sys

from recinto.plans import cinemas, contacts, export, files, history, indicators, ingest, landing, localities, publish, quality, snapshots, venues
from recinto.plans.refresh import refresh_from_feeds
from recinto.session import build_session

JOBS = {
    "venues": venues.venues,
    "cinema_summary": cinemas.cinema_summary,
    "indicators": indicators.indicators,
    "ordered_indicators": indicators.ordered_indicators,
    "current_venues": publish.current_venues,
    "latest_snapshots": files.latest_snapshots,
    "failed_fetches": files.failed_fetches,
    "feed_freshness": files.feed_freshness,
    "check_constraints": quality.check_constraints,
    "parse_payloads": landing.parse_payloads,
    "schema_drift": landing.schema_drift,
    "snapshot_diff": history.snapshot_diff,
    "field_changes": history.field_changes,
    "csv_scan": landing.csv_scan,
    "contact_directory": contacts.contact_directory,
    "fill_locality_codes": localities.fill_locality_codes,
    "monthly_venue_counts": localities.monthly_venue_counts,
    "snapshot_completeness": snapshots.snapshot_completeness,
    "listing_survival": snapshots.listing_survival,
}

PUBLISHING = {
    "refresh_all": publish.refresh_all,
    "refresh_from_feeds": refresh_from_feeds,
    "load_with_quarantine": publish.load_with_quarantine,
    "ingest_pending": ingest.ingest_pending,
    "export_province_csv": export.export_province_csv,
}


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="recinto", description="Run a venue-feed job over a tables folder.")
    parser.add_argument("job", choices=sorted([*JOBS, *PUBLISHING]))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--database", help="catalog database for publishing jobs")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"recinto-{args.job}", master=args.master)
    if args.job in PUBLISHING:
        result = PUBLISHING[args.job](spark, args.tables_dir, database=args.database)
    else:
        result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
