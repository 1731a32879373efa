"""Command line: run the detection job and write the submission file.

    python -m txnrisk.cli --data DIR --out DIR [--run-date YYYY-MM-DD] [--csv-lines]

``DIR`` holds ``transfers``, ``alerts`` and ``score_list`` as Parquet, or with
``--csv-lines`` the delivered CSV files as the table ``csv_lines``, which are first ingested into a new
folder; its name is printed, to go on from there after a failure.  Stage outputs are kept under
the session's ``spark.checkpoint.dir``, so rerunning after a failure resumes from the last finished
stage.  The exit status is 1 when any stage fails.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys
import traceback


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="txnrisk")
    ap.add_argument("--data", required=True)
    ap.add_argument("--out", required=True)
    ap.add_argument("--run-date", default=_dt.date.today().isoformat())
    ap.add_argument("--csv-lines", action="store_true")
    args = ap.parse_args(argv)
    from pyspark.sql import SparkSession

    from txnrisk.plans.pipeline import detect_accounts_to
    from txnrisk.session import run_dir
    from txnrisk.sources.deliveries import ingest_deliveries
    from txnrisk.sources.tables import table

    spark = SparkSession.builder.appName("txnrisk-detect").getOrCreate()
    try:
        data = args.data
        if args.csv_lines:
            data = run_dir(spark, "deliveries")
            print(f"ingesting deliveries into {data}")
            ingest_deliveries(table(spark, args.data, "csv_lines"), data)
        flags = detect_accounts_to(spark, data, args.out, _dt.date.fromisoformat(args.run_date))
        print(f"flagged {flags.filter('label = 1').count()} of {flags.count()} scoring lines")
        return 0
    except Exception:
        traceback.print_exc()
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
