"""The whole pipeline on made-up landed files: bronze, silver and gold in two runs, then a rerun."""

import datetime as dt
import json
import os

from quarry.plans.pipeline import run_pipeline


def land(root, rel, objs, mtime):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        for o in objs:
            fh.write((o if isinstance(o, str) else json.dumps(o)) + "\n")
    os.utime(path, (mtime, mtime))


def gold(df):
    return sorted((r["Order_MonthYear"], r["Name"], r["total_sales"]) for r in df.collect())


def test_pipeline_two_runs_and_a_rerun(spark, scratch):
    zone = f"{scratch}/zone"
    # Made-up landed files for the test.
    land(zone, "landing/products/2026-01-05/p.json", [{"ProductId": 1, "Name": "pen"}, {"ProductId": 2, "Name": "ink"}], 1_700_000_000)
    land(zone, "landing/orders/2026-01-05/o.json", [{"OrderId": 10, "CustomerId": 5, "Date": "2024-03-02"},
                                                   {"OrderId": 11, "customerId": 6, "Date": "2024-04-01"}], 1_700_000_001)
    land(zone, "landing/sales/2026-01-05/s.json", [{"SaleId": 100, "OrderId": 10, "ProductId": 1, "Quantity": "3"},
                                                  {"SaleId": 101, "OrderId": 10, "ProductId": 1, "Quantity": 1},
                                                  {"SaleId": 102, "OrderId": 11, "ProductId": 2, "Quantity": 2},
                                                  '{"SaleId": 103,'], 1_700_000_002)
    now = dt.datetime(2026, 1, 6, tzinfo=dt.timezone.utc)
    first = run_pipeline(spark, f"{zone}/landing/*/*/*", f"{scratch}/lake", f"{scratch}/cp", now=now)
    assert gold(first) == [("Apr-2024", "ink", 1), ("Mar-2024", "pen", 2)]
    # A later file moves order 11 to March and renames product 2.
    land(zone, "landing/orders/2026-02-02/o.json", [{"OrderId": 11, "CustomerId": 6, "Date": "2024-03-20"}], 1_700_100_000)
    land(zone, "landing/products/2026-02-02/p.json", [{"ProductId": 2, "Name": "pen", "Color": "blue"}], 1_700_100_001)
    second = run_pipeline(spark, f"{zone}/landing/*/*/*", f"{scratch}/lake", f"{scratch}/cp", now=now)
    assert gold(second) == [("Mar-2024", "pen", 3)]
    again = run_pipeline(spark, f"{zone}/landing/*/*/*", f"{scratch}/lake", f"{scratch}/cp", now=now)
    assert gold(again) == gold(second)
