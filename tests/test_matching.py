"""Sales and orders that arrive as streams, batch by batch, against the rule applied to all batches at once."""

from quarry.sources.lake import Lake
from quarry.streaming.matching import match_orders

SALES = "SaleId long, OrderId long, _batch_id long"
ORDERS = "OrderId long, _batch_id long"
# (sale, order, batch) and (order, batch), made up for the test: resent rows, orders before, just in time, too late and never.
SOLD = [(1, 10, 1), (1, 10, 1), (1, 10, 6), (2, 11, 2), (3, 12, 2), (4, 13, 3), (5, None, 3), (6, 10, 7), (7, 14, 8), (8, 15, 5), (1, 16, 9), (9, 17, 12)]
ORDERED = [(10, 1), (10, 4), (11, 6), (12, 7), (14, 9), (15, 5), (18, 10)]


def want(latest):
    first = {}
    for order, batch in ORDERED:
        if batch <= latest:
            first[order] = min(batch, first.get(order, batch))
    pairs = {}
    for sale, order, batch in SOLD:
        if order is not None and batch <= latest:
            pairs[sale, order] = min(batch, pairs.get((sale, order), batch))
    out = set()
    for (sale, order), batch in pairs.items():
        if first.get(order, 99) <= batch + 4:
            out.add((sale, order, "matched", batch, first[order]))
        elif latest >= batch + 4:
            out.add((sale, order, "overdue", batch, None))
    return out


def test_each_pair_is_reported_by_the_batch_that_decides_it(spark, scratch):
    lake, seen = Lake(spark, f"{scratch}/lake"), []
    for low, high in ((0, 1), (1, 2), (2, 6), (6, 7), (7, 7), (7, 12), (12, 12)):
        for name, schema, rows in (("sales", SALES, SOLD), ("orders", ORDERS, ORDERED)):
            spark.createDataFrame([r for r in rows if low < r[-1] <= high], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        found = match_orders(spark.readStream.schema(SALES).parquet(f"{scratch}/sales"), spark.readStream.schema(ORDERS).parquet(f"{scratch}/orders"),
                             lake, f"{scratch}/checkpoint").collect()
        rows = sorted(map(tuple, found), key=str)
        assert rows == sorted(want(high), key=str)
        assert set(seen) <= set(rows)
        seen = rows
