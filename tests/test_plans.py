"""Plan shapes: pushdown and pruning at the scan, partial limits before shuffles, no Python in hot paths."""

from quarry.plans import cleaning, gold, reports, silver
from quarry.sources.tables import ORDERS, PRODUCTS, SALES


def plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushdown_pushes_both_filters_and_prunes_columns(spark, sf001):
    p = plan(cleaning.scan_pushdown(spark, sf001))
    assert "PushedFilters: [IsNotNull(ProductId), IsNotNull(_batch_id), EqualTo(ProductId,400000001)" in p
    assert "GreaterThanOrEqual(_batch_id,10)" in p and "LessThanOrEqual(_batch_id,20)" in p
    assert "ReadSchema: struct<SaleId:bigint,ProductId:bigint,Quantity:bigint,_batch_id:bigint>" in p


def test_flagship_has_group_limit_and_no_python(spark, sf001):
    df = gold.top_product_by_month(silver.refined(spark, sf001, SALES), silver.refined(spark, sf001, ORDERS),
                                   silver.refined(spark, sf001, PRODUCTS))
    p = plan(df)
    assert "WindowGroupLimit" in p
    assert "Python" not in p and "ArrowEval" not in p


def test_refined_scan_reads_only_entity_columns(spark, sf001):
    p = plan(silver.refined(spark, sf001, PRODUCTS))
    assert "ReadSchema: struct<ProductId:bigint,Name:string,ManufacturedCountry:string,WeightGrams:bigint,_batch_id:bigint,_source_file:string,_ingested_at:timestamp>" in p


def test_sales_meet_products_only_after_aggregation(spark, sf001):
    df = reports.top_seller_per_country(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # The join to products sits above the per-product aggregate of sales.
    assert text.index("Join") < text.rindex("Aggregate [ProductId")


def test_small_dimension_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(reports.sales_by_region(spark, sf001))


def test_orc_filter_reaches_the_orc_reader(spark, sf001):
    from quarry.plans import io_jobs
    p = plan(io_jobs.orc_roundtrip(spark, sf001))
    assert "Scan orc" in p and "PushedFilters: [IsNotNull(_batch_id), EqualTo(_batch_id,7)]" in p
