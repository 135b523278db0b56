"""The maintained revenue summary against one built afresh."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import SMALL, assert_rows_match, duck_rows
from wareflow.plans import revenue_summary as summary
from wareflow.sources import tables

SALE = "sale_id long, customer_id long, product_id long, date_id long, quantity int, amount decimal(12,2)"


def afresh(sales, revisions, cities):
    """Summary by plain Python; dates 1 to 3 are months 1 to 3, products have the category of their number."""
    current = {}
    for row in sorted([(*s, 0.0, -1) for s in set(sales)] + revisions, key=lambda r: r[6:8]):
        current[row[0]] = row
    groups = {}
    for _, customer, product, date, _, amount, *_ in current.values():
        key = (2020 if date else None, date, str(product), cities.get(customer))
        groups.setdefault(key, []).append(amount)
    known = {k: [a for a in v if a is not None] for k, v in groups.items()}
    return {(*k, len(v), len(known[k]), sum(known[k]) if known[k] else None, max(known[k], default=None)) for k, v in groups.items()}


def test_every_batch_equals_a_new_summary(spark, tmp_path, monkeypatch):
    rnd, cities = random.Random(5), {1: "A", 2: "a ", 3: None}
    sale = lambda i: (i, rnd.choice([1, 2, 3, 9, None]), rnd.choice([1, 2]), rnd.choice([1, 2, 3, None]), 1,
                      rnd.choice([None, Decimal("5.00"), Decimal("7.50"), Decimal("-3.00"), Decimal("90.00")]))
    sales = [sale(i) for i in range(40)]
    sales += sales[:5]
    dims = [spark.createDataFrame(list(cities.items()), "customer_id long, customer_city string"),
            spark.createDataFrame([(1, "1"), (2, "2")], "product_id long, product_category string"),
            spark.createDataFrame([(d, 2020, d) for d in (1, 2, 3)], "date_id long, year int, month int")]
    root, seen = str(tmp_path), []
    summary.start_summary(spark, root, spark.createDataFrame(sales, SALE), *dims)
    read = lambda: {tuple(r) for r in summary.read_summary(spark, root).collect()}
    assert read() == afresh(sales, [], cities)
    for number in range(3):
        batch = [(*sale(rnd.randrange(50)), float(rnd.choice([1, 5 + number, 6 + number])), 100 * number + i) for i in range(30)]
        revisions = spark.createDataFrame(batch, SALE + ", update_ts double, rev_id long")
        before = read()
        with monkeypatch.context() as patched:
            patched.setattr(summary, "_publish", lambda *a: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                summary.apply_revisions(spark, root, revisions, *dims)
        assert read() == before
        summary.apply_revisions(spark, root, revisions, *dims)
        seen += batch
        assert read() == afresh(sales, seen, cities)
    summary.apply_revisions(spark, root, revisions, *dims)
    summary.condense_summary(spark, root)
    assert read() == afresh(sales, seen, cities)


def test_all_batches_of_the_delivery(spark, tmp_path):
    sales, *dims = tables.warehouse_inputs(spark, SMALL)
    summary.start_summary(spark, str(tmp_path), sales, *dims)
    revisions = tables.read_input(spark, SMALL, "sale_revisions")
    for low, high in ((1, 6), (7, 12)):
        summary.apply_revisions(spark, str(tmp_path), revisions.where(F.col("batch_no").between(low, high)), *dims)
    found = summary.read_summary(spark, str(tmp_path))
    assert_rows_match([tuple(r) for r in found.collect()], duck_rows(summary.REVENUE_SUMMARY_SQL, SMALL))


def test_a_small_batch_compares_few_stored_sales(spark, tmp_path, monkeypatch):
    sales, *dims = tables.warehouse_inputs(spark, SMALL)
    summary.start_summary(spark, str(tmp_path), sales, *dims)
    batch = (sales.where("sale_id % 1000 = 0").dropDuplicates(["sale_id"])
             .withColumns({"amount": F.lit(None).cast("decimal(12,2)"), "update_ts": F.lit(9.0), "rev_id": F.col("sale_id")}))
    latest, seen = summary.latest_by, []
    monkeypatch.setattr(summary, "latest_by", lambda df, keys, order: ("live" in df.columns and seen.append(df.count())) or latest(df, keys, order))
    summary.apply_revisions(spark, str(tmp_path), batch, *dims)
    assert len(seen) == 2 and batch.count() <= min(seen) and max(seen) < 0.25 * sales.count()
