"""The anonymised copy of the warehouse: whole, free of names, published at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellarhouse.operators import privacy
from cellarhouse.plans import jobs, sharing
from cellarhouse.sources.schemas import BRONZE_SOURCES
from cellarhouse.sources.store import TableStore
from tests.helpers import data_dir


def exports_of(spark, scale):
    x = jobs.Exports(spark, data_dir(scale))
    return {n: getattr(x, n) for n in BRONZE_SOURCES}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shared_copy_is_whole_and_nameless(spark, scratch, scale):
    exports, store = exports_of(spark, scale), TableStore(spark, scratch)
    report = {r.table_name: r for r in sharing.share_warehouse(spark, exports, store, "one").collect()}
    copy = sharing.shared_copy(store)
    assert set(report) == set(copy) and len(copy) == 6
    assert {n: r.row_count for n, r in report.items()} == {n: df.count() for n, df in copy.items()}
    orders, lines, customers = exports["order_details"], copy["order_lines"], copy["customers"]
    assert lines.count() == orders.count()
    assert report["order_lines"].original_total == orders.agg(F.sum("quantity")).first()[0]
    assert (report["customers"].original_total, report["customers"].shared_total) == (None, None)
    assert report["revenue_ledger"].shared_total != report["revenue_ledger"].original_total
    # Every customer of the shared lines is there exactly once.
    assert customers.count() == customers.select("cust_num").distinct().count()
    assert lines.where("cust_num is not null").join(customers, "cust_num", "left_anti").count() == 0
    assert not {"cust_birth_date", "cust_state", "cust_zip"} & set(customers.columns)
    assert "perturb_k" not in copy["revenue_ledger"].columns
    payers = {r[0] for r in exports["bank_feed"].select("bank_transaction_name").distinct().collect()} - {None}
    assert not payers & {r[0] for r in copy["revenue_ledger"].select("transaction_name").distinct().collect()}


def test_copy_with_a_name_left_is_never_published(spark, scratch, monkeypatch):
    exports, store = exports_of(spark, "sf0.001"), TableStore(spark, scratch)
    monkeypatch.setattr(privacy, "pseudonymize_customers", lambda customers, salt: customers)
    with pytest.raises(sharing.PersonalDataLeft, match="customers"):
        sharing.share_warehouse(spark, exports, store, "one")
    assert store.current("shared", "warehouse") is None and store._versions("shared", "warehouse") == []
