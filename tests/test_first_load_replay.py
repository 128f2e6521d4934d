"""The first load of all tenants from settings files, and the nightly replay of the LOESS branch."""

import datetime as dt

import pytest
from shelfwatch.sources.storage import Mart, fresh_folder, settings_from_json
from shelfwatch.sources.tables import Inputs
from tests.builders import dec

UTC = dt.timezone.utc
RUN = dt.datetime(2024, 7, 1, 8, tzinfo=UTC)
RANGE = dt.date(2024, 6, 20), dt.date(2024, 6, 30)

# Made-up settings files: numbers as text, settings left out, a tenant without sources.
SETTINGS = [
    '{"retailer": "northmart", "client": "acmefoods", "countryCode": "us", "StatusDRFE": "ON", "StatusLOESS": "OFF", "lowExpectedEnabled": true}',
    '{"retailer": "northmart", "client": "brightbev", "countryCode": "us", "StatusDRFE": "ON", "StatusLOESS": "ON", "groupParameters": {"minimum_pos": "2"}}',
    '{"retailer": "valuefresh", "client": "acmefoods", "countryCode": "uk", "StatusDRFE": "ON", "lowExpectedEnabled": true,\n'
    ' "groupParameters": {"week_number": "8", "membership_multipler": "1.5", "percentile_high": "0.8"}}',
    '{"retailer": "valuefresh", "client": "brightbev", "countryCode": "uk", "StatusDRFE": "OFF", "StatusLOESS": "OFF"}',
]


@pytest.fixture(scope="module")
def config(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("settings")
    for i, text in enumerate(SETTINGS):
        (folder / f"{i}.json").write_text(text)
    return settings_from_json(spark, str(folder))


def _folder(spark, sales, prices, loads):
    folder = fresh_folder(spark, "made-up")
    key = "hub_organization_unit_hk STRING, hub_retailer_item_hk STRING, sales_dt DATE"
    amounts = [("S", "I", d, dec(u), dec(u), dec(1), ts) for d, u, ts in sales]
    for name, rows, ddl in (("epos_daily", amounts, f"{key}, pos_item_qty DECIMAL(15,2), pos_amt DECIMAL(15,2), on_hand_inventory_qty DECIMAL(15,2), load_ts TIMESTAMP"),
                            ("unit_price", [("S", "I", d, dec(p), ts) for d, p, ts in prices], f"{key}, unit_price_amt DECIMAL(15,2), load_ts TIMESTAMP"),
                            ("load_audit", loads, "sales_dt DATE, load_ts TIMESTAMP")):
        spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_marks_keep_fractions_of_a_second(spark):
    mart, load = Mart(spark, fresh_folder(spark, "marks")), dt.datetime(2024, 6, 24, 6, 23, 40, 500_000, UTC)
    mart.write_mark("lost_sales", "drfe", load, load)
    assert mart.read_mark("lost_sales", "drfe") == load
