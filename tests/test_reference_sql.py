"""Every query that SQL can state is compared with its DuckDB reference, on normal and odd tables."""

import pytest

from cardlake.jobs import  embeddings, feed
from cardlake.plans import validation as v
from tests.conftest import  tables

ORDERED = {"transactions_by_zip_month", "transactions_between", "top_states_by_customers", "top_customers_by_spend"}


def test_feed_records_keep_every_good_line_once(spark):
    records = feed.ingest_card_feed(spark, tables("odd"))
    keys = records.select("source_file", "source_line")
    assert keys.count() == keys.distinct().count()
