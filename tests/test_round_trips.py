"""Round trips and edits checked against the rows they started from, on normal and odd tables."""

import pytest

from cardlake.jobs import  warehouse
from cardlake.plans.cleaning import clean_customers
from cardlake.tables import Tables
from tests.conftest import tables


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_feeds_write_what_the_cleaners_return(spark):
    out = warehouse.run_dir(spark, "feeds_check")
    counts = {r.output: r.row_count for r in warehouse.clean_feeds(spark, tables("odd"), out).collect()}
    back = warehouse.read_cleaned_feeds(spark, out)
    t = Tables(spark, tables("odd"))
    from cardlake.plans import cleaning
    same(back["customer"], cleaning.clean_customers(t.cust_raw))
    same(back["branch"], cleaning.clean_branches(t.branch_raw))
    same(back["transaction"], cleaning.clean_transactions(t.card_txn_raw))
    assert counts == {k: v.count() for k, v in back.items()}


def python_flatten(doc_id, text):
    """The catalogue rules stated with the standard library's XML parser, one document at a time."""
    import xml.etree.ElementTree as ET

    root = ET.fromstring(text)
    rows = []
    for genre in root.findall("genre"):
        for decade in genre.findall("decade"):
            for movie in decade.findall("movie"):
                fmt = movie.find("format")
                year = movie.find("year")
                desc = movie.find("description")
                rating = movie.find("rating")
                rows.append((doc_id, len(rows) + 1, genre.get("category"), decade.get("years"), movie.get("title"),
                             movie.get("favorite"), None if fmt is None else "".join(fmt.itertext()),
                             None if fmt is None else fmt.get("multiple"),
                             int(year.text.strip()) if year is not None and year.text and year.text.strip() else None,
                             None if rating is None else "".join(rating.itertext()),
                             None if desc is None else "".join(desc.itertext()).strip()))
    return rows
