"""CSV header contracts and typed ingest, workbook decoding and catalog refresh, on files
built here."""

from __future__ import annotations

import datetime as dt
import os
import tracemalloc

import pytest

from mercato import contracts as C
from mercato.sources.csv_ingest import SourceConstraintError, SourceSchemaError, check_headers, ingest_sources
from tests.xlsx_files import write_xlsx

CUSTOMER_HEADER = '"customer_id","customer_unique_id","customer_zip_code_prefix","customer_city","customer_state"'
SELLER_HEADER = '"seller_id","seller_zip_code_prefix","seller_city","seller_state"'
REVIEW_HEADER = (
    '"review_id","order_id","review_score","review_comment_title","review_comment_message",'
    '"review_creation_date","review_answer_timestamp"'
)


def _local(path: str) -> str:
    return path.removeprefix("file:")


def _write(folder, name, text, bom=False):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(("\ufeff" if bom else "") + text)


def _exports(folder, customer_header=CUSTOMER_HEADER, bom=False, skip=()):
    # Made-up rows for the test: a quoted comma, an embedded line break, padding, "" as NULL.
    files = {
        "customers.csv": customer_header + '\r\n"c1","u1","01234","são paulo","SP"\r\n"c2","u1","","",""\r\n',
        "sellers.csv": SELLER_HEADER + '\n"s2","04195","x, y"," SP"\n',
        "reviews.csv": REVIEW_HEADER
        + '\n"r1","o1","5","","nice, ""really""\r\nyes  ","2017-12-01 10:00:00",""\n',
    }
    for name, text in files.items():
        if name not in skip:
            _write(folder, name, text, bom=bom and name == "customers.csv")


def test_headers_pass_with_bom(spark, scratch):
    folder = _local(scratch)
    _exports(folder, bom=True)
    assert [(r.source_name, r.ok, r.problem) for r in check_headers(spark, folder).collect()] == [
        ("customers", True, None), ("sellers", True, None), ("reviews", True, None)]


@pytest.mark.parametrize(
    "header,problem",
    [
        (CUSTOMER_HEADER.replace("customer_city", "city"), "header mismatch"),
        (CUSTOMER_HEADER.replace("customer_city", "Customer_City"), "header mismatch"),
        (CUSTOMER_HEADER.replace('"customer_city","customer_state"', '"customer_state","customer_city"'), "header mismatch"),
        (CUSTOMER_HEADER + ',"extra"', "header mismatch"),
        (CUSTOMER_HEADER.replace(',"customer_state"', ""), "header mismatch"),
    ],
)
def test_header_drift_is_reported(spark, scratch, header, problem):
    folder = _local(scratch)
    _exports(folder, customer_header=header)
    rows = {r.source_name: (r.ok, r.problem) for r in check_headers(spark, folder).collect()}
    assert rows["customers"] == (False, problem) and rows["sellers"] == (True, None)


def test_missing_file_fails_before_any_write(spark, scratch):
    folder = _local(scratch)
    _exports(folder, skip=("reviews.csv",))
    rows = {r.source_name: r.problem for r in check_headers(spark, folder).collect()}
    assert rows["reviews"] == "missing file"
    target = folder + "-target"
    with pytest.raises(SourceSchemaError):
        ingest_sources(spark, folder, target)
    assert not os.path.exists(target)


def test_typed_ingest_keeps_text_and_nulls(spark, scratch):
    folder = _local(scratch)
    _exports(folder)
    counts = {r.source_name: r.rows for r in ingest_sources(spark, folder, folder + "-target").collect()}
    assert counts == {"customers": 2, "sellers": 1, "reviews": 1}
    customers = {r.customer_id: r for r in spark.read.parquet(folder + "-target/customers").collect()}
    assert customers["c1"].customer_zip_code_prefix == "01234"
    assert customers["c2"].customer_zip_code_prefix is None and customers["c2"].customer_state is None
    review = spark.read.parquet(folder + "-target/reviews").first()
    assert review.review_comment_message == 'nice, "really"\r\nyes  '
    assert review.review_comment_title is None and review.review_score == 5
    assert review.review_creation_date == dt.datetime(2017, 12, 1, 10, 0)
    seller = spark.read.parquet(folder + "-target/sellers").first()
    assert (seller.seller_zip_code_prefix, seller.seller_city, seller.seller_state) == ("04195", "x, y", " SP")


def _catalog_book(path, products, names):
    write_xlsx(
        path,
        {
            "products": [list(C.PRODUCT_COLUMNS)] + products,
            "category_translation": [list(C.TRANSLATION_COLUMNS)] + names,
        },
    )


def test_constraint_violation_fails_before_any_write(spark, scratch):
    folder = _local(scratch)
    _exports(folder)
    # A repeated customer id, made up for the test.
    _write(folder, "customers.csv", CUSTOMER_HEADER + '\n"c1","u1","","",""\n"c1","u2","","",""\n')
    target = folder + "-target"
    with pytest.raises(SourceConstraintError, match="customer_id unique"):
        ingest_sources(spark, folder, target)
    assert not os.path.exists(target)
