"""Tests for fetching and landing source data. All feeds, URLs and credentials are fake."""

import io
import json
import os
import zipfile
from datetime import date, datetime
from urllib.parse import urlsplit

import pytest

from orderloom.jobs import JOBS
from orderloom.plans.intake.feeds import fetch_feeds
from orderloom.sinks.workbooks import build_workbook_bytes
from orderloom.sources.live_feeds import (
    FeedAccess,
    FeedClient,
    FeedError,
    Request,
    send_over_http,
)
from tests.support.tables import read_rows

DAY = date(2025, 10, 15)
LOGIN_RESPONSE = 200, "<Login><Token> abc </Token></Login>"


def page(order_count: int) -> tuple[int, str]:
    return 200, f"<Orders>{'<Order/>' * order_count}</Orders>"


def make_stub_client(*responses) -> tuple[FeedClient, list[Request]]:
    """Return an XML client (page size 2) that receives `responses` in order, and a list recording its requests."""
    response_iter, sent_requests = iter(responses), []

    def send(request: Request) -> tuple[int, str]:
        sent_requests.append(request)
        if isinstance(response := next(response_iter), Exception):
            raise response
        return response

    account = {"api_url": "https://bolt.example", "api_key": "a&b"}
    return (
        FeedClient(
            FeedAccess(lambda shop: account, send, {"xml": 2}, first_pause_seconds=0),
            "bolt",
            "xml",
        ),
        sent_requests,
    )


def test_client_logs_in_once_and_paginates_until_partial_page():
    client, sent_requests = make_stub_client(LOGIN_RESPONSE, page(2), page(1))
    assert list(client.pages(DAY)) == [page(2)[1], page(1)[1]]
    assert sent_requests[0].body == "<Params><ApiKey>a&amp;b</ApiKey></Params>"
    assert sent_requests[2].headers["Authorization"] == "Bearer abc"
    assert (
        "<DateEnd>2025.10.15</DateEnd><LimitNum>2</LimitNum><LimitStart>2</LimitStart>"
        in sent_requests[2].body
    )


def test_client_retries_on_rate_limit_timeout_and_expired_token():
    client, _ = make_stub_client(
        LOGIN_RESPONSE, (429, ""), TimeoutError(), (401, ""), LOGIN_RESPONSE, page(0)
    )
    assert list(client.pages(DAY)) == [page(0)[1]]


def test_client_retries_unreadable_page_and_continues_pagination():
    client, _ = make_stub_client(
        LOGIN_RESPONSE, (200, "<Orders><Ord"), page(2), (200, "<Error/>"), page(1)
    )
    assert list(client.pages(DAY)) == [page(2)[1], page(1)[1]]


@pytest.mark.parametrize(
    ("answers", "problem"),
    [
        ([(401, "")], "status 401"),
        ([(200, "<Error/>")], "no token"),
        ([LOGIN_RESPONSE, (404, "")], "status 404"),
        ([LOGIN_RESPONSE, *[(503, "")] * 4], "last of 4 attempts"),
        ([LOGIN_RESPONSE, page(2), *[(200, "<Orders><Ord")] * 4], "unreadable"),
        ([LOGIN_RESPONSE, page(2), page(2)], "ignores paging"),
    ],
)
def test_persistent_failures_raise_feed_error(answers, problem):
    with pytest.raises(FeedError, match=problem):
        list(make_stub_client(*answers)[0].pages(DAY))


def test_responses_are_decoded_with_declared_charset():
    assert send_over_http(Request("data:text/xml;charset=iso-8859-2,%F5", {}))[1] == "ő"


def test_fetched_orders_are_loaded_when_other_shops_fail(spark, out_dir):
    responses = {
        "/login": LOGIN_RESPONSE[1],
        "/getOrder": "<Orders><Order><Key>R-1</Key></Order></Orders>",
        "/token": json.dumps({"access_token": "abc"}),
        "/orders": json.dumps({"items": [{"href": "x/7/"}, {"id": 7}, {"id": "gone"}]}),
        "/orders/7": json.dumps({"innerId": "1", "customerGroup": {"href": "x/g"}}),
        "/customerGroups/g": json.dumps({"name": "Törzs"}),
    }

    def send(request: Request) -> tuple[int, str]:
        url = urlsplit(request.url)
        return (
            (200, responses[url.path])
            if url.path in responses and url.netloc != "down.example"
            else (500, "")
        )

    def get_account(shop: str) -> dict:
        if shop == "new":
            raise FileNotFoundError(shop)
        secrets = dict.fromkeys(["api_key", "client_id", "client_secret"], "made-up")
        return {
            "api_url": f"https://{shop}.example",
            "token_url": f"https://{shop}.example/token",
            **secrets,
        }

    shop_feeds = [
        ("a", "xml"),
        ("a", "xml"),
        ("b", "json"),
        ("c", "export"),
        ("down", "xml"),
        ("new", "xml"),
    ]
    shop_list = spark.createDataFrame(shop_feeds, ["shop", "feed"])
    for _ in range(2):
        report = fetch_feeds(
            shop_list,
            date(2025, 10, 14),
            DAY,
            FeedAccess(get_account, send, attempts=1),
            out_dir,
        )

    counts = sorted(report.select("shop", "kind", "responses", "failures").collect())
    assert counts[:3] == [
        ("a", "page", 2, 0),
        ("b", "detail", 1, 1),
        ("b", "page", 2, 0),
    ]
    assert counts[3:] == [("down", "page", 0, 2), ("new", "page", 0, 2)]
    orders = JOBS["json_order_table"](spark, out_dir)
    assert orders.select(
        "order_ref", "fetch_id", "listings", "customer_group"
    ).collect() == [("7", 3, 8, "Törzs")]
    outcomes = (
        JOBS["paged_fetch_audit"](spark, out_dir).groupBy("shop", "outcome").count()
    )
    expected = {
        "a": "complete",
        "b": "complete",
        "down": "incomplete",
        "new": "incomplete",
    }
    assert sorted(outcomes.collect()) == [
        (shop, outcome, 4) for shop, outcome in expected.items()
    ]


def test_replayed_fetches_land_retrieved_data_and_report_outcomes(
    spark, landing, out_dir
):
    json_login = 200, '{"access_token": "abc"}'
    recorded_runs = {
        (1, "xml"): {
            "login": [(503, ""), LOGIN_RESPONSE],
            "page/0": [(401, ""), (200, "<"), (None, None), page(2)],
        }
        | {"page/1": [page(1)], "page/2": [page(2)]},
        (2, "xml"): {
            "login": [LOGIN_RESPONSE],
            "page/0": [page(2)],
            "page/1": [(403, ""), page(2)],
            "page/2": [page(0)],
        },
        (3, "xml"): {"login": [(200, "<Login><Token/></Login>")], "page/0": [page(1)]},
        (4, "xml"): {"login": [LOGIN_RESPONSE], "page/0": [*[(429, "")] * 4, page(1)]},
        (5, "json"): {
            "login": [json_login],
            "page/0": [(200, '{"items": [{"id": 7}, {"href": "x/7"}]}')],
        }
        | {
            "page/1": [(200, '{"items": [{"id": 8}]}')],
            "orders/7": [(200, '{"customerGroup": {"href": "x/g"}}')],
        }
        | {"orders/9": [(200, "{}")], "customerGroups/g": [(200, '{"name": "Törzs"}')]},
    }
    responses = [
        {
            "run_id": run_id,
            "request": request,
            "status": status,
            "body": body,
            "answered_at": datetime(2025, 9, 1),
        }
        for (run_id, _), requests in recorded_runs.items()
        for request, attempts in requests.items()
        for status, body in attempts
    ]
    landing.add(
        feed_runs=[
            {"run_id": run_id, "shop": "bolt", "feed": feed, "page_size": 2}
            for run_id, feed in recorded_runs
        ],
        feed_responses=[
            {"response_id": i, **response} for i, response in enumerate(responses)
        ],
    )
    for _ in range(2):
        report = JOBS["land_feed_responses"](spark, landing.path, out_dir).orderBy(
            "run_id"
        )
    assert report.select(
        "outcome", "pages", "listed", "details", "failed_details"
    ).collect() == [
        ("complete", 2, 3, 0, 0),
        ("cut_short", 1, 2, 0, 0),
        ("no_login", 0, 0, 0, 0),
        ("cut_short", 0, 0, 0, 0),
        ("partial", 2, 3, 1, 1),
    ]
    assert JOBS["json_order_table"](spark, out_dir).select(
        "order_ref", "customer_group"
    ).collect() == [("7", "Törzs")]
    assert len(read_rows(out_dir, "xml_pages")) == 3


def test_downloads_are_deduplicated_across_runs(spark, landing, out_dir):
    workbook = build_workbook_bytes([["Dátum"], ["a,b"]])
    other_workbook = build_workbook_bytes([["x"]])
    downloads = [
        ("a.xlsx", workbook),
        ("_b.xlsx", None),
        ("a.xlsx", workbook),
        ("a.xlsx", other_workbook),
        *[("c.xlsx", workbook)] * 2,
    ]
    metadata = {"run_at": datetime(2025, 9, 2), "modified_at": datetime(2025, 9, 1)}
    files = [
        {**metadata, "file_id": i, "file_name": name, "content": data}
        for i, (name, data) in enumerate(downloads)
    ]
    for batch in (files[:2], files[2:]):
        ledger = JOBS["land_downloads"](
            spark, landing.add(download_files=batch).path, out_dir
        ).orderBy("file_id")
    outcomes = [
        "landed",
        "unreadable",
        "found_again",
        "landed",
        "landed",
        "found_again",
    ]
    assert ledger.select("outcome", "landed_as").collect() == list(
        zip(outcomes, [0, 1, 0, 3, 4, 4])
    )
    csv_texts = sorted(
        (file["file_id"], file["csv_text"])
        for file in read_rows(out_dir, "export_files")
    )
    assert csv_texts == [
        (0, 'Dátum\r\n"a,b"\r\n'),
        (1, None),
        (3, "x\r\n"),
        (4, 'Dátum\r\n"a,b"\r\n'),
    ]


def test_downloaded_workbooks_are_counted_once_in_nightly_summary(
    spark, tmp_path, landing
):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    files = {
        "rendelés_bolt-1 (1).xlsx": build_workbook_bytes(
            [["Nettó Összesen", "", "Kedvezmény"], ["10,5", "a\n", "-1"]]
        ),
        "rendelés_bolt-2.xlsx": build_workbook_bytes(
            [[f"{row * 7919}"] for row in range(500)]
        ),
        "rendelés_bolt-3.xlsx.part": b"PK",
        "rendelés_bolt-4.xlsx": b"",
        ".~lock": b"x",
    }
    for mtime, (name, content) in enumerate(files.items(), 1):
        (download_dir / name).write_bytes(content)
        os.utime(download_dir / name, (mtime, mtime))

    landed = JOBS["land_download_folder"](
        spark, str(download_dir), landing.path
    ).orderBy("file_id")
    assert landed.select("file_name", "readable").collect() == list(
        zip(files, [True, True, False, False, False])
    )
    assert JOBS["land_download_folder"](
        spark, str(download_dir), landing.path
    ).isEmpty()
    assert JOBS["nightly_export_run"](spark, landing.path).first()[:5] == (
        "bolt",
        1,
        1,
        1,
        9.5,
    )


def with_second_sheet(
    base_workbook: bytes, extra_workbook: bytes, sheet_name: str
) -> bytes:
    """Return `base_workbook` with the sheet from `extra_workbook` appended as `sheet_name`."""
    base_zip, extra_zip = (
        zipfile.ZipFile(io.BytesIO(content))
        for content in (base_workbook, extra_workbook)
    )
    parts = {name: base_zip.read(name).decode() for name in base_zip.namelist()}
    parts["xl/second.xml"] = extra_zip.read("xl/worksheets/sheet1.xml").decode()
    additions = {
        "</sheets>": f'<sheet name="{sheet_name}" sheetId="2" r:id="rId2"/>',
        "</Relationships>": '<Relationship Id="rId2" Target="second.xml"/>',
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as output_zip:
        for name, part in parts.items():
            for closing_tag, element in additions.items():
                part = part.replace(closing_tag, element + closing_tag)
            output_zip.writestr(name, part)
    return content.getvalue()


def test_legacy_workbooks_are_imported_per_sheet(spark, tmp_path_factory, out_dir):
    folder = tmp_path_factory.mktemp("books")
    day_rows = [
        ["Order_Id"],
        ["Day: 2025.10.14"],
        ["7"],
        ["7"],
        ["8"],
        ["Orders on day:", "2"],
        [],
        ["", "note"],
    ]
    week_rows = [["Order_Id"], ["Week: 2025.09.01-2025.09.07"], ["9"]]
    content = with_second_sheet(
        build_workbook_bytes(day_rows, "Napok"),
        build_workbook_bytes(week_rows),
        "2025-09",
    )
    (folder / "bolt_orders.xlsx").write_bytes(content)
    # Truncate the workbook to simulate a corrupt file.
    (folder / "masik_orders.xlsx").write_bytes(content[:300])

    JOBS["import_workbook_folder"](spark, str(folder), out_dir)
    workbooks = JOBS["import_workbook_folder"](spark, str(folder), out_dir).orderBy(
        "book_id"
    )
    report = workbooks.selectExpr(
        "book_id", "shop", "sheets", "sheet_rows", "problem IS NULL"
    ).collect()
    assert report == [(1, "bolt", 2, 11, True), (2, "masik", 0, 0, False)]
    blocks = JOBS["batch_distinct_orders"](spark, out_dir).select(
        "sheet_name", "last_row", "orders"
    )
    assert sorted(blocks.collect()) == [("2025-09", 3, 1), ("Napok", 8, 2)]


def test_importing_large_sheet_does_not_split_blocks(spark, landing, out_dir):
    day_rows = [["Order_Id"], ["Day: 2025.10.14"], *([str(i)] for i in range(40_000))]
    content = with_second_sheet(
        build_workbook_bytes(day_rows, "Napok"),
        build_workbook_bytes([[], ["Week: x"], ["9"]]),
        "2025-09",
    )
    workbooks = [{"book_id": 7, "content": content}, {"book_id": 8, "content": None}]
    landing.add(
        old_workbooks=[
            {**workbook, "shop": "bolt", "file_name": "_orders.xlsx"}
            for workbook in workbooks
        ]
    )

    report = JOBS["import_old_workbooks"](spark, landing.path, out_dir).selectExpr(
        "book_id", "problem IS NULL"
    )
    assert sorted(report.collect()) == [(7, True), (8, False)]
    blocks = JOBS["batch_distinct_orders"](spark, out_dir).select(
        "book_id", "sheet_name", "last_row", "orders"
    )
    assert sorted(blocks.collect()) == [
        (7, "2025-09", 3, 1),
        (7, "Napok", 40_002, 40_000),
    ]
