"""Tests for feed response validation, pagination and extraction."""

from datetime import timedelta
from itertools import pairwise

import pytest

from orderloom.audits import feeds
from orderloom.audits.queries import order_fetch_audit
from orderloom.operators.ranges import TimeRange, build_range_windows
from orderloom.sources import extract
from orderloom.sources.paging import scan_feed
from orderloom.sources.responses import (
    ORDER_FEED,
    STOCK_FEED,
    read_records,
    validate_responses,
)
from tests.builders import (
    parse_datetime,
    make_response_body,
    make_df,
    make_landed_table,
    make_order_page,
    make_stock_page,
)
from tests.support import to_sorted_rows

NO_DELAY_PACING = extract.RequestPolicy(
    connections=2, attempts=3, pause_seconds=0, backoff_seconds=0
)

# Synthetic response bodies mapped to the order feed's rejection reason (None if accepted).
REJECT_REASONS_BY_BODY = {
    None: "no_body",
    "": "not_json",
    "<html>gateway timed out</html>": "not_json",
    '{"code":200,"result":{"da': "not_json",
    '{"code":200} and more': "not_json",
    '{"code":200},{"code":200}': "not_json",
    '{"code":200}]': "not_json",
    '[{"code":200}]': "not_json",
    "{'code':200}": "not_json",
    "200": "not_json",
    "null": "not_json",
    "{}": "bad_code",
    '{"code":500,"subCode":"E1"}': "bad_code",
    '{"code":200.4}': "bad_code",
    '{"code":200,"subCode":"E1"}': "sub_code",
    ' {"code":200,"subCode":""}\n': None,
    '{"code":200,"subCode":null,"result":"none"}': None,
    '{"code":500,"code":200}': None,
}


def test_validation_assigns_rejection_reasons(spark):
    responses = make_landed_table(
        spark, "order_pages", *({"body": text} for text in REJECT_REASONS_BY_BODY)
    )
    assert (
        dict(
            to_sorted_rows(validate_responses(responses, ORDER_FEED), "body", "reason")
        )
        == REJECT_REASONS_BY_BODY
    )
    stock_reasons = dict(
        to_sorted_rows(validate_responses(responses, STOCK_FEED), "body", "reason")
    )
    assert stock_reasons == {
        **REJECT_REASONS_BY_BODY,
        '{"code":200,"subCode":"E1"}': None,
    }


def test_cursor_pagination_end_states(spark):
    fetches = [
        [
            make_order_page("a", "", "T2"),
            make_order_page("", "a", "T1"),
            make_order_page("", "b", "second"),
        ],
        [
            make_order_page("", "a", "T1"),
            make_order_page("a", "b"),
            make_order_page("b", "", "beyond"),
        ],
        [
            make_order_page("", "a", "T1"),
            make_order_page("a", "b", "T2"),
            make_order_page("b", "a", "T3"),
        ],
        [
            make_order_page("", "a", "T1"),
            {"scroll_id": "a"},
            make_order_page("A", "", "other case"),
        ],
        [make_order_page("a", "", "no first page")],
    ]
    rows = [
        {**page, "fetch_id": n} for n, pages in enumerate(fetches) for page in pages
    ]
    assert to_sorted_rows(
        feeds.fetch_audit(make_landed_table(spark, "order_pages", *rows), ORDER_FEED)
    ) == [
        (0, 3, 0, 2, 2, 1, "no_cursor", True),
        (1, 3, 0, 2, 1, 1, "empty_page", True),
        (2, 3, 0, 3, 3, 0, "loop", False),
        (3, 3, 1, 1, 1, 1, "broken", False),
        (4, 1, 0, 0, 0, 1, "broken", False),
    ]


def test_fetch_audit_handles_long_cursor_cycle_alongside_short_fetches(spark, tmp_path):
    cursors = ["", *map(str, range(1, 3_000)), "1234"]
    pages = [
        make_order_page(*cursor_pair, "T", fetch_id=1)
        for cursor_pair in pairwise(cursors)
    ]
    pages += [
        make_order_page("", "", "T", fetch_id=2),
        make_order_page("", "7", "T", fetch_id=3),
    ]
    make_landed_table(spark, "order_pages", *pages).write.parquet(
        str(tmp_path / "order_pages.parquet")
    )
    audit = to_sorted_rows(
        order_fetch_audit(spark, str(tmp_path)), "fetch_id", "pages_read", "end_state"
    )
    assert audit == [(1, 3_000, "loop"), (2, 1, "no_cursor"), (3, 1, "broken")]


def test_page_number_pagination_end_states(spark):
    fetches = [
        [make_stock_page(0, 0)],
        [
            make_stock_page(2, 2),
            make_stock_page(1, 1),
            make_stock_page(0, 2),
            make_stock_page(1, 2),
        ],
        [
            make_stock_page(0, 2),
            make_stock_page(1, 2, body=make_response_body([{}], code=500)),
            make_stock_page(2, 1),
        ],
        [make_stock_page(-1, 2), make_stock_page(1, 1)],
        [make_stock_page(0, 2), make_stock_page(1, 0, body=make_response_body(None))],
    ]
    rows = [
        {**page, "fetch_id": n} for n, pages in enumerate(fetches) for page in pages
    ]
    assert to_sorted_rows(
        feeds.fetch_audit(make_landed_table(spark, "stock_pages", *rows), STOCK_FEED)
    ) == [
        (0, 1, 0, 1, 0, 0, "short_page", True),
        (1, 4, 0, 2, 3, 2, "short_page", True),
        (2, 3, 1, 1, 2, 1, "broken", False),
        (3, 2, 0, 0, 0, 2, "broken", False),
        (4, 2, 0, 2, 2, 0, "short_page", True),
    ]


def test_scan_preserves_numeric_text_and_accepts_both_shop_code_spellings(spark):
    orders_json = (
        '{"tradeId":9223372036854775809,"payment":12345678901234.12345,"shopcode":"01"},'
        '{"tradeId":"007","payment":"1,234.50","shopcode":"","shopCode":"02"},null'
    )
    page = {
        "scroll_id": "",
        "body": '{"code":200,"result":{"data":{"trades":[' + orders_json + "]}}}",
    }
    feed = ORDER_FEED.with_fields(["trade_id", "payment", "shop_code"])
    records = scan_feed(make_landed_table(spark, "order_pages", page), feed)
    assert to_sorted_rows(records.drop("fetch_id", "page_no")) == [
        (0, "9223372036854775809", "12345678901234.12345", "01"),
        (1, "007", "1,234.50", "02"),
        (2, None, None, None),
    ]


def irregular_order_pages(spark):
    first_order = {
        "shopcode": "",
        "goodsDetail": [{"n": 1.5}, {"n": "2", "new": True}, None],
    }
    second_order = {"shopCode": None, "a.b": {"deep": 1}}
    failed_page = make_order_page(
        "x", "", body=make_response_body({"trades": [{"unseen": 1}]}, code=500)
    )
    return make_landed_table(
        spark,
        "order_pages",
        make_order_page("", "", first_order, second_order),
        failed_page,
    )


def test_field_profile_counts_keys_by_json_type(spark):
    assert to_sorted_rows(feeds.profile_order_fields(irregular_order_pages(spark))) == [
        ("line", "n", 2, 1, 0, 1, 1, 0, 0, 0),
        ("line", "new", 1, 2, 0, 0, 0, 1, 0, 0),
        ("order", "a.b", 1, 1, 0, 0, 0, 0, 1, 0),
        ("order", "goodsDetail", 1, 1, 0, 0, 0, 0, 1, 0),
        ("order", "shopCode", 1, 1, 1, 0, 0, 0, 0, 0),
        ("order", "shopcode", 1, 1, 0, 1, 0, 0, 0, 1),
    ]


def test_inferred_schema_is_the_union_of_record_keys(spark):
    records = read_records(irregular_order_pages(spark), ORDER_FEED)
    assert records.columns[2:] == ["a.b", "goodsDetail", "shopCode", "shopcode_2"]
    assert to_sorted_rows(records) == [
        (1, 0, None, '[{"n":1.5},{"n":"2","new":true},null]', None, ""),
        (1, 1, '{"deep":1}', None, None, None),
    ]


def test_exceeding_column_limit_raises_instead_of_truncating(spark):
    page = make_order_page("", "", dict.fromkeys(map(str, range(2_001))))
    with pytest.raises(ValueError, match="more than 2000 different columns"):
        read_records(make_landed_table(spark, "order_pages", page), ORDER_FEED)


def test_rejected_responses_are_quarantined_with_their_bodies(spark, run):
    # The invalid bodies are synthetic test data.
    pages = [
        {"scroll_id": "", "body": "?"},
        make_order_page("", "a", "T"),
        {"scroll_id": "a"},
    ]
    sources = {"orders": (make_landed_table(spark, "order_pages", *pages), ORDER_FEED)}
    rejected = feeds.quarantine_rejected_responses(sources, run)
    assert to_sorted_rows(rejected, "response_id", "recovered") == [
        (1, True),
        (3, False),
    ]
    assert to_sorted_rows(run.quarantined("failed_responses"), "body") == [
        (None,),
        ("?",),
    ]


def test_field_list_uses_upstream_api_names():
    feed = ORDER_FEED.with_fields(
        ["shop_code", "flag_names", "goods_detail.source_subtrade_no"]
    )
    assert feed.field_list() == "shopcode,flagNames,goodsDetail.sourceSubtradeNo"


def test_extraction_follows_cursors_and_retries_up_to_max_attempts(spark, tmp_path):
    first_body = make_order_page("", "a", "T1")["body"]
    looping_body = make_order_page("a", "a", "T2")["body"]
    error_body = make_response_body(None, subCode="E1")

    def fetch_page(request):
        # Fake upstream API: flaky in the first window, unavailable in the second.
        if request["window_start"].day == 2 or request["attempt"] == 1:
            raise ConnectionError("address with a secret in it")
        if request["scroll_id"] == "":
            return first_body
        return error_body if request["attempt"] == 2 else looping_body

    period = TimeRange(parse_datetime("2025-06-01"), parse_datetime("2025-06-03"))
    fetches = extract.build_window_fetches(
        build_range_windows(spark, period, timedelta(days=1))
    )
    responses = extract.extract_feed(
        fetches, ORDER_FEED, fetch_page, str(tmp_path / "x"), NO_DELAY_PACING
    )
    assert to_sorted_rows(feeds.fetch_audit(responses, ORDER_FEED)) == [
        (1, 5, 3, 2, 2, 0, "loop", False),
        (2, 3, 3, 0, 0, 0, "broken", False),
    ]
    assert to_sorted_rows(responses.select("error").distinct()) == [
        (None,),
        ("ConnectionError",),
    ]


def test_extraction_reads_numbered_pages_until_a_short_page(spark, tmp_path):
    bodies = {count: make_response_body([{}] * count) for count in (0, 1, 199, 200)}

    def fetch_page(request):
        assert "currentQuantity" in request["fields"].split(",")
        remaining = (
            int(request["warehouse_code"])
            - request["page_index"] * request["page_size"]
        )
        return bodies[min(remaining, request["page_size"])]

    warehouse_codes = make_df(
        spark, "warehouse_code string", *zip(["0", "199", "200", "401"])
    )
    fetches = extract.build_warehouse_fetches(warehouse_codes)
    responses = extract.extract_feed(
        fetches, STOCK_FEED, fetch_page, str(tmp_path / "x"), NO_DELAY_PACING
    )
    page_counts = dict(to_sorted_rows(responses.groupBy("warehouse_code").count()))
    assert page_counts == {"0": 1, "199": 1, "200": 2, "401": 3}
    assert scan_feed(responses, STOCK_FEED).count() == 800
