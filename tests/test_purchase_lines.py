"""Tests for exploding item arrays into purchase lines. The arrays are synthetic, and some are intentionally malformed."""

from decimal import Decimal

from shoptrail import schemas
from shoptrail.operators.purchase_lines import build_purchase_line_facts
from tests.helpers import make_event, make_events_df, make_df, rows

FALLBACK_LINE = [(False, "own", 7)]
LINE_ITEM_CASES = {
    '[{"product_id":"a","quantity":2}, {"quantity":-3,"product_id":"a"}] ': [
        (True, "a", 2),
        (True, "a", -3),
    ],
    '[{"product_id":5,"quantity":"2"},{"Product_Id":"a","QUANTITY":1}]': [
        (True, None, None)
    ]
    * 2,
    '[{"quantity":2.0},{"quantity":1e2},{"quantity":2147483648},{"quantity":true}]': [
        (True, None, None)
    ]
    * 4,
    '[{"product_id":"","quantity":2147483647}]': [(True, "", 2147483647)],
    '[null,1,[{"quantity":1}],"{\\"quantity\\":1}"]': [(True, None, None)] * 4,
    **dict.fromkeys(
        [
            None,
            "",
            "[]",
            "null",
            '"[1]"',
            '{"quantity":1}',
            "[1",
            "[1,]",
            "[1] x",
            "[1],[2]",
        ],
        FALLBACK_LINE,
    ),
}


def test_explodes_items_or_falls_back_to_event_fields(spark):
    purchases = (
        make_event(
            f"{i:02}", "purchase", "09:00", items=items, product_id="own", quantity=7
        )
        for i, items in enumerate(LINE_ITEM_CASES)
    )
    lines_df = build_purchase_line_facts(
        make_events_df(spark, *purchases), make_df(spark, [], schemas.PRODUCTS)
    )
    assert rows(
        lines_df,
        "purchase_event_id",
        "line_number",
        "from_items",
        "product_id",
        "quantity",
    ) == [
        (f"{i:02}", line_number, *line)
        for i, expected in enumerate(LINE_ITEM_CASES.values())
        for line_number, line in enumerate(expected, start=1)
    ]


def test_purchase_lines_are_valued_at_list_price(spark):
    items = '[{"product_id":"a","quantity":3},{"product_id":"a"},{"product_id":"unknown","quantity":1}]'
    events_df = make_events_df(
        spark,
        *(
            make_event(event_type, event_type, "09:00", items=items)
            for event_type in ("purchase", "add_to_cart")
        ),
    )
    products_df = make_df(
        spark,
        [{"product_id": "a", "brand": "acme", "price": Decimal("19.99")}],
        schemas.PRODUCTS,
    )
    assert rows(
        build_purchase_line_facts(events_df, products_df),
        "line_number",
        "product_brand",
        "list_value",
    ) == [
        (1, "acme", Decimal("59.97")),
        (2, "acme", None),
        (3, None, None),
    ]
