"""Typing feed objects by field name."""

from __future__ import annotations

import math

import numpy as np

from parcela.functions.wire import parse_event_text

# Made-up order events for the test.
BASE = '"date": "2023-03-07 14:05:09", "customer_id": 12, "employee_id": 3, "quantity_products": 40, "order_id": "o-1"'


def test_valid_event_and_float_rounding():
    ev = parse_event_text('{"latitude": 6.1688427563315384, "longitude": -75.6, ' + BASE + "}")
    assert ev["latitude"] == float(np.float32(6.1688427563315384))
    assert ev["customer_id"] == 12 and ev["order_id"] == "o-1"


def test_missing_null_and_extra_keys():
    ev = parse_event_text('{"latitude": null, "nota": "x {y}", ' + BASE + "}")
    assert ev["latitude"] is None and ev["longitude"] is None


def test_non_finite_numbers_are_accepted():
    ev = parse_event_text('{"latitude": NaN, "longitude": -Infinity, ' + BASE + "}")
    assert math.isnan(ev["latitude"]) and ev["longitude"] == -math.inf


def test_rule_breaking_objects_are_invalid():
    assert parse_event_text('{"quantity_products": "38"}') is None
    assert parse_event_text('{"customer_id": 2147483648}') is None
    assert parse_event_text('{"customer_id": -2147483648}') is not None
    assert parse_event_text('{"employee_id": 3.0}') is None
    assert parse_event_text('{"employee_id": true}') is None
    assert parse_event_text('{"order_id": 5}') is None
    assert parse_event_text('{"latitude": "6.2"}') is None
    assert parse_event_text('{"latitude": 6.2,}') is None
    assert parse_event_text("[1, 2]") is None
